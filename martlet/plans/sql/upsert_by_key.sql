-- Order counts over early loads, with accounts touched by later loads replaced by
-- their counts over the later loads alone.
WITH acct AS (
  SELECT customer_id, COALESCE(customer_unique_id, customer_id) AS user_id
  FROM shop_customers WHERE customer_id IS NOT NULL
), ord AS (
  SELECT order_id, customer_id, order_purchase_timestamp,
         ingested_at <= TIMESTAMP '${split_day} 23:59:59.999999' AS early
  FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
), counts AS (
  SELECT ord.early, acct.customer_id, acct.user_id, CAST(COUNT(*) AS BIGINT) AS count_of_orders,
         MIN(ord.order_purchase_timestamp) AS first_order_date,
         MAX(ord.order_purchase_timestamp) AS last_order_date
  FROM acct JOIN ord ON acct.customer_id = ord.customer_id
  GROUP BY ord.early, acct.customer_id, acct.user_id
)
SELECT customer_id, user_id, count_of_orders, first_order_date, last_order_date
FROM counts WHERE NOT early
UNION ALL
SELECT customer_id, user_id, count_of_orders, first_order_date, last_order_date
FROM counts t
WHERE early AND NOT EXISTS (SELECT 1 FROM counts b WHERE NOT b.early AND b.customer_id = t.customer_id)
