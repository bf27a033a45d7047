-- Each usable order row with its paid total and number of payment entries.
WITH agg AS (
  SELECT order_id, SUM(COALESCE(payment_value, 0)) AS v, COUNT(DISTINCT payment_sequential) AS n
  FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT o.customer_id, o.order_id, o.order_status, o.order_purchase_timestamp,
       CAST(COALESCE(agg.v, 0) AS DECIMAL(28,2)) AS order_payment_value,
       CAST(COALESCE(agg.n, 0) AS BIGINT) AS order_payment_count
FROM shop_orders o LEFT JOIN agg ON o.order_id = agg.order_id
WHERE o.order_id IS NOT NULL AND o.customer_id IS NOT NULL
