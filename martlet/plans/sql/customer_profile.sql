-- One consolidated row per account.
WITH acc AS (
  SELECT customer_id, MIN(COALESCE(customer_unique_id, customer_id)) AS user_id
  FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
), tot AS (
  SELECT order_id, SUM(COALESCE(payment_value, 0)) AS v
  FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id
), o AS (
  SELECT o.customer_id, o.order_id, o.order_status, o.order_purchase_timestamp, COALESCE(tot.v, 0) AS v
  FROM shop_orders o LEFT JOIN tot ON o.order_id = tot.order_id
  WHERE o.order_id IS NOT NULL AND o.customer_id IS NOT NULL
), m AS (
  SELECT customer_id, COUNT(DISTINCT order_id) AS orders,
         COUNT(DISTINCT CASE WHEN order_status = 'delivered' THEN order_id END) AS delivered,
         SUM(v) AS paid, MIN(order_purchase_timestamp) AS first_at, MAX(order_purchase_timestamp) AS last_at
  FROM o GROUP BY customer_id
)
SELECT acc.customer_id, acc.user_id, CAST(COALESCE(m.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(m.delivered, 0) AS BIGINT) AS delivered_orders,
       CAST(COALESCE(m.paid, 0) AS DECIMAL(28,2)) AS paid_value,
       m.first_at AS first_order_date, m.last_at AS last_order_date,
       CASE WHEN m.delivered >= 5 THEN 'High Value' WHEN m.delivered >= 2 THEN 'Medium Value'
            WHEN m.delivered >= 1 THEN 'Low Value' ELSE 'No Orders' END AS customer_segment
FROM acc LEFT JOIN m ON acc.customer_id = m.customer_id
