-- Delivered orders, rows and payment value per purchase day, counting rows loaded in time.
WITH paid AS (
  SELECT order_id, SUM(payment_value) AS v FROM order_payments
  WHERE order_id IS NOT NULL AND payment_value IS NOT NULL GROUP BY order_id
), counted AS (
  SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_day, o.order_id, COALESCE(paid.v, 0) AS v
  FROM shop_orders o LEFT JOIN paid ON o.order_id = paid.order_id
  WHERE o.order_status = 'delivered' AND o.customer_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
    AND o.ingested_at <= CAST(CAST(o.order_purchase_timestamp AS DATE) + INTERVAL 6 DAY AS TIMESTAMP) + INTERVAL 2 HOUR
)
SELECT purchase_day, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS delivered_orders,
       CAST(COUNT(*) AS BIGINT) AS order_rows, CAST(SUM(v) AS DECIMAL(28,2)) AS payment_value
FROM counted GROUP BY purchase_day
