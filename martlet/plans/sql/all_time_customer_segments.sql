-- Value segment of every customer row from all delivered orders ever.
WITH d AS (
  SELECT customer_id, COUNT(DISTINCT order_id) AS n FROM shop_orders
  WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
  GROUP BY customer_id
)
SELECT c.customer_id, c.customer_unique_id, CAST(COALESCE(d.n, 0) AS BIGINT) AS count_of_orders,
       CASE WHEN d.n >= 5 THEN 'High Value' WHEN d.n >= 2 THEN 'Medium Value'
            WHEN d.n >= 1 THEN 'Low Value' ELSE 'No Orders' END AS customer_segment
FROM shop_customers c LEFT JOIN d ON c.customer_id = d.customer_id
WHERE c.customer_id IS NOT NULL
