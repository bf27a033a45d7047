-- Customer rows per value segment for an interval.
WITH acct AS (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL),
d AS (
  SELECT customer_id, COUNT(DISTINCT order_id) AS n FROM shop_orders
  WHERE order_status = 'delivered' AND customer_id IS NOT NULL
    AND order_purchase_timestamp >= TIMESTAMP '${start}'
    AND order_purchase_timestamp <= TIMESTAMP '${end}'
  GROUP BY customer_id
), seg AS (
  SELECT CASE WHEN d.n >= 5 THEN 'High Value' WHEN d.n >= 2 THEN 'Medium Value'
              WHEN d.n >= 1 THEN 'Low Value' ELSE 'No Orders' END AS customer_segment
  FROM acct LEFT JOIN d ON acct.customer_id = d.customer_id
), labels AS (
  SELECT * FROM (VALUES ('High Value'), ('Medium Value'), ('Low Value'), ('No Orders')) t(customer_segment)
)
SELECT l.customer_segment, CAST(COUNT(s.customer_segment) AS BIGINT) AS customers
FROM labels l LEFT JOIN seg s ON l.customer_segment = s.customer_segment
GROUP BY l.customer_segment
