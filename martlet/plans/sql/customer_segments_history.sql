-- Each account's delivered orders and value segment as known to the nightly run of each day.
WITH run AS (
  SELECT CAST(d AS DATE) AS run_day, d + INTERVAL 26 HOUR AS started, d - INTERVAL 5 DAY AS opens, d + INTERVAL 1 DAY AS closes
  FROM generate_series(TIMESTAMP '${first_day}', TIMESTAMP '${last_day}', INTERVAL 1 DAY) AS s(d)
), bought AS (
  SELECT run_day, customer_id, COUNT(DISTINCT order_id) AS orders
  FROM run JOIN shop_orders ON ingested_at <= started AND order_purchase_timestamp >= opens AND order_purchase_timestamp < closes
  WHERE order_status = 'delivered' GROUP BY ALL
), everyone AS (SELECT DISTINCT run_day, customer_id FROM shop_customers, run WHERE customer_id IS NOT NULL)
SELECT run_day, customer_id, COALESCE(orders, 0) AS count_of_orders,
       CASE WHEN orders >= 5 THEN 'High Value' WHEN orders >= 2 THEN 'Medium Value'
            WHEN orders = 1 THEN 'Low Value' ELSE 'No Orders' END AS customer_segment
FROM everyone LEFT JOIN bought USING (run_day, customer_id)
