-- Per mart of the nightly run: the rows its query returns and whether it was written.
WITH named_cars AS (
  SELECT c.id AS car_id, m.name_en
  FROM cars c JOIN car_models m ON c.model_id = m.id
  WHERE c.id IS NOT NULL AND c.model_id IS NOT NULL AND m.name_en IS NOT NULL
), kept_orders AS (
  SELECT car_id FROM car_orders
  WHERE id IS NOT NULL AND car_id IS NOT NULL AND user_id IS NOT NULL
), car_model_names AS (
  SELECT COUNT(DISTINCT nc.name_en) AS n FROM kept_orders o JOIN named_cars nc ON o.car_id = nc.car_id
), lifetime_users AS (
  SELECT COUNT(DISTINCT user_id) AS n FROM car_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), customer_tuples AS (
  SELECT COUNT(*) AS n FROM (
    SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
    FROM shop_customers WHERE customer_id IS NOT NULL)
), ordering_accounts AS (
  SELECT COUNT(*) AS n FROM (
    SELECT DISTINCT c.customer_id, COALESCE(c.customer_unique_id, c.customer_id)
    FROM shop_customers c JOIN shop_orders o ON c.customer_id = o.customer_id
    WHERE c.customer_id IS NOT NULL AND o.order_id IS NOT NULL)
), customer_rows AS (
  SELECT COUNT(*) AS n FROM shop_customers WHERE customer_id IS NOT NULL
)
SELECT 'car_model_orders' AS mart, CAST(n AS BIGINT) AS result_rows, TRUE AS written FROM car_model_names
UNION ALL SELECT 'customer_lifetime_value', CAST(n AS BIGINT), n > 0 FROM lifetime_users
UNION ALL SELECT 'customer_payments', CAST(n AS BIGINT), TRUE FROM customer_tuples
UNION ALL SELECT 'customer_order_counts', CAST(n AS BIGINT), TRUE FROM ordering_accounts
UNION ALL SELECT 'customer_segments_lookback_refresh', CAST(n AS BIGINT), TRUE FROM customer_rows
UNION ALL SELECT 'empty_model', CAST(0 AS BIGINT), TRUE
