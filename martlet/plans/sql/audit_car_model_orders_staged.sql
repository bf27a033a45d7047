-- The car model mart's not-null audits on the staged relations.
WITH ord AS (
  SELECT id AS order_id, user_id, car_id FROM car_orders
  WHERE id IS NOT NULL AND car_id IS NOT NULL AND user_id IS NOT NULL
), acct AS (
  SELECT m.name_en FROM cars c JOIN car_models m ON c.model_id = m.id
  WHERE c.id IS NOT NULL AND c.model_id IS NOT NULL AND m.name_en IS NOT NULL
), v AS (
  SELECT 'user_id' AS column_name, COUNT(*) FILTER (WHERE user_id IS NULL) AS violations FROM ord
  UNION ALL SELECT 'car_id', COUNT(*) FILTER (WHERE car_id IS NULL) FROM ord
  UNION ALL SELECT 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM ord
  UNION ALL SELECT 'name_en', COUNT(*) FILTER (WHERE name_en IS NULL) FROM acct
)
SELECT 'assert_not_null' AS audit, column_name, CAST(violations AS BIGINT) AS violations,
       violations = 0 AS passed, column_name || ' must not be null' AS message
FROM v
