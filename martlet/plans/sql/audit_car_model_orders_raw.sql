-- The car model mart's not-null audits on the raw tables.
WITH v AS (
  SELECT 'user_id' AS column_name, COUNT(*) FILTER (WHERE user_id IS NULL) AS violations FROM car_orders
  UNION ALL SELECT 'car_id', COUNT(*) FILTER (WHERE car_id IS NULL) FROM car_orders
  UNION ALL SELECT 'name_en', COUNT(*) FILTER (WHERE name_en IS NULL) FROM car_models
  UNION ALL SELECT 'order_id', COUNT(*) FILTER (WHERE id IS NULL) FROM car_orders
)
SELECT 'assert_not_null' AS audit, column_name, CAST(violations AS BIGINT) AS violations,
       violations = 0 AS passed, column_name || ' must not be null' AS message
FROM v
