-- must_have_data on user_id and created_at, raw and staged.
WITH raw AS (SELECT * FROM car_orders),
staged AS (SELECT * FROM car_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
v AS (
  SELECT 'raw' AS stage, 'user_id' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE user_id IS NULL) AS null_count FROM raw
  UNION ALL SELECT 'raw', 'created_at', COUNT(*), COUNT(*) FILTER (WHERE created_at IS NULL) FROM raw
  UNION ALL SELECT 'staged', 'user_id', COUNT(*), COUNT(*) FILTER (WHERE user_id IS NULL) FROM staged
  UNION ALL SELECT 'staged', 'created_at', COUNT(*), COUNT(*) FILTER (WHERE created_at IS NULL) FROM staged
)
SELECT stage, column_name, CAST(row_count AS BIGINT) AS row_count, CAST(null_count AS BIGINT) AS null_count,
       row_count > 0 AND null_count = 0 AS passed
FROM v
