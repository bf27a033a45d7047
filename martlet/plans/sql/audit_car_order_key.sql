-- Order ids that are null or repeated.
SELECT id, CAST(COUNT(*) AS BIGINT) AS n FROM car_orders GROUP BY id
HAVING id IS NULL OR COUNT(*) > 1
