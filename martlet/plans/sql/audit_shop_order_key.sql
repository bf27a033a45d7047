-- Order ids that are null or repeated.
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS n FROM shop_orders GROUP BY order_id
HAVING order_id IS NULL OR COUNT(*) > 1
