-- Customer ids that are null or repeated.
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS n FROM shop_customers GROUP BY customer_id
HAVING customer_id IS NULL OR COUNT(*) > 1
