-- Customer ids in more than one distinct customer tuple.
WITH t AS (
  SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
  FROM shop_customers WHERE customer_id IS NOT NULL
)
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS n FROM t GROUP BY customer_id HAVING COUNT(*) > 1
