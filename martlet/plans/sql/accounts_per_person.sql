-- Distinct accounts per known person.
SELECT customer_unique_id, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS accounts
FROM shop_customers WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
