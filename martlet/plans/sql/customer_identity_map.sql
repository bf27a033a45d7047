-- Distinct (account, person) pairs.
SELECT DISTINCT customer_id, COALESCE(customer_unique_id, customer_id) AS user_id
FROM shop_customers WHERE customer_id IS NOT NULL
