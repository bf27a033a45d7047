-- Customer rows with an account id.
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM shop_customers WHERE customer_id IS NOT NULL
