-- Every (customer row, order row) pair of one account, with the person id.
SELECT c.customer_id, COALESCE(c.customer_unique_id, c.customer_id) AS user_id, o.order_id,
       o.order_purchase_timestamp
FROM shop_customers c JOIN shop_orders o ON c.customer_id = o.customer_id
WHERE c.customer_id IS NOT NULL AND o.order_id IS NOT NULL AND o.customer_id IS NOT NULL
