-- Order rows with an order id and a customer id.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_customer_date
FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
