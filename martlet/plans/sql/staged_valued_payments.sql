-- Payments with an order id and a value.
SELECT order_id, payment_type, payment_installments, payment_value
FROM order_payments WHERE order_id IS NOT NULL AND payment_value IS NOT NULL
