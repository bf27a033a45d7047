-- Payment rows usable by the marts, one per input occurrence.
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM order_payments WHERE order_id IS NOT NULL AND payment_value IS NOT NULL
