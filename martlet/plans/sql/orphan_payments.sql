-- Payment rows whose order id matches no order.
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM order_payments p
WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id)
