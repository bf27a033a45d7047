-- Order rows fanned out to their valued payments; unpaid rows once at 0.
WITH p AS (
  SELECT order_id, payment_type, payment_installments, payment_value
  FROM order_payments WHERE order_id IS NOT NULL AND payment_value IS NOT NULL
)
SELECT o.customer_id, o.order_id, o.order_status, o.order_purchase_timestamp,
       COALESCE(p.payment_value, CAST(0 AS DECIMAL(18,2))) AS order_payment_value,
       p.payment_type, p.payment_installments
FROM shop_orders o LEFT JOIN p ON o.order_id = p.order_id
WHERE o.customer_id IS NOT NULL
