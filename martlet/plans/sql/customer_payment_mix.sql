-- Per account: orders, credit card orders and installment orders.
WITH o AS (
  SELECT DISTINCT customer_id, order_id FROM shop_orders
  WHERE customer_id IS NOT NULL AND order_id IS NOT NULL
), p AS (
  SELECT order_id,
         BOOL_OR(payment_type = 'credit_card') AS cc,
         BOOL_OR(payment_installments > 1) AS inst
  FROM order_payments WHERE order_id IS NOT NULL AND payment_value IS NOT NULL
  GROUP BY order_id
)
SELECT o.customer_id, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE p.cc) AS BIGINT) AS credit_card_orders,
       CAST(COUNT(*) FILTER (WHERE p.inst) AS BIGINT) AS installment_orders
FROM o LEFT JOIN p ON o.order_id = p.order_id
GROUP BY o.customer_id
