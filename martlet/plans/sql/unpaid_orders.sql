-- Distinct order ids without any payment row.
SELECT DISTINCT order_id FROM shop_orders o
WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id)
