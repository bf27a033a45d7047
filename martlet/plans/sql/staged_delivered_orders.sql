-- Delivered orders purchased within the run interval.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at
FROM shop_orders
WHERE order_status = 'delivered' AND customer_id IS NOT NULL
  AND order_purchase_timestamp >= TIMESTAMP '${start}'
  AND order_purchase_timestamp <= TIMESTAMP '${end}'
