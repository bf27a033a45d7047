-- Usable orders with their car's model id and name.
SELECT o.id AS order_id, o.user_id, o.car_id, c.model_id, m.name_en, o.grand_total, o.created_at
FROM car_orders o
JOIN cars c ON o.car_id = c.id
JOIN car_models m ON c.model_id = m.id
WHERE o.id IS NOT NULL AND o.car_id IS NOT NULL AND o.user_id IS NOT NULL
  AND c.id IS NOT NULL AND c.model_id IS NOT NULL AND m.name_en IS NOT NULL
