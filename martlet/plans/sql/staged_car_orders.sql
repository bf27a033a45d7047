-- Orders with order, car and user ids.
SELECT id AS order_id, created_at, grand_total, user_id, car_id
FROM car_orders
WHERE id IS NOT NULL AND car_id IS NOT NULL AND user_id IS NOT NULL
