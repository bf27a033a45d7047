-- Orders whose car id matches no car.
SELECT id, user_id, car_id, grand_total, created_at, ingested_at
FROM car_orders o
WHERE car_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cars c WHERE c.id = o.car_id)
