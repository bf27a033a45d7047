-- Order count and revenue per car model name and order month.
WITH named_cars AS (
  SELECT c.id AS car_id, m.name_en
  FROM cars c JOIN car_models m ON c.model_id = m.id
  WHERE c.id IS NOT NULL AND c.model_id IS NOT NULL AND m.name_en IS NOT NULL
)
SELECT nc.name_en, CAST(date_trunc('month', o.created_at) AS DATE) AS order_month,
       CAST(COUNT(*) AS BIGINT) AS count_of_orders,
       CAST(COALESCE(SUM(o.grand_total), 0) AS DECIMAL(28,2)) AS life_time_value
FROM car_orders o JOIN named_cars nc ON o.car_id = nc.car_id
WHERE o.id IS NOT NULL AND o.car_id IS NOT NULL AND o.user_id IS NOT NULL AND o.created_at IS NOT NULL
GROUP BY nc.name_en, CAST(date_trunc('month', o.created_at) AS DATE)
