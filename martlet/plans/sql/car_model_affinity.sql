-- Pairs of model names that share users, and their lift over independent orders.
WITH ordered AS (
  SELECT DISTINCT o.user_id, m.name_en AS name
  FROM car_orders o JOIN cars c ON o.car_id = c.id JOIN car_models m ON c.model_id = m.id
  WHERE o.id IS NOT NULL AND o.user_id IS NOT NULL AND m.name_en IS NOT NULL
), popular AS (SELECT name, COUNT(*) AS users, (SELECT COUNT(DISTINCT user_id) FROM ordered) AS everyone FROM ordered GROUP BY name)
SELECT a.name AS name_a, b.name AS name_b, pa.users AS users_a, pb.users AS users_b, COUNT(*) AS users_both,
       CAST(COUNT(*) AS DOUBLE) * pa.everyone / (CAST(pa.users AS DOUBLE) * pb.users) AS lift
FROM ordered a JOIN ordered b ON a.user_id = b.user_id AND a.name < b.name
JOIN popular pa ON pa.name = a.name JOIN popular pb ON pb.name = b.name
GROUP BY a.name, b.name, pa.users, pb.users, pa.everyone
