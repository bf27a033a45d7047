-- Users numbered by lifetime value, highest first, ties by user id.
WITH users AS (
  SELECT user_id, CAST(COALESCE(SUM(grand_total), 0) AS DECIMAL(28,2)) AS life_time_value
  FROM car_orders
  WHERE user_id IS NOT NULL AND created_at IS NOT NULL
  GROUP BY user_id
)
SELECT user_id, life_time_value,
       CAST(ROW_NUMBER() OVER (ORDER BY life_time_value DESC, user_id) AS BIGINT) AS position
FROM users
