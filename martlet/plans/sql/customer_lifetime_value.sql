-- Lifetime value per user with percent rank and a 30-user moving average.
WITH users AS (
  SELECT user_id, COALESCE(SUM(grand_total), 0) AS ltv, COUNT(id) AS cnt, MAX(created_at) AS last_at
  FROM car_orders
  WHERE user_id IS NOT NULL AND created_at IS NOT NULL
  GROUP BY user_id
)
SELECT user_id,
       CAST(ltv AS DECIMAL(28,2)) AS life_time_value,
       CAST(cnt AS BIGINT) AS count_of_orders,
       PERCENT_RANK() OVER (ORDER BY ltv) AS life_time_value_percent_rank,
       CAST(SUM(ltv) OVER w AS DOUBLE) / COUNT(ltv) OVER w AS life_time_value_moving_avg,
       CAST(NULL AS DECIMAL(28,2)) AS life_time_value_lag_1,
       CAST(NULL AS BIGINT) AS count_of_orders_lag_1
FROM users
WINDOW w AS (ORDER BY last_at, user_id ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
