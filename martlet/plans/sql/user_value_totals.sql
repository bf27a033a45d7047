-- Per user: lifetime value, order count and first and last order time.
SELECT user_id,
       CAST(COALESCE(SUM(grand_total), 0) AS DECIMAL(28,2)) AS life_time_value,
       CAST(COUNT(id) AS BIGINT) AS count_of_orders,
       MIN(created_at) AS first_order_date,
       MAX(created_at) AS last_order_date
FROM car_orders
WHERE user_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY user_id
