-- Each order with the grand total of the same user's previous order.
SELECT user_id, id, created_at, ingested_at, grand_total,
       LAG(grand_total, 1) OVER (PARTITION BY user_id
            ORDER BY created_at, id NULLS FIRST, ingested_at, grand_total NULLS FIRST) AS previous_grand_total
FROM car_orders
WHERE user_id IS NOT NULL AND created_at IS NOT NULL
