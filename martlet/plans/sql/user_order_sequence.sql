-- Each user's orders numbered newest first.
SELECT user_id, id, created_at, ingested_at, grand_total,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_id
            ORDER BY created_at DESC, id DESC NULLS LAST, ingested_at DESC, grand_total DESC NULLS LAST)
            AS INTEGER) AS order_rank
FROM car_orders
WHERE user_id IS NOT NULL AND created_at IS NOT NULL
