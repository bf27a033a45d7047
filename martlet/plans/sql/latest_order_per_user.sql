-- The newest order row of each user.
SELECT user_id, id, created_at, ingested_at, grand_total
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
            ORDER BY created_at DESC, id DESC NULLS LAST, ingested_at DESC, grand_total DESC NULLS LAST) AS rn
  FROM car_orders
  WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
WHERE rn = 1
