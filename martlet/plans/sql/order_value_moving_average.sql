-- Moving average of order totals over the last 30 orders in time order.
SELECT id, created_at, ingested_at, grand_total,
       CAST(SUM(grand_total) OVER w AS DOUBLE) / COUNT(grand_total) OVER w AS moving_avg
FROM car_orders
WHERE created_at IS NOT NULL AND grand_total IS NOT NULL
WINDOW w AS (ORDER BY created_at, id NULLS FIRST, ingested_at, grand_total NULLS FIRST
             ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
