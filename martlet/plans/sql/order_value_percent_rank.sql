-- Percent rank of every order's grand total over the whole table.
SELECT id, ingested_at, grand_total,
       PERCENT_RANK() OVER (ORDER BY grand_total) AS percent_rank
FROM car_orders
WHERE grand_total IS NOT NULL
