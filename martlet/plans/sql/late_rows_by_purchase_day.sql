-- Per purchase day, order rows loaded after the last nightly run covering the day.
WITH late AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_day,
         date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(ingested_at AS DATE)) AS days_late
  FROM shop_orders
  WHERE order_purchase_timestamp IS NOT NULL
    AND ingested_at > CAST(CAST(order_purchase_timestamp AS DATE) + INTERVAL 6 DAY AS TIMESTAMP) + INTERVAL 2 HOUR
)
SELECT purchase_day, CAST(COUNT(*) AS BIGINT) AS late_rows, CAST(MAX(days_late) AS INTEGER) AS max_days_late
FROM late GROUP BY purchase_day
