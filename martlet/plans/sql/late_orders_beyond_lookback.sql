-- Order rows loaded after the last nightly run covering their purchase day.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, ingested_at,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(ingested_at AS DATE)) AS INTEGER) AS days_late
FROM shop_orders
WHERE order_purchase_timestamp IS NOT NULL
  AND ingested_at > CAST(CAST(order_purchase_timestamp AS DATE) + INTERVAL 6 DAY AS TIMESTAMP) + INTERVAL 2 HOUR
