-- Per order id: paid total, raw sum, distinct entries and payment rows.
SELECT order_id,
       CAST(SUM(COALESCE(payment_value, 0)) AS DECIMAL(28,2)) AS total_payment_value,
       CAST(SUM(payment_value) AS DECIMAL(28,2)) AS raw_payment_sum,
       CAST(COUNT(DISTINCT payment_sequential) AS BIGINT) AS payment_count,
       CAST(COUNT(*) AS BIGINT) AS payment_rows
FROM order_payments WHERE order_id IS NOT NULL
GROUP BY order_id
