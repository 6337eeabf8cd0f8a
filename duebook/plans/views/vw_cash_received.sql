SELECT
    trunc(payment_date, 'month') AS payment_month,
    payment_method,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS total_received,
    count(*) AS payment_count
FROM {namespace}.stg_payments
GROUP BY ALL
