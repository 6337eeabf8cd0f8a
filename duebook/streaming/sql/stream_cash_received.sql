SELECT
    payment_date, payment_method,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS total_received,
    count(*) AS payment_count,
    max(amount) AS largest_payment
FROM stg_payments
GROUP BY ALL
