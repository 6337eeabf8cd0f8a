SELECT
    invoice_id,
    CAST(amount AS DOUBLE) AS amount,
    CAST(coalesce(payment_terms_days, 0) AS DOUBLE) AS payment_terms_days,
    customer_avg_days_to_pay,
    customer_historical_overdue_rate,
    CAST(invoice_month AS DOUBLE) AS invoice_month
FROM {{ml/invoice_features}}
WHERE invoice_date >= DATE '2024-11-07'
