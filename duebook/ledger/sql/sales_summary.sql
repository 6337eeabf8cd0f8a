SELECT
    customer_id, customer_name, country,
    CAST(date_trunc('month', invoice_date) AS DATE) AS revenue_month,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS total_revenue,
    count(*) AS invoice_count
FROM {{ledger/invoice_detail}}
GROUP BY ALL
