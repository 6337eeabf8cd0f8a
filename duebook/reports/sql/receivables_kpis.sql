SELECT
    CASE grouping(country, month_start)
        WHEN 0 THEN 'country_month' WHEN 1 THEN 'country' WHEN 2 THEN 'month' ELSE 'all'
    END AS grouping_level,
    country, month_start,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS total_revenue,
    CAST(sum(balance) FILTER (balance > 0) AS DECIMAL(28, 2)) AS outstanding_ar,
    CAST(sum(balance) FILTER (status = 'Overdue') AS DECIMAL(28, 2)) AS overdue_amount,
    count(*) AS invoice_count,
    count(DISTINCT customer_id) AS active_customers,
    CAST(total_revenue - coalesce(outstanding_ar, 0) AS DOUBLE) / nullif(total_revenue, 0) AS collection_rate,
    CAST(total_revenue AS DOUBLE) / invoice_count AS average_invoice_value,
    CAST(total_revenue AS DOUBLE) / active_customers AS revenue_per_customer
FROM (SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS month_start FROM {{ledger/invoice_detail}})
GROUP BY CUBE (country, month_start)
HAVING count(*) > 0
