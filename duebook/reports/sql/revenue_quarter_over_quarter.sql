SELECT
    country, grain, period_start,
    CAST(sum(amount) FILTER (date_trunc(grain, invoice_date) = period_start) AS DECIMAL(28, 2)) AS revenue,
    CAST(sum(amount) FILTER (date_diff('quarter', invoice_date, period_start) = 1) AS DECIMAL(28, 2))
        AS prior_quarter_revenue,
    CAST(coalesce(revenue - prior_quarter_revenue, revenue, -prior_quarter_revenue) AS DECIMAL(28, 2)) AS variance,
    CAST(variance AS DOUBLE) / nullif(prior_quarter_revenue, 0) AS variance_ratio
FROM {{reports/country_periods}}
WHERE grain IN ('month', 'quarter')
GROUP BY country, grain, period_start
