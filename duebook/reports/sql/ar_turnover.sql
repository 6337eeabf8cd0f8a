SELECT
    country,
    period_start AS month_start,
    CAST(sum(amount) FILTER (date_diff('month', invoice_date, period_start) = 0) AS DECIMAL(28, 2)) AS revenue,
    CAST(sum(owed) FILTER (date_diff('month', invoice_date, period_start) = 0) AS DECIMAL(28, 2)) AS outstanding_ar,
    CAST(sum(owed) FILTER (date_diff('month', invoice_date, period_start) = 1) AS DECIMAL(28, 2)) AS prior_month_ar,
    revenue / nullif(CAST(coalesce(outstanding_ar, 0) + coalesce(prior_month_ar, 0) AS DOUBLE) / 2, 0) AS turnover
FROM {{reports/country_periods}}
WHERE grain = 'month'
GROUP BY country, period_start
