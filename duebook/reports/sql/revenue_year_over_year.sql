WITH pairs AS (
    SELECT
        *,
        date_trunc(grain, invoice_date) = period_start AS is_own,
        date_trunc(grain, invoice_date) = period_start - INTERVAL 1 YEAR AS is_prior
    FROM {{reports/country_periods}}
)
SELECT
    country, grain, period_start,
    CAST(sum(amount) FILTER (is_own) AS DECIMAL(28, 2)) AS revenue,
    CAST(sum(owed) FILTER (is_own) AS DECIMAL(28, 2)) AS outstanding_ar,
    CAST(sum(amount) FILTER (is_prior) AS DECIMAL(28, 2)) AS prior_year_revenue,
    CAST(sum(owed) FILTER (is_prior) AS DECIMAL(28, 2)) AS prior_year_ar,
    CAST(coalesce(revenue - prior_year_revenue, revenue, -prior_year_revenue) AS DECIMAL(28, 2)) AS variance,
    CAST(variance AS DOUBLE) / nullif(prior_year_revenue, 0) AS variance_ratio
FROM pairs
GROUP BY country, grain, period_start
