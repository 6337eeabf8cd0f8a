WITH pairs AS (
    SELECT
        *,
        invoice_date BETWEEN date_trunc('month', period_start) AND period_start AS in_month,
        invoice_date BETWEEN date_trunc('quarter', period_start) AND period_start AS in_quarter,
        invoice_date BETWEEN date_trunc('year', period_start) AND period_start AS in_year
    FROM {{reports/country_periods}}
    WHERE grain = 'day'
)
SELECT
    country,
    period_start AS calendar_date,
    CAST(sum(amount) FILTER (in_month) AS DECIMAL(28, 2)) AS revenue_mtd,
    CAST(sum(amount) FILTER (in_quarter) AS DECIMAL(28, 2)) AS revenue_qtd,
    CAST(sum(amount) FILTER (in_year) AS DECIMAL(28, 2)) AS revenue_ytd,
    CAST(sum(owed) FILTER (in_month) AS DECIMAL(28, 2)) AS ar_mtd,
    CAST(sum(owed) FILTER (in_quarter) AS DECIMAL(28, 2)) AS ar_qtd,
    CAST(sum(owed) FILTER (in_year) AS DECIMAL(28, 2)) AS ar_ytd
FROM pairs
GROUP BY ALL
