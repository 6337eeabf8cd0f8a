WITH pairs AS (
    SELECT
        *,
        -- The shortest span, in months, that holds the invoice.
        date_diff('month', invoice_date, period_start)
            + if(period_start = last_day(period_start) OR day(invoice_date) <= day(period_start), 1, 0) AS reach
    FROM {{reports/country_periods}}
    WHERE grain = 'day'
)
SELECT
    country,
    period_start AS calendar_date,
    CAST(sum(amount) FILTER (reach BETWEEN 1 AND 3) AS DOUBLE) / 3 AS average_3m,
    CAST(sum(amount) FILTER (reach BETWEEN 1 AND 6) AS DOUBLE) / 6 AS average_6m,
    CAST(sum(amount) FILTER (reach BETWEEN 1 AND 12) AS DECIMAL(28, 2)) AS rolling_12m
FROM pairs
GROUP BY ALL
