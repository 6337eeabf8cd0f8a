WITH totals AS (
    SELECT
        country,
        CAST(year(invoice_date) AS INTEGER) AS invoice_year,
        nullif(sum(amount), 0) AS billed,
        sum(balance) FILTER (balance > 0) AS owed,
        sum(amount - if(status = 'Overdue', balance, 0)) AS not_overdue,
        nullif(count(*) FILTER (status = 'Paid'), 0) / count(*) AS paid_share,
        -- Whole cents divide without an error that could cross a threshold.
        CAST(owed * 36500 AS DOUBLE) / (billed * 100) AS exact_dso,
        CAST(not_overdue * 100 AS DOUBLE) / (billed * 100) AS exact_margin
    FROM {{ledger/invoice_detail}}
    GROUP BY country, invoice_year
)
SELECT
    country, invoice_year,
    CAST(owed * 365 AS DOUBLE) / billed AS dso,
    CAST(not_overdue AS DOUBLE) / billed AS gross_margin,
    paid_share AS collection_efficiency,
    CASE WHEN exact_dso > 60 THEN 'bad' WHEN exact_dso > 45 THEN 'watch' ELSE 'good' END AS dso_band,
    CASE WHEN exact_margin >= 0.50 THEN 'good' WHEN exact_margin >= 0.35 THEN 'watch' ELSE 'bad' END AS margin_band,
    CASE WHEN paid_share >= 0.85 THEN 'good' WHEN paid_share >= 0.70 THEN 'watch' ELSE 'bad' END AS efficiency_band
FROM totals
