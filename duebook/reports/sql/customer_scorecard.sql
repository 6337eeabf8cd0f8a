WITH totals AS (
    SELECT
        customer_id,
        count(*) AS invoice_count,
        nullif(count(*) FILTER (status = 'Paid'), 0) AS paid_invoices,
        nullif(count(*) FILTER (status = 'Open'), 0) AS open_invoices,
        nullif(count(*) FILTER (status = 'Overdue'), 0) AS overdue_invoices,
        nullif(sum(amount), 0) AS billed,
        sum(amount - greatest(balance, 0)) AS collected,
        -- Whole cents divide without an error that could cross a threshold.
        CAST(collected * 100 AS DOUBLE) / (billed * 100) AS exact_rate
    FROM {{ledger/invoice_detail}}
    GROUP BY customer_id
)
SELECT
    * EXCLUDE (billed, collected, exact_rate),
    overdue_invoices / invoice_count AS overdue_rate,
    CAST(round(100 * overdue_invoices / invoice_count) AS INTEGER) AS overdue_percent,
    CAST(collected AS DOUBLE) / billed AS collection_rate,
    CASE WHEN overdue_rate > 0.20 THEN 'bad' WHEN overdue_rate > 0.10 THEN 'watch' ELSE 'good' END AS health_band,
    CASE WHEN exact_rate >= 0.85 THEN 'good' WHEN exact_rate >= 0.70 THEN 'watch' ELSE 'bad' END AS collection_band
FROM totals
