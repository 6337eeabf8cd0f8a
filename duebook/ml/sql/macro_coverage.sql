SELECT
    CAST(date_trunc('month', invoice_date) AS DATE) AS month_start,
    indicator_date IS NOT NULL AS has_macro_row,
    concat_ws(
        ',',
        if(bank_rate IS NULL, 'bank_rate', NULL),
        if(cpi IS NULL, 'cpi', NULL),
        if(sector_index IS NULL, 'sector_index', NULL)
    ) AS missing_indicators,
    count(*) AS invoice_count,
    count(*) FILTER (status IN ('Open', 'Overdue')) AS unsettled_invoices
FROM stg_invoices LEFT JOIN macro_indicators ON indicator_date = date_trunc('month', invoice_date)
WHERE bank_rate IS NULL OR cpi IS NULL OR sector_index IS NULL
GROUP BY ALL
