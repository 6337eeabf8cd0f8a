SELECT
    revenue_month AS month_start,
    CAST(sum(total_revenue) AS DECIMAL(28, 2)) AS revenue,
    bank_rate, cpi, sector_index
FROM {{ledger/sales_summary}} LEFT JOIN macro_indicators ON indicator_date = revenue_month
GROUP BY ALL
