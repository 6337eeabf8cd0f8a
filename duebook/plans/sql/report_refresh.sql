WITH snapshots(snapshot_name, row_count, control_total, first_date, last_date) AS (
    SELECT 'invoice_detail', count(*), sum(amount), min(invoice_date), max(invoice_date)
    FROM {{ledger/invoice_detail}}
    UNION ALL
    SELECT 'ar_aging', count(*), sum(balance), min(invoice_date), max(invoice_date) FROM {{ledger/ar_aging}}
    UNION ALL
    SELECT 'sales_summary', count(*), sum(total_revenue), min(revenue_month), max(revenue_month)
    FROM {{ledger/sales_summary}}
    UNION ALL
    SELECT 'cash_received', count(*), sum(total_received), min(payment_month), max(payment_month)
    FROM {{ledger/cash_received}}
    UNION ALL
    SELECT 'pl_structure', count(*), NULL, NULL, NULL FROM coa_mapping WHERE statement = 'P&L'
    UNION ALL
    SELECT 'bs_structure', count(*), NULL, NULL, NULL FROM coa_mapping WHERE statement = 'Balance Sheet'
    UNION ALL
    SELECT 'calendar', DATE '2028-01-01' - DATE '2022-01-01', NULL, DATE '2022-01-01', DATE '2027-12-31'
)
SELECT * REPLACE (CAST(control_total AS DECIMAL(28, 2)) AS control_total) FROM snapshots
