WITH loads(table_name, row_count, last_loaded) AS (
    SELECT 'stg_customers', count(*), max(loaded_at) FROM stg_customers
    UNION ALL SELECT 'stg_invoices', count(*), max(loaded_at) FROM stg_invoices
    UNION ALL SELECT 'stg_payments', count(*), max(loaded_at) FROM stg_payments
    UNION ALL SELECT 'macro_indicators', count(*), max(loaded_at) FROM macro_indicators
)
SELECT *, coalesce(CAST(last_loaded AS DATE) = DATE '2026-06-30', false) AS is_fresh FROM loads
