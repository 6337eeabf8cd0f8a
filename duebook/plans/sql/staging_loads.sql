-- Each staging table's rows and control total as stored, as landed, and after a full refresh.
WITH stored(table_name, rows_before, total_before) AS (
    SELECT 'stg_customers', count(*), sum(balance) FROM stg_customers
    UNION ALL SELECT 'stg_invoices', count(*), sum(amount) FROM stg_invoices
    UNION ALL SELECT 'stg_payments', count(*), sum(amount) FROM stg_payments
), landed(table_name, rows_loaded, total_loaded) AS (
    SELECT 'stg_customers', count(*), sum(balance) FROM {{ingest/normalize_customers}}
    UNION ALL SELECT 'stg_invoices', count(*), sum(amount) FROM {{ingest/normalize_invoices}}
    UNION ALL SELECT 'stg_payments', count(*), sum(amount) FROM {{ingest/normalize_payments}}
)
SELECT
    *,
    if(rows_loaded > 0, rows_loaded, rows_before) AS rows_after,
    if(rows_loaded > 0, total_loaded, total_before) AS total_after
FROM stored JOIN landed USING (table_name)
