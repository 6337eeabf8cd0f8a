WITH unsettled AS (
    SELECT invoice_id FROM stg_invoices WHERE status IN ('Open', 'Overdue') AND due_date IS NOT NULL
), stamped AS (
    SELECT 'stg_invoices' AS table_name, loaded_at AS stamp, NULL AS is_expected FROM stg_invoices
    UNION ALL
    SELECT 'stored_predictions', scored_at, invoice_id IN (FROM unsettled)
    FROM (SELECT DISTINCT * FROM stored_predictions)
    UNION ALL
    SELECT 'stored_forecast', generated_at,
        forecast_month BETWEEN '2026-07-01' AND '2027-06-01' AND day(forecast_month) = 1
            AND scenario IN ('Base', 'Stress', 'Upside')
    FROM (SELECT DISTINCT * FROM stored_forecast)
), tables (table_name, expected) AS (
    VALUES ('stg_invoices', NULL), ('stored_predictions', (SELECT count(*) FROM unsettled)), ('stored_forecast', 36)
)
SELECT
    table_name,
    count(stamp) AS row_count,
    max(stamp) AS last_loaded,
    coalesce(CAST(max(stamp) AS DATE) = '2026-06-30', false) AS is_fresh,
    count(*) FILTER (stamp < '2026-06-30') AS stale_rows,
    expected - count(*) FILTER (is_expected) AS missing_rows,
    CASE WHEN expected IS NOT NULL THEN count(*) FILTER (NOT is_expected) END AS surplus_rows
FROM tables LEFT JOIN stamped USING (table_name)
GROUP BY table_name, expected
