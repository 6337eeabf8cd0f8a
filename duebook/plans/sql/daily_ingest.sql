WITH newest AS (
    SELECT bank_rate
    FROM {{ingest/rate_observations}} JOIN rate_responses USING (response_id)
    ORDER BY fetched_at DESC, response_id DESC
    LIMIT 1
), rates(bank_rate) AS (
    SELECT bank_rate FROM macro_indicators WHERE indicator_date <> DATE '2026-07-01'
    UNION ALL
    SELECT coalesce((FROM newest), (SELECT bank_rate FROM macro_indicators WHERE indicator_date = DATE '2026-07-01'))
)
SELECT table_name, rows_before, rows_loaded, rows_after, CAST(total_after AS DECIMAL(38, 4)) AS control_total
FROM {{plans/staging_loads}}
UNION ALL
SELECT 'macro_indicators', (SELECT count(*) FROM macro_indicators), 1, count(*), sum(bank_rate) FROM rates
