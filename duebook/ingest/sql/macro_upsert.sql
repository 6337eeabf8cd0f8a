WITH news AS (
    SELECT *, 0 AS turn FROM macro_indicators
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY loaded_at, update_id) AS turn FROM macro_updates
)
-- arg_max passes over null values.
SELECT
    indicator_date,
    arg_max(bank_rate, turn) AS bank_rate,
    arg_max(cpi, turn) AS cpi,
    arg_max(gdp_growth, turn) AS gdp_growth,
    arg_max(usd_cad, turn) AS usd_cad,
    arg_max(sector_index, turn) AS sector_index,
    arg_max(consumer_confidence, turn) AS consumer_confidence,
    arg_max(loaded_at, turn) AS loaded_at
FROM news
GROUP BY indicator_date
