WITH latest AS (
    -- arg_max passes over null values.
    SELECT
        coalesce(arg_max(bank_rate, indicator_date), 0.05) AS rate,
        coalesce(arg_max(cpi, indicator_date), 150) AS prices,
        coalesce(arg_max(sector_index, indicator_date), 100) AS sector
    FROM macro_indicators
), economies(scenario, rate, prices, sector) AS (
    SELECT 'Base', rate, prices, sector FROM latest
    UNION ALL SELECT 'Stress', rate + 0.0075, prices * 1.05, sector * 0.92 FROM latest
    UNION ALL SELECT 'Upside', rate - 0.0025, prices * 0.98, sector * 1.05 FROM latest
)
SELECT
    CAST(unnest(generate_series(DATE '2026-07-01', DATE '2027-06-01', INTERVAL 1 MONTH)) AS DATE) AS forecast_month,
    scenario,
    CAST(rate AS DOUBLE) AS bank_rate,
    CAST(prices AS DOUBLE) AS cpi,
    CAST(sector AS DOUBLE) AS sector_index
FROM economies
