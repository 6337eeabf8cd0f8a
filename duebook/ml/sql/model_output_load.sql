WITH judged AS (
    SELECT 'ml_invoice_predictions' AS table_name, overdue_probability AS control, CASE
        WHEN customer_id IS NULL OR overdue_probability IS NULL OR risk_tier IS NULL THEN 'missing'
        WHEN length(invoice_id) > 50 OR length(customer_id) > 50 OR length(risk_tier) > 10
            OR length(top_risk_factor) > 200 THEN 'too_long'
        WHEN abs(implicit_cost_at_current_rate) >= 100000000 THEN 'out_of_range'
        WHEN row_number() OVER (PARTITION BY invoice_id) > 1 THEN 'repeated_key'
        ELSE 'loaded' END AS outcome
    FROM stored_predictions
    UNION ALL
    SELECT 'ml_revenue_forecast', CAST(forecast_revenue AS DECIMAL(38, 4)), CASE
        WHEN forecast_revenue IS NULL OR lower_bound IS NULL OR upper_bound IS NULL THEN 'missing'
        WHEN length(scenario) > 20 THEN 'too_long'
        WHEN row_number() OVER (PARTITION BY forecast_month, scenario) > 1 THEN 'repeated_key'
        ELSE 'loaded' END
    FROM stored_forecast
), cases AS (
    SELECT table_name, unnest(['missing', 'too_long', 'out_of_range', 'repeated_key', 'loaded']) AS outcome
    FROM (VALUES ('ml_invoice_predictions'), ('ml_revenue_forecast')) targets (table_name)
)
SELECT table_name, outcome, count(judged.outcome) AS row_count, sum(control) AS control_total
FROM cases LEFT JOIN judged USING (table_name, outcome)
GROUP BY ALL
