WITH detail AS {{ledger/invoice_detail}}, forecast AS (
    SELECT DISTINCT *, CAST(forecast_month AS VARCHAR) AS month FROM stored_forecast
), cells (visual, depth, label_1, label_2, label_3, cell_value, list_position) AS (
    SELECT 'status_counts', NULL, status, NULL, NULL, count(*), NULL FROM detail GROUP BY status
    UNION ALL
    SELECT 'debtors', NULL, customer_name, aging_bucket, NULL, bucket_balance, NULL FROM {{ledger/top_debtors}}
    UNION ALL
    SELECT 'revenue', NULL, strftime(invoice_date, '%Y-%m-01') AS month, NULL, NULL, sum(amount), NULL
    FROM detail GROUP BY month
    UNION ALL
    SELECT 'scenarios', NULL, month, scenario, NULL, forecast_revenue, NULL FROM forecast
    UNION ALL
    SELECT 'band', NULL, month, unnest(['lower', 'upper']), NULL, unnest([lower_bound, upper_bound]), NULL
    FROM forecast WHERE scenario = 'Base'
    UNION ALL
    SELECT
        'call_list', NULL, invoice_id, risk_tier, top_risk_factor, balance,
        row_number() OVER (ORDER BY overdue_probability DESC NULLS LAST, invoice_id)
    FROM detail LEFT JOIN (SELECT DISTINCT * FROM stored_predictions) USING (invoice_id)
    WHERE balance > 0
    UNION ALL
    SELECT
        if(statement = 'P&L', 'pl_matrix', 'bs_matrix'), depth, section, subsection, account_name, account_count, NULL
    FROM {{ledger/statement_account_rollup}}
)
SELECT * REPLACE (CAST(cell_value AS DECIMAL(28, 2)) AS cell_value) FROM cells
