SELECT table_name AS object_name, 'table' AS object_kind, row_count FROM {{plans/input_counts}}
UNION ALL
SELECT unnest(['ml_invoice_predictions', 'ml_revenue_forecast', 'ml_anomaly_flags', 'ml_model_metadata']), 'table', 0
UNION ALL
SELECT 'vw_' || snapshot_name, 'view', row_count FROM {{plans/report_refresh}} WHERE snapshot_name <> 'calendar'
UNION ALL
SELECT 'vw_ml_invoice_features', 'view', count(*) FROM stg_invoices
