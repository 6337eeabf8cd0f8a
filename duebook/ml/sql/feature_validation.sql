WITH names AS (
    SELECT [
        'amount', 'payment_terms_days', 'customer_avg_days_to_pay', 'customer_historical_overdue_rate',
        'customer_invoice_count', 'invoice_month', 'invoice_quarter', 'bank_rate', 'cpi', 'sector_index',
        'customer_current_balance', 'days_since_last_payment'
    ] AS names, unnest(['training', 'scoring']) AS set_name
), checks AS (
    SELECT set_name, unnest(names) AS feature_name, CAST(generate_subscripts(names, 1) AS INTEGER) AS feature_no
    FROM names
), features AS {{ml/invoice_features}}, members AS (
    SELECT 'training' AS set_name, to_json(features) AS features
    FROM features WHERE status IN ('Paid', 'Overdue') AND invoice_date < DATE '2026-04-01'
    UNION ALL
    SELECT 'scoring', to_json(features) FROM features WHERE status IN ('Open', 'Overdue')
)
SELECT
    set_name, feature_name, feature_no,
    count(features) AS rows_checked,
    count(features) - count(features ->> feature_name) AS null_values,
    min(CAST(features ->> feature_name AS DOUBLE)) AS min_value,
    max(CAST(features ->> feature_name AS DOUBLE)) AS max_value,
    null_values = 0 AS passed
FROM checks LEFT JOIN members USING (set_name)
GROUP BY set_name, feature_name, feature_no
