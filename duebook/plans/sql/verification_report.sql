WITH checks(check_group, check_name, count_value, date_value) AS (
    SELECT 'row_count', table_name, row_count, NULL FROM {{plans/input_counts}}
    UNION ALL SELECT 'nulls', 'stg_customers.display_name', count(*) - count(display_name), NULL FROM stg_customers
    UNION ALL SELECT 'nulls', 'stg_invoices.customer_id', count(*) - count(customer_id), NULL FROM stg_invoices
    UNION ALL SELECT 'nulls', 'stg_invoices.status', count(*) - count(status), NULL FROM stg_invoices
    UNION ALL SELECT 'nulls', 'stg_payments.amount', count(*) - count(amount), NULL FROM stg_payments
    UNION ALL SELECT 'date_range', 'earliest', NULL, min(invoice_date) FROM stg_invoices
    UNION ALL SELECT 'date_range', 'latest', NULL, max(invoice_date) FROM stg_invoices
    UNION ALL SELECT 'status', status, count(*), NULL FROM stg_invoices GROUP BY status
    UNION ALL SELECT 'statement', statement, count(*), NULL FROM coa_mapping GROUP BY statement
    UNION ALL (
        SELECT 'most_overdue', invoice_id, days_past_due, due_date
        FROM {{ledger/ar_aging}}
        WHERE due_date IS NOT NULL
        ORDER BY due_date, invoice_id
        LIMIT 5
    )
)
FROM checks
