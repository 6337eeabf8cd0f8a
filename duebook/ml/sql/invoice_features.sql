SELECT
    i.* EXCLUDE (loaded_at),
    CAST(due_date - invoice_date AS INTEGER) AS payment_terms_days,
    CAST(month(invoice_date) AS INTEGER) AS invoice_month,
    CAST(quarter(invoice_date) AS INTEGER) AS invoice_quarter,
    avg_days_to_pay AS customer_avg_days_to_pay,
    overdue_rate AS customer_historical_overdue_rate,
    invoice_count AS customer_invoice_count,
    current_balance AS customer_current_balance,
    days_since_last_payment,
    CAST(coalesce(bank_rate, 0) AS DECIMAL(5, 4)) AS bank_rate,
    CAST(coalesce(cpi, 0) AS DECIMAL(6, 2)) AS cpi,
    CAST(coalesce(sector_index, 0) AS DECIMAL(8, 2)) AS sector_index
FROM stg_invoices i
JOIN {{ml/customer_history}} USING (customer_id)
LEFT JOIN macro_indicators ON indicator_date = date_trunc('month', invoice_date)
