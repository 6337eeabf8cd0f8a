SELECT
    customer_id,
    count(*) AS line_count,
    count(DISTINCT invoice_id) AS invoice_count,
    avg(payment_date - invoice_date) AS avg_days_to_pay,
    sum(CAST(applied_amount AS DECIMAL(28, 2)) * CAST(payment_date - invoice_date AS INTEGER))
        FILTER (applied_amount > 0)
        / CAST(sum(applied_amount) FILTER (applied_amount > 0) AS DOUBLE) AS weighted_days_to_pay,
    count(*) FILTER (payment_date > due_date) AS late_lines
FROM {{ledger/invoice_lines}} JOIN stg_invoices USING (invoice_id)
GROUP BY customer_id
