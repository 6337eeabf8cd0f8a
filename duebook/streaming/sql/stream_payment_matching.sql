SELECT
    payment_id, line_num, invoice_id, customer_id, payment_date, applied_amount,
    CAST(payment_date - due_date AS INTEGER) AS days_late
FROM {{ledger/invoice_lines}} JOIN stg_invoices USING (invoice_id)
