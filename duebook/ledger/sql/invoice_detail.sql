SELECT
    invoice_id, customer_id, display_name AS customer_name, country, invoice_date, due_date,
    amount, i.balance, status,
    CAST(DATE '2026-06-30' - due_date AS INTEGER) AS days_past_due,
    CASE
        WHEN i.balance = 0 OR days_past_due <= 0 THEN 'Current'
        WHEN days_past_due BETWEEN 1 AND 30 THEN '1-30 Days'
        WHEN days_past_due BETWEEN 31 AND 60 THEN '31-60 Days'
        WHEN days_past_due BETWEEN 61 AND 90 THEN '61-90 Days'
        ELSE '90+ Days'
    END AS aging_bucket
FROM stg_invoices i JOIN stg_customers USING (customer_id)
