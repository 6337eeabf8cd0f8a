SELECT
    invoice_id, customer_id, display_name AS customer_name, country, invoice_date, due_date,
    amount, i.balance, status,
    datediff(DATE '{as_of}', due_date) AS days_past_due,
    CASE WHEN i.balance = 0 THEN 'Current' {aging_cases} END AS aging_bucket
FROM {namespace}.stg_invoices i JOIN {namespace}.stg_customers USING (customer_id)
