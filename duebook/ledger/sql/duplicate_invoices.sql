SELECT
    invoice_id,
    min(invoice_id) OVER alike AS original_id,
    customer_id, invoice_date, due_date, amount, balance,
    count(*) OVER alike AS entries
FROM stg_invoices
WINDOW alike AS (PARTITION BY customer_id, invoice_date, due_date, amount)
QUALIFY invoice_id <> original_id
