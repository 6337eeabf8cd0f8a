WITH entries(entry_type, entry_id, customer_id, entry_date, signed_amount) AS (
    SELECT 'invoice', invoice_id, customer_id, invoice_date, amount FROM stg_invoices
    UNION ALL
    SELECT 'payment', payment_id, customer_id, payment_date, -amount FROM stg_payments
)
SELECT
    entry_type, entry_id, customer_id,
    row_number() OVER account AS entry_no,
    entry_date, signed_amount,
    CAST(sum(signed_amount) OVER account AS DECIMAL(28, 2)) AS running_balance
FROM entries SEMI JOIN stg_customers USING (customer_id)
WINDOW account AS (PARTITION BY customer_id ORDER BY entry_date, entry_type, entry_id)
