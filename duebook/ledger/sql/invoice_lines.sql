-- The lines of known payments that name an invoice, each once.
SELECT DISTINCT payment_id, line_num, txn_id AS invoice_id, l.amount AS applied_amount, payment_date
FROM payment_links l JOIN stg_payments USING (payment_id)
WHERE txn_type = 'Invoice' AND txn_id IS NOT NULL
