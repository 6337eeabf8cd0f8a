WITH compared AS (
    SELECT
        invoice_id, amount, balance,
        count(payment_id) AS line_count,
        CAST(coalesce(sum(applied_amount), 0) AS DECIMAL(28, 2)) AS applied,
        CAST(amount - applied - balance AS DECIMAL(28, 2)) AS difference
    FROM stg_invoices FULL JOIN {{ledger/invoice_lines}} USING (invoice_id)
    GROUP BY invoice_id, amount, balance
)
SELECT
    invoice_id,
    CASE
        WHEN amount IS NULL THEN 'unknown_invoice'
        WHEN difference > 0 THEN 'unexplained_reduction'
        ELSE 'unposted_payment'
    END AS finding,
    amount, balance, line_count, applied, difference
FROM compared
WHERE difference IS DISTINCT FROM 0
