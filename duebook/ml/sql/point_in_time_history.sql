WITH pairs AS (
    SELECT
        i.invoice_id,
        p.amount - coalesce(sum(l.applied_amount), 0) AS owed,
        p.due_date < i.invoice_date AS is_due,
        count(l.payment_date) AS lines,
        sum(l.payment_date - p.invoice_date) AS days
    FROM stg_invoices i
    JOIN stg_invoices p ON p.customer_id = i.customer_id AND p.invoice_date < i.invoice_date
    LEFT JOIN {{ledger/invoice_lines}} l ON l.invoice_id = p.invoice_id AND l.payment_date < i.invoice_date
    GROUP BY i.invoice_id, i.invoice_date, p.invoice_id, p.amount, p.due_date
)
SELECT
    invoice_id, customer_id, invoice_date,
    count(owed) AS prior_invoices,
    CAST(coalesce(sum(owed), 0) AS DECIMAL(28, 2)) AS prior_balance,
    coalesce(count(*) FILTER (owed <> 0 AND is_due) / nullif(count(owed), 0), 0) AS prior_overdue_rate,
    coalesce(sum(days) / nullif(sum(lines), 0), 0) AS prior_avg_days_to_pay,
    CAST(coalesce(invoice_date - (
        SELECT max(payment_date) FROM stg_payments p WHERE p.customer_id = i.customer_id AND payment_date < invoice_date
    ), 999) AS INTEGER) AS days_since_last_payment
FROM stg_invoices i LEFT JOIN pairs USING (invoice_id)
GROUP BY invoice_id, customer_id, invoice_date
