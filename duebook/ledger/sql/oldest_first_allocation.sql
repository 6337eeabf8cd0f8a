WITH billed AS (
    SELECT *, sum(amount) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS so_far
    FROM stg_invoices
    WHERE amount > 0 AND customer_id <> ''
), paid AS (
    SELECT *, sum(amount) OVER (PARTITION BY customer_id ORDER BY payment_date, payment_id) AS so_far
    FROM stg_payments
    WHERE amount > 0
)
SELECT
    invoice_id, payment_id, customer_id,
    CAST(least(b.so_far, p.so_far) - greatest(b.so_far - b.amount, p.so_far - p.amount) AS DECIMAL(18, 2))
        AS applied_amount,
    CAST(payment_date - invoice_date AS INTEGER) AS days_to_pay,
    p.so_far >= b.so_far AS settles_invoice
FROM billed b JOIN paid p USING (customer_id)
WHERE b.so_far - b.amount < p.so_far AND p.so_far - p.amount < b.so_far
