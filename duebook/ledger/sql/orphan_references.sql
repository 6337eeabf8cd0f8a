WITH billed AS (
    SELECT
        customer_id, count(*) AS invoices, sum(amount) AS invoiced,
        sum(balance) FILTER (balance > 0) AS owed, max(invoice_date) AS last_invoice
    FROM stg_invoices GROUP BY ALL
), paid AS (
    SELECT customer_id, count(*) AS payments, sum(amount) AS cash, max(payment_date) AS last_payment
    FROM stg_payments GROUP BY ALL
)
SELECT
    customer_id,
    coalesce(invoices, 0) AS invoice_count,
    CAST(coalesce(invoiced, 0) AS DECIMAL(28, 2)) AS billed,
    CAST(coalesce(owed, 0) AS DECIMAL(28, 2)) AS outstanding,
    coalesce(payments, 0) AS payment_count,
    CAST(coalesce(cash, 0) AS DECIMAL(28, 2)) AS received,
    greatest(last_invoice, last_payment) AS last_activity
FROM billed FULL JOIN paid USING (customer_id)
WHERE customer_id NOT IN (SELECT customer_id FROM stg_customers)
