WITH invoiced AS (
    SELECT customer_id, count(*) AS invoices, sum(amount) AS charges, avg(if(status = 'Overdue', 1, 0)) AS overdue
    FROM stg_invoices GROUP BY ALL
), paid AS (
    SELECT customer_id, count(*) AS payments, sum(amount) AS cash, max(payment_date) AS last_payment
    FROM stg_payments GROUP BY ALL
)
SELECT
    customer_id,
    coalesce(invoices, 0) AS invoice_count,
    CAST(coalesce(charges, 0) AS DECIMAL(28, 2)) AS billed,
    coalesce(payments, 0) AS payment_count,
    CAST(coalesce(cash, 0) AS DECIMAL(28, 2)) AS received,
    CAST(billed - received AS DECIMAL(28, 2)) AS exposure,
    coalesce(overdue, 0) AS overdue_rate,
    CAST(coalesce(DATE '2026-06-30' - last_payment, 999) AS INTEGER) AS days_since_last_payment
FROM invoiced FULL JOIN paid USING (customer_id)
