SELECT
    customer_id,
    coalesce(avg(payment_date - invoice_date), 0) AS avg_days_to_pay,
    count(*) FILTER (status = 'Overdue') / count(*) AS overdue_rate,
    count(*) AS invoice_count,
    sum(balance) AS current_balance,
    CAST(coalesce(min(DATE '2026-06-30' - payment_date), 999) AS INTEGER) AS days_since_last_payment
FROM stg_invoices LEFT JOIN stg_payments USING (customer_id)
GROUP BY customer_id
