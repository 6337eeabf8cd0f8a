WITH billed AS (
    SELECT
        customer_id,
        CAST(count(*) AS DECIMAL(19, 0)) AS invoices,
        count_if(status = 'Overdue') / count(*) AS overdue_rate,
        CAST(sum(unix_date(invoice_date)) AS DECIMAL(19, 0)) AS invoice_days,
        sum(balance) AS owed
    FROM {namespace}.stg_invoices
    GROUP BY customer_id
), paid AS (
    SELECT customer_id, count(*) AS payments, sum(unix_date(payment_date)) AS payment_days, max(payment_date) AS latest
    FROM {namespace}.stg_payments
    GROUP BY customer_id
), history AS (
    -- Redistributed, so that the join below shuffles both sides and can be split where it is skewed.
    SELECT /*+ REBALANCE */ * FROM billed LEFT JOIN paid USING (customer_id)
)
SELECT
    invoice_id, customer_id, invoice_date, due_date, amount, balance, status,
    datediff(due_date, invoice_date) AS payment_terms_days,
    month(invoice_date) AS invoice_month,
    quarter(invoice_date) AS invoice_quarter,
    coalesce(double(payment_days * invoices - invoice_days * payments) / (invoices * payments), 0)
        AS customer_avg_days_to_pay,
    overdue_rate AS customer_historical_overdue_rate,
    try_cast(invoices * coalesce(payments, 1) AS BIGINT) AS customer_invoice_count,
    CAST(owed * coalesce(payments, 1) AS DECIMAL(38, 2)) AS customer_current_balance,
    coalesce(datediff(DATE '{as_of}', latest), 999) AS days_since_last_payment,
    CAST(coalesce(bank_rate, 0) AS DECIMAL(5, 4)) AS bank_rate,
    CAST(coalesce(cpi, 0) AS DECIMAL(6, 2)) AS cpi,
    CAST(coalesce(sector_index, 0) AS DECIMAL(8, 2)) AS sector_index
FROM {namespace}.stg_invoices
JOIN history USING (customer_id)
LEFT JOIN {namespace}.macro_indicators ON indicator_date = trunc(invoice_date, 'month')
