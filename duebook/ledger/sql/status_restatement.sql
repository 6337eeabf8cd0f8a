SELECT
    status AS stored_status,
    CASE
        WHEN balance = 0 THEN 'Paid'
        WHEN due_date IS NULL OR due_date >= DATE '2026-07-15' THEN 'Open'
        ELSE 'Overdue'
    END AS new_status,
    count(*) AS invoice_count,
    CAST(sum(balance) AS DECIMAL(28, 2)) AS total_balance,
    count(*) / sum(count(*)) OVER (PARTITION BY status) AS share_of_stored
FROM stg_invoices
GROUP BY status, new_status
