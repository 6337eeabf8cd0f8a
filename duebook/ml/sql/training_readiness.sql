SELECT
    count(*) AS resolved_rows,
    count(*) FILTER (status = 'Overdue') AS overdue_rows,
    count(*) FILTER (status = 'Paid') AS paid_rows,
    count(*) - count(due_date) AS rows_without_terms,
    overdue_rows / nullif(resolved_rows, 0) AS overdue_share,
    resolved_rows >= 50 AS is_ready
FROM stg_invoices
WHERE status IN ('Paid', 'Overdue') AND invoice_date < DATE '2026-04-01'
