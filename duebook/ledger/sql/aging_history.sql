WITH month_ends AS (
    SELECT last_day(first_day) AS month_end
    FROM generate_series(DATE '2022-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) AS months(first_day)
), debts AS (
    SELECT month_end, i.invoice_id, customer_id, due_date, amount - coalesce(sum(applied_amount), 0) AS owed
    FROM month_ends
    JOIN {{ledger/invoice_detail}} i ON invoice_date <= month_end
    LEFT JOIN {{ledger/invoice_lines}} l ON l.invoice_id = i.invoice_id AND payment_date <= month_end
    GROUP BY month_end, i.invoice_id, customer_id, due_date, amount
)
SELECT
    month_end,
    CASE
        WHEN due_date >= month_end THEN 'Current'
        WHEN due_date >= month_end - 30 THEN '1-30 Days'
        WHEN due_date >= month_end - 60 THEN '31-60 Days'
        WHEN due_date >= month_end - 90 THEN '61-90 Days'
        ELSE '90+ Days'
    END AS aging_bucket,
    count(*) AS invoice_count,
    count(DISTINCT customer_id) AS customer_count,
    CAST(sum(owed) AS DECIMAL(28, 2)) AS open_balance
FROM debts
WHERE owed > 0
GROUP BY ALL
