SELECT
    record ->> '$.Id' AS invoice_id,
    coalesce(record ->> '$.CustomerRef.value', '') AS customer_id,
    TRY_CAST(record ->> '$.TxnDate' AS DATE) AS invoice_date,
    TRY_CAST(record ->> '$.DueDate' AS DATE) AS due_date,
    TRY_CAST(coalesce(record ->> '$.TotalAmt', '0') AS DECIMAL(18, 2)) AS amount,
    TRY_CAST(coalesce(record ->> '$.Balance', '0') AS DECIMAL(18, 2)) AS balance,
    CASE
        WHEN balance = 0 THEN 'Paid'
        WHEN due_date IS NULL OR due_date >= DATE '2026-07-15' THEN 'Open'
        ELSE 'Overdue'
    END AS status,
    page_id,
    fetched_at
FROM {{ingest/current_records}}
WHERE entity = 'Invoice'
