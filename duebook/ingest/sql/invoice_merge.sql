WITH incoming AS {{ingest/normalize_invoices}}, changed AS (
    FROM incoming EXCEPT SELECT * EXCLUDE (loaded_at) FROM stg_invoices
)
SELECT
    *,
    TIMESTAMP '2026-07-15 05:00:00' AS loaded_at,
    if(invoice_id IN (SELECT invoice_id FROM stg_invoices), 'updated', 'inserted') AS change_kind
FROM changed
UNION ALL
SELECT *, if(invoice_id IN (SELECT invoice_id FROM incoming), 'unchanged', 'kept')
FROM stg_invoices ANTI JOIN changed USING (invoice_id)
