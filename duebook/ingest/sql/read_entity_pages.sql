SELECT
    page_id, record_pos, entity,
    CAST(start_position AS BIGINT) + record_pos - 1 AS source_position,
    record ->> '$.Id' AS record_id,
    record ->> '$.CustomerRef.value' AS customer_ref,
    record ->> '$.TxnDate' AS txn_date_text
FROM {{ingest/landed_records}}
