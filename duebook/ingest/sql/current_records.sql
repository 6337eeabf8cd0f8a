-- The last valid record of every id.
SELECT *
FROM {{ingest/landed_records}} ANTI JOIN {{ingest/broken_rules}} USING (page_id, record_pos)
QUALIFY row_number() OVER (
    PARTITION BY entity, record ->> 'Id' ORDER BY fetched_at DESC, page_id DESC, record_pos DESC
) = 1
