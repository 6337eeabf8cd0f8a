SELECT
    page_id, entity, start_position, fetched_at,
    CAST(generate_subscripts(records, 1) AS INTEGER) AS record_pos,
    unnest(records) AS record
FROM {{ingest/landed_pages}}
