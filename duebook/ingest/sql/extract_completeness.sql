WITH RECURSIVE landed AS (
    SELECT * EXCLUDE (records), len(records) AS records, is_readable AND page_size > 0 AS is_usable
    FROM {{ingest/landed_pages}}
), kept AS (
    SELECT extract_id, entity, CAST(start_position AS BIGINT) AS place, page_size, records
    FROM landed
    WHERE is_usable
    QUALIFY row_number() OVER (
        PARTITION BY extract_id, entity, start_position ORDER BY fetched_at DESC, page_id DESC
    ) = 1
), walk AS (
    SELECT DISTINCT extract_id, entity, CAST(1 AS BIGINT) AS place FROM landed
    UNION ALL
    SELECT extract_id, entity, place + page_size
    FROM walk JOIN kept USING (extract_id, entity, place)
    WHERE records >= page_size
)
SELECT
    extract_id, entity, pages, unusable_pages,
    CAST(coalesce(kept_records, 0) AS BIGINT) AS records,
    kept.page_size IS NOT NULL AS is_complete,
    CASE WHEN kept.page_size IS NULL THEN place END AS resume_position
FROM (SELECT extract_id, entity, max(place) AS place FROM walk GROUP BY ALL)
JOIN (
    SELECT extract_id, entity, count(*) AS pages, count(*) FILTER (NOT is_usable) AS unusable_pages
    FROM landed GROUP BY ALL
) USING (extract_id, entity)
LEFT JOIN (SELECT extract_id, entity, sum(records) AS kept_records FROM kept GROUP BY ALL)
    USING (extract_id, entity)
LEFT JOIN kept USING (extract_id, entity, place)
