-- Each page of a known entity once, with whether it can be read and the records that it holds.
SELECT
    * EXCLUDE (document),
    coalesce(json_type(document, '$.QueryResponse') = 'OBJECT', false) AS is_readable,
    CASE WHEN json_type(document, '$.QueryResponse.' || entity) = 'ARRAY'
        THEN CAST(json_extract(document, '$.QueryResponse.' || entity) AS JSON[])
        ELSE []
    END AS records
FROM (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document
    FROM entity_pages
    WHERE entity IN ('Customer', 'Invoice', 'Payment')
)
