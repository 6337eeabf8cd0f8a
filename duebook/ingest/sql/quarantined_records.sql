SELECT page_id, record_pos, entity, string_agg(field_path || ' ' || rule_name, ', ' ORDER BY field_no) AS reason
FROM {{ingest/broken_rules}}
GROUP BY ALL
UNION ALL
SELECT page_id, NULL, entity, 'unreadable_page' FROM {{ingest/landed_pages}} WHERE NOT is_readable
