SELECT entity, field_path, rule_name, count(*) AS violations
FROM {{ingest/broken_rules}}
GROUP BY ALL
UNION ALL
SELECT entity, 'Id', 'repeated_key', count(record ->> 'Id') - count(DISTINCT record ->> 'Id') AS repeats
FROM {{ingest/landed_records}}
GROUP BY entity
HAVING repeats > 0
