WITH payments AS (
    SELECT record ->> '$.Id' AS payment_id, json_extract(record, '$.Line[*]') AS lines
    FROM {{ingest/current_records}}
    WHERE entity = 'Payment'
), links AS (
    SELECT *, unnest(range(CAST(greatest(json_array_length(line, '$.LinkedTxn'), 1) AS BIGINT))) AS link_pos
    FROM (SELECT payment_id, generate_subscripts(lines, 1) AS line_pos, unnest(lines) AS line FROM payments)
)
SELECT
    payment_id,
    CAST(row_number() OVER (PARTITION BY payment_id ORDER BY line_pos, link_pos) AS INTEGER) AS line_num,
    line ->> format('$.LinkedTxn[{}].TxnType', link_pos) AS txn_type,
    line ->> format('$.LinkedTxn[{}].TxnId', link_pos) AS txn_id,
    CASE WHEN link_pos = 0 THEN TRY_CAST(line ->> '$.Amount' AS DECIMAL(18, 2)) END AS amount
FROM links
