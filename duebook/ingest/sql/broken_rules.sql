-- One row per record and field whose rule it breaks.
WITH fields(entity, field_no, field_path, kind, max_length) AS (VALUES
    ('Customer', 1, 'Id', 'id', 50),
    ('Customer', 2, 'DisplayName', 'text', 200),
    ('Customer', 3, 'PrimaryEmailAddr.Address', 'text', 200),
    ('Customer', 4, 'BillAddr.City', 'text', 100),
    ('Customer', 5, 'BillAddr.Country', 'text', 100),
    ('Customer', 6, 'Balance', 'money', NULL),
    ('Customer', 7, 'MetaData.CreateTime', 'time', NULL),
    ('Invoice', 1, 'Id', 'id', 50),
    ('Invoice', 2, 'CustomerRef.value', 'text', 50),
    ('Invoice', 3, 'TxnDate', 'day', NULL),
    ('Invoice', 4, 'DueDate', 'optional day', NULL),
    ('Invoice', 5, 'TotalAmt', 'money', NULL),
    ('Invoice', 6, 'Balance', 'money', NULL),
    ('Payment', 1, 'Id', 'id', 50),
    ('Payment', 2, 'CustomerRef.value', 'text', 50),
    ('Payment', 3, 'TxnDate', 'day', NULL),
    ('Payment', 4, 'TotalAmt', 'money', NULL),
    ('Payment', 5, 'PaymentMethodRef.name', 'text', 50)
), sent AS (
    SELECT
        *,
        json_extract_string(record, '$.' || field_path) AS sent,
        CASE kind
            WHEN 'day' THEN sent
            WHEN 'optional day' THEN nullif(sent, '')
            WHEN 'time' THEN left(nullif(sent, ''), 10)
        END AS sent_day
    FROM {{ingest/landed_records}} JOIN fields USING (entity)
)
SELECT
    page_id, record_pos, entity, field_no, field_path,
    CASE
        WHEN sent IS NULL THEN CASE WHEN kind IN ('id', 'day') THEN 'missing' END
        WHEN length(sent) > max_length THEN 'too_long'
        WHEN kind = 'money' AND TRY_CAST(sent AS DECIMAL(18, 2)) IS NULL THEN 'out_of_range'
        WHEN sent_day IS DISTINCT FROM CAST(TRY_CAST(sent_day AS DATE) AS VARCHAR) THEN 'bad_date'
    END AS rule_name
FROM sent
WHERE rule_name IS NOT NULL
