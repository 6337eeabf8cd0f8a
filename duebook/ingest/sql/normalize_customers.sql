SELECT
    record ->> '$.Id' AS customer_id,
    coalesce(record ->> '$.DisplayName', '') AS display_name,
    record ->> '$.PrimaryEmailAddr.Address' AS email,
    record ->> '$.BillAddr.City' AS city,
    record ->> '$.BillAddr.Country' AS country,
    TRY_CAST(coalesce(record ->> '$.Balance', '0') AS DECIMAL(18, 2)) AS balance,
    TRY_CAST(left(record ->> '$.MetaData.CreateTime', 10) AS DATE) AS created_date
FROM {{ingest/current_records}}
WHERE entity = 'Customer'
