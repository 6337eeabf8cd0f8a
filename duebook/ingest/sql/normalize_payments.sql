SELECT
    record ->> '$.Id' AS payment_id,
    coalesce(record ->> '$.CustomerRef.value', '') AS customer_id,
    TRY_CAST(record ->> '$.TxnDate' AS DATE) AS payment_date,
    TRY_CAST(coalesce(record ->> '$.TotalAmt', '0') AS DECIMAL(18, 2)) AS amount,
    record ->> '$.PaymentMethodRef.name' AS payment_method
FROM {{ingest/current_records}}
WHERE entity = 'Payment'
