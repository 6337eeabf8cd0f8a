WITH payments AS (
    SELECT payment_date, amount, 'stored' AS fate FROM stg_payments
    UNION ALL
    SELECT payment_date, amount, if(payment_id IN (SELECT payment_id FROM stg_payments), 'refused', 'appended')
    FROM {{ingest/normalize_payments}}
)
SELECT
    CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
    count(*) FILTER (fate = 'stored') AS rows_before,
    count(*) FILTER (fate = 'appended') AS rows_appended,
    count(*) FILTER (fate = 'refused') AS rows_refused,
    count(*) FILTER (fate <> 'refused') AS rows_after,
    CAST(sum(if(fate = 'refused', 0, amount)) AS DECIMAL(28, 2)) AS amount_after
FROM payments
GROUP BY ALL
