WITH quoted AS (
    SELECT DISTINCT
        response_id, fetched_at,
        (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)
            ->> '$.observations[#-1].OVERNIGHT.v' AS percentage
    FROM rate_responses
)
SELECT
    response_id,
    CAST(date_trunc('month', fetched_at) AS DATE) AS indicator_date,
    TRY_CAST(round(TRY_CAST(percentage AS DECIMAL(30, 15)) * 0.01, 4) AS DECIMAL(5, 4)) AS bank_rate
FROM quoted
