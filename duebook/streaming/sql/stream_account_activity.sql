WITH postings AS (
    SELECT DISTINCT *, CAST(recorded_at AS DATE) > last_day(posting_date) AS is_late FROM gl_postings
)
SELECT
    gl_account,
    CAST(date_trunc('month', posting_date) AS DATE) AS month_start,
    account_name IS NOT NULL AS is_mapped,
    count(*) AS posting_count,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS net_amount,
    count(*) FILTER (is_late) AS late_postings,
    CAST(sum(if(is_late, amount, 0)) AS DECIMAL(28, 2)) AS late_amount
FROM postings LEFT JOIN coa_mapping USING (gl_account)
GROUP BY ALL
