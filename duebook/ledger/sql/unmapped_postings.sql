SELECT
    gl_account,
    count(*) AS posting_count,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS net_amount,
    CAST(date_trunc('month', min(posting_date)) AS DATE) AS first_month,
    CAST(date_trunc('month', max(posting_date)) AS DATE) AS last_month
FROM (SELECT DISTINCT * FROM gl_postings) ANTI JOIN coa_mapping USING (gl_account)
GROUP BY gl_account
