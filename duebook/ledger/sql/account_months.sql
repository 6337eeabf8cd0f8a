-- Every mapped account in every month of the ledger, with its signed movement.
WITH postings AS (
    SELECT DISTINCT *, CAST(date_trunc('month', posting_date) AS DATE) AS month_start FROM gl_postings
), grid AS (
    SELECT *, CAST(unnest(
        (SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM postings)
    ) AS DATE) AS month_start
    FROM coa_mapping
)
SELECT
    month_start, gl_account, statement, section, fs_line_item, is_working_capital,
    coalesce(sum(if(sign = 'Negative', -amount, amount)), 0) AS movement
FROM grid LEFT JOIN postings USING (gl_account, month_start)
GROUP BY ALL
