WITH monthly AS (
    SELECT month_start, section, gl_account, CAST(sum(movement) AS DECIMAL(28, 2)) AS movement
    FROM {{ledger/account_months}}
    WHERE statement = 'Balance Sheet'
    GROUP BY month_start, section, ROLLUP (gl_account)
)
SELECT
    m.*,
    CAST(sum(o.movement) FILTER (o.month_start <= m.month_start) AS DECIMAL(28, 2)) AS closing_balance,
    CAST(sum(if(o.month_start <= m.month_start - INTERVAL 1 YEAR, o.movement, 0)) AS DECIMAL(28, 2))
        AS prior_year_balance
FROM monthly m JOIN monthly o ON m.section = o.section AND m.gl_account IS NOT DISTINCT FROM o.gl_account
GROUP BY ALL
