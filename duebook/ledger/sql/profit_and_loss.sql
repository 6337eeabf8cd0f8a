WITH monthly AS (
    SELECT month_start, section, fs_line_item, CAST(sum(movement) AS DECIMAL(28, 2)) AS amount
    FROM {{ledger/account_months}}
    WHERE statement = 'P&L'
    GROUP BY ALL
)
SELECT
    m.month_start, section, fs_line_item, m.amount,
    CAST(sum(o.amount) FILTER (o.month_start BETWEEN date_trunc('year', m.month_start) AND m.month_start)
        AS DECIMAL(28, 2)) AS ytd_amount,
    CAST(sum(if(o.month_start = m.month_start - INTERVAL 1 YEAR, o.amount, 0)) AS DECIMAL(28, 2))
        AS prior_year_amount,
    CAST(m.amount - prior_year_amount AS DECIMAL(28, 2)) AS variance
FROM monthly m JOIN monthly o USING (section, fs_line_item)
GROUP BY m.month_start, section, fs_line_item, m.amount
