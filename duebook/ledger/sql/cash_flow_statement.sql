WITH effects AS (
    SELECT
        month_start, cash_flow_category, m.fs_line_item,
        if(m.statement = 'Balance Sheet' AND ends_with(m.section, 'Assets'), -movement, movement) AS effect
    FROM {{ledger/account_months}} m JOIN coa_mapping USING (gl_account)
    WHERE m.statement IN ('P&L', 'Balance Sheet')
        AND cash_flow_category IN ('Operating', 'Investing', 'Financing') AND NOT is_non_cash
), monthly AS (
    SELECT month_start, cash_flow_category, fs_line_item, CAST(sum(effect) AS DECIMAL(28, 2)) AS cash_flow
    FROM effects
    GROUP BY month_start, ROLLUP (cash_flow_category, fs_line_item)
)
SELECT
    m.*,
    CAST(sum(o.cash_flow) FILTER (o.month_start BETWEEN date_trunc('year', m.month_start) AND m.month_start)
        AS DECIMAL(28, 2)) AS ytd_cash_flow,
    CAST(sum(if(o.month_start = m.month_start - INTERVAL 1 YEAR, o.cash_flow, 0)) AS DECIMAL(28, 2))
        AS prior_year_cash_flow
FROM monthly m JOIN monthly o
    ON m.cash_flow_category IS NOT DISTINCT FROM o.cash_flow_category
    AND m.fs_line_item IS NOT DISTINCT FROM o.fs_line_item
GROUP BY m.month_start, m.cash_flow_category, m.fs_line_item, m.cash_flow
