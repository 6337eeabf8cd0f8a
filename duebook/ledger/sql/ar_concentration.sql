WITH aging AS {{ledger/ar_aging}}, debts AS (
    SELECT CAST(year(invoice_date) AS INTEGER) AS invoice_year, customer_name, sum(balance) AS owed
    FROM aging
    GROUP BY GROUPING SETS ((invoice_year, customer_name), (customer_name))
), leaders AS (
    FROM debts QUALIFY rank() OVER (PARTITION BY invoice_year ORDER BY owed DESC) <= 8
), totals AS (
    SELECT invoice_year, count(*) AS top_names, CAST(sum(owed) AS DECIMAL(28, 2)) AS top_balance
    FROM leaders
    GROUP BY ALL
)
SELECT
    *,
    CAST(top_balance AS DOUBLE) / total_ar AS top_share,
    CAST(CAST((top_balance * 200 + total_ar) * 100 AS HUGEINT) // CAST(total_ar * 200 AS HUGEINT) AS INTEGER)
        AS top_percent
FROM (SELECT *, (SELECT CAST(sum(balance) AS DECIMAL(28, 2)) FROM aging) AS total_ar FROM totals)
