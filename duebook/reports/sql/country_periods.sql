-- Every country and calendar period, paired with each day on which that country was invoiced.
WITH billed AS (
    SELECT country, invoice_date, sum(amount) AS amount, sum(balance) FILTER (balance > 0) AS owed
    FROM {{ledger/invoice_detail}}
    WHERE invoice_date BETWEEN DATE '2022-01-01' AND DATE '2027-12-31'
    GROUP BY ALL
), periods AS (
    SELECT DISTINCT grain, CAST(date_trunc(grain, calendar_date) AS DATE) AS period_start
    FROM (
        SELECT calendar_date, unnest(['day', 'month', 'quarter', 'year']) AS grain
        FROM generate_series(DATE '2022-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days(calendar_date)
    )
)
SELECT *, unnest((SELECT list(periods) FROM periods), recursive := true) FROM billed
