WITH aging AS {{ledger/ar_aging}}, debtors AS (
    SELECT
        customer_name,
        CAST(sum(balance) AS DECIMAL(28, 2)) AS name_balance,
        CAST(rank() OVER (ORDER BY sum(balance) DESC) AS INTEGER) AS debtor_rank
    FROM aging
    GROUP BY customer_name
)
SELECT
    customer_name, aging_bucket, CAST(sum(balance) AS DECIMAL(28, 2)) AS bucket_balance,
    name_balance, debtor_rank
FROM aging JOIN debtors USING (customer_name)
WHERE debtor_rank <= 8
GROUP BY ALL
