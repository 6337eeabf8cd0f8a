SELECT
    customer_id, customer_name,
    CAST(sum(if(aging_bucket = 'Current', balance, 0)) AS DECIMAL(28, 2)) AS not_due,
    CAST(sum(if(aging_bucket = '1-30 Days', balance, 0)) AS DECIMAL(28, 2)) AS days_1_30,
    CAST(sum(if(aging_bucket = '31-60 Days', balance, 0)) AS DECIMAL(28, 2)) AS days_31_60,
    CAST(sum(if(aging_bucket = '61-90 Days', balance, 0)) AS DECIMAL(28, 2)) AS days_61_90,
    CAST(sum(if(aging_bucket = '90+ Days', balance, 0)) AS DECIMAL(28, 2)) AS days_over_90,
    CAST(sum(balance) AS DECIMAL(28, 2)) AS total_balance,
    min(due_date) AS oldest_due_date,
    CAST(sum(balance) AS DOUBLE) / sum(sum(balance)) OVER () AS share_of_ar
FROM {{ledger/ar_aging}}
GROUP BY customer_id, customer_name
