SELECT
    customer_id, month_start,
    max(total_revenue) FILTER (months_ago = 0) AS revenue,
    CAST(sum(total_revenue) FILTER (months_ago BETWEEN 0 AND 2) AS DOUBLE) / 3 AS average_3m,
    CAST(sum(total_revenue) FILTER (months_ago BETWEEN 0 AND 5) AS DOUBLE) / 6 AS average_6m,
    CAST(sum(total_revenue) FILTER (months_ago BETWEEN 0 AND 11) AS DECIMAL(28, 2)) AS rolling_12m
FROM {{reports/customer_months}}
GROUP BY customer_id, month_start
