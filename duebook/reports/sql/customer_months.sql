-- Every month of each customer's history, paired with each month in which they were invoiced.
WITH sales AS {{ledger/sales_summary}}, history AS (
    SELECT
        customer_id,
        CAST(unnest(generate_series(min(revenue_month), max(revenue_month), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM sales
    GROUP BY customer_id
)
SELECT customer_id, month_start, total_revenue, date_diff('month', revenue_month, month_start) AS months_ago
FROM history JOIN sales USING (customer_id)
