SELECT customer_id, display_name AS customer_name, country, revenue_month, total_revenue, invoice_count
FROM (
    SELECT
        customer_id,
        trunc(invoice_date, 'month') AS revenue_month,
        CAST(sum(amount) AS DECIMAL(28, 2)) AS total_revenue,
        count(*) AS invoice_count
    FROM {namespace}.stg_invoices
    GROUP BY ALL
) JOIN {namespace}.stg_customers USING (customer_id)
