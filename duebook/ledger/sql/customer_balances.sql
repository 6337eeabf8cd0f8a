SELECT
    c.customer_id,
    c.balance AS stated_balance,
    CAST(coalesce(sum(i.balance), 0) AS DECIMAL(28, 2)) AS balance,
    count(i.invoice_id) AS unpaid_invoices,
    CAST(coalesce(sum(i.balance), 0) - c.balance AS DECIMAL(28, 2)) AS correction
FROM stg_customers c LEFT JOIN stg_invoices i ON i.customer_id = c.customer_id AND i.balance > 0
GROUP BY c.customer_id, c.balance
