WITH RECURSIVE family AS (
    FROM customer_parents
    WHERE customer_id IN (SELECT customer_id FROM stg_customers)
        AND parent_id IN (SELECT customer_id FROM stg_customers)
), links(member_id, other_id) AS (
    SELECT a.customer_id, b.customer_id
    FROM stg_customers a JOIN stg_customers b USING (display_name)
    WHERE display_name <> ''
    UNION ALL SELECT customer_id, parent_id FROM family
    UNION ALL SELECT parent_id, customer_id FROM family
), reached(customer_id, member_id) AS (
    SELECT customer_id, customer_id FROM stg_customers
    UNION
    SELECT customer_id, other_id FROM reached JOIN links USING (member_id)
), owed(member_id, owed) AS (
    SELECT customer_id, sum(balance) FROM stg_invoices WHERE balance > 0 GROUP BY ALL
)
SELECT
    customer_id,
    min(member_id) AS group_id,
    count(*) AS group_size,
    CAST(coalesce(sum(owed), 0) AS DECIMAL(28, 2)) AS group_balance
FROM reached LEFT JOIN owed USING (member_id)
GROUP BY customer_id
