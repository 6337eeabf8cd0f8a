WITH RECURSIVE owed AS (
    SELECT customer_id, sum(balance) AS owed FROM stg_invoices WHERE balance > 0 GROUP BY ALL
), family(customer_id, member_id) AS (
    SELECT customer_id, customer_id FROM stg_customers
    UNION
    SELECT f.customer_id, p.customer_id FROM family f JOIN customer_parents p ON p.parent_id = f.member_id
), rooted(customer_id, root_id, depth) AS (
    SELECT customer_id, customer_id, 0
    FROM (SELECT customer_id FROM stg_customers UNION SELECT parent_id FROM customer_parents)
    ANTI JOIN customer_parents USING (customer_id)
    UNION ALL
    SELECT p.customer_id, root_id, depth + 1 FROM rooted r JOIN customer_parents p ON p.parent_id = r.customer_id
)
SELECT
    f.customer_id, root_id, depth,
    CAST(coalesce(sum(owed) FILTER (member_id = f.customer_id), 0) AS DECIMAL(28, 2)) AS own_balance,
    count(*) AS family_size,
    CAST(coalesce(sum(owed), 0) AS DECIMAL(28, 2)) AS family_balance
FROM family f
LEFT JOIN rooted r ON r.customer_id = f.customer_id
LEFT JOIN owed o ON o.customer_id = member_id
GROUP BY f.customer_id, root_id, depth
