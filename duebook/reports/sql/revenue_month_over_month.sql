SELECT
    customer_id, month_start,
    max(total_revenue) FILTER (months_ago = 0) AS revenue,
    max(total_revenue) FILTER (months_ago = 1) AS prior_revenue,
    CAST(coalesce(revenue - prior_revenue, revenue, -prior_revenue) AS DECIMAL(28, 2)) AS variance,
    CAST(variance AS DOUBLE) / nullif(prior_revenue, 0) AS variance_ratio,
    CASE sign(variance) WHEN 1 THEN 'Growing' WHEN -1 THEN 'Declining' ELSE 'Flat' END AS growth_flag,
    CASE sign(variance) WHEN 1 THEN '▲' WHEN -1 THEN '▼' ELSE '—' END AS trend_arrow,
    CASE
        WHEN variance * sign(prior_revenue) * 20 > abs(prior_revenue) THEN 'growing'
        WHEN variance * sign(prior_revenue) * 20 < -abs(prior_revenue) THEN 'declining'
        ELSE 'stable'
    END AS trend
FROM {{reports/customer_months}}
GROUP BY customer_id, month_start
