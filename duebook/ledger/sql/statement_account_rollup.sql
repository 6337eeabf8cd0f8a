SELECT
    statement, depth,
    if(depth >= 1, a.section, NULL) AS section,
    if(depth >= 2, a.subsection, NULL) AS subsection,
    if(depth >= 3, a.account_name, NULL) AS account_name,
    count(*) AS account_count
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM coa_mapping) a
WHERE statement IN ('P&L', 'Balance Sheet')
GROUP BY ALL
