SELECT
    gl_account, statement,
    CAST(row_number() OVER (PARTITION BY statement ORDER BY display_order, gl_account) AS INTEGER) AS line_no,
    account_name, fs_line_item, section, subsection, display_order, sign,
    if(statement = 'P&L', NULL, is_working_capital) AS is_working_capital,
    is_kpi_numerator, is_kpi_denominator
FROM coa_mapping
WHERE statement IN ('P&L', 'Balance Sheet')
