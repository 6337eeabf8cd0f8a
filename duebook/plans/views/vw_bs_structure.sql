SELECT
    gl_account, account_name, fs_line_item, section, subsection, display_order, sign,
    is_working_capital, is_kpi_numerator, is_kpi_denominator
FROM {namespace}.coa_mapping
WHERE statement = 'Balance Sheet'
ORDER BY display_order, gl_account
