SELECT country, month_start AS revenue_month, total_revenue, invoice_count, outstanding_ar
FROM {{reports/receivables_kpis}}
WHERE grouping_level = 'country_month'
