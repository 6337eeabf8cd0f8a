SELECT
    calendar_date,
    CAST(year(calendar_date) AS INTEGER) AS calendar_year,
    CAST(quarter(calendar_date) AS INTEGER) AS quarter_number,
    'Q' || quarter_number || ' ' || calendar_year AS quarter_label,
    CAST(month(calendar_date) AS INTEGER) AS month_number,
    monthname(calendar_date) AS month_name,
    strftime(calendar_date, '%b') AS month_short,
    strftime(calendar_date, '%b %Y') AS month_year,
    CAST(strftime(calendar_date, '%Y%m') AS INTEGER) AS month_sort,
    CAST(week(calendar_date) AS INTEGER) AS iso_week,
    CAST(isodow(calendar_date) AS INTEGER) AS weekday_number,
    dayname(calendar_date) AS day_name,
    day_name IN ('Saturday', 'Sunday') AS is_weekend,
    NOT is_weekend AS is_weekday,
    month_sort = 202606 AS is_current_month,
    calendar_year = 2026 AS is_current_year,
    month_sort = 202605 AS is_prior_month,
    month_sort = 202506 AS is_prior_year,
    (SELECT CAST(sum(amount) AS DECIMAL(28, 2)) FROM {{ledger/invoice_detail}} WHERE invoice_date = calendar_date)
        AS revenue
FROM (
    SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2027-12-31', INTERVAL 1 DAY)) AS DATE) AS calendar_date
)
