"""Report page and period comparison queries over a directory of tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from duebook.defaults import CALENDAR_DATE_RANGE, REPORTING_DATE
from duebook.ledger.queries import ar_aging, invoice_detail
from duebook.ledger.views import filter_known_customers
from duebook.reports import insights, pages, periods
from duebook.reports.calendar import calendar, with_daily_revenue
from duebook.reports.filters import NO_FILTER, ReportFilter
from duebook.reports.measures import MEASURES, evaluate_measures
from duebook.reports.model import ReportModel
from duebook.reports.periods import Timeline
from duebook.schemas import CUSTOMERS, INVOICES, PREDICTIONS
from duebook.sources import open_source, read_tables


def report_calendar(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the reporting calendar with labels, flags relative to ``as_of``, and daily revenue."""
    return with_daily_revenue(
        calendar(spark, *CALENDAR_DATE_RANGE, as_of),
        invoice_detail(spark, folder, as_of),
    )


def receivables_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and receivables KPIs by country and month, including all subtotals."""
    return pages.compute_receivables_kpis(
        *read_tables(spark, folder, INVOICES, CUSTOMERS)
    )


def customer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return status counts, overdue rate, collection rate and health bands for each customer."""
    return pages.build_customer_scorecard(
        *read_tables(spark, folder, INVOICES, CUSTOMERS)
    )


def financial_statements_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return financial statement ratios and their traffic-light indicators by country and invoice year."""
    detail_df = invoice_detail(spark, folder).withColumn(
        "invoice_year", year("invoice_date")
    )
    return pages.statement_ratios(detail_df, ["country", "invoice_year"])


def _load_country_timeline(spark: SparkSession, folder: str, unit: str) -> Timeline:
    return Timeline.of(
        invoice_detail(spark, folder), ["country"], unit, CALENDAR_DATE_RANGE
    )


def _with_variance(rows: DataFrame, period: str) -> DataFrame:
    change = periods.revenue_change(period)
    return rows.withColumns(
        {"variance": change.numerator, "variance_ratio": change.value}
    )


def period_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-, quarter- and year-to-date revenue and receivables by calendar date and country."""
    daily_df = (
        _load_country_timeline(spark, folder, "day").with_to_date().periods("day")
    )
    return daily_df.drop("grain", *periods.AMOUNTS).withColumnRenamed(
        "period_start", "calendar_date"
    )


def trailing_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return trailing 3-, 6- and 12-month revenue measures by calendar date and country."""
    daily_df = (
        _load_country_timeline(spark, folder, "day").with_trailing().periods("day")
    )
    return daily_df.drop("grain", *periods.AMOUNTS).withColumnRenamed(
        "period_start", "calendar_date"
    )


def revenue_quarter_over_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly and quarterly revenue with the full prior quarter, by country."""
    comparison_df = (
        _load_country_timeline(spark, folder, "month")
        .with_prior("quarter")
        .periods("month", "quarter")
    )
    return _with_variance(comparison_df, "quarter").drop(
        "outstanding_ar", "prior_quarter_ar"
    )


def revenue_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare revenue and receivables year over year by country, at day, month, quarter and year grain."""
    timeline = _load_country_timeline(spark, folder, "day").with_prior_year()
    return _with_variance(timeline.periods("day", "month", "quarter", "year"), "year")


def ar_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly receivables turnover by country."""
    monthly_df = (
        _load_country_timeline(spark, folder, "month")
        .with_prior("month")
        .periods("month")
    )
    return monthly_df.select(
        "country",
        col("period_start").alias("month_start"),
        "revenue",
        "outstanding_ar",
        "prior_month_ar",
        periods.ar_turnover().alias("turnover"),
    )


def revenue_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-over-month revenue by customer, with a growth flag, trend arrow and trend label."""
    invoices_df, customers_df = read_tables(spark, folder, INVOICES, CUSTOMERS)
    monthly_df = (
        Timeline.of(invoices_df, ["customer_id"], "month")
        .with_prior("month")
        .periods("month")
    )
    return _with_variance(
        filter_known_customers(monthly_df, customers_df), "month"
    ).select(
        "customer_id",
        col("period_start").alias("month_start"),
        "revenue",
        col("prior_month_revenue").alias("prior_revenue"),
        "variance",
        "variance_ratio",
        periods.growth_flag(col("variance")).alias("growth_flag"),
        periods.trend_arrow(col("variance")).alias("trend_arrow"),
        insights.revenue_trend_insight().verdict.alias("trend"),
    )


def revenue_moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Return 3- and 6-month moving averages and rolling 12-month revenue by customer."""
    invoices_df, customers_df = read_tables(spark, folder, INVOICES, CUSTOMERS)
    monthly_df = (
        Timeline.of(invoices_df, ["customer_id"], "month")
        .with_trailing()
        .periods("month")
    )
    averages_df = monthly_df.drop("grain", "outstanding_ar").withColumnRenamed(
        "period_start", "month_start"
    )
    return filter_known_customers(averages_df, customers_df)
