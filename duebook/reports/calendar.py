"""Date dimension shared by all report tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    lit,
    month,
    quarter,
    weekofyear,
    year,
)

from duebook.functions.dates import month_index
from duebook.functions.money import total


def calendar(spark: SparkSession, start: date, end: date, as_of: date) -> DataFrame:
    """Build the date dimension: one row per day with English labels and period flags relative to ``as_of``.

    ``is_prior_year`` marks the same month a year earlier, not that whole year.
    """
    calendar_date = col("calendar_date")
    weekday = F.weekday(calendar_date) + 1
    months_ago = month_index(lit(as_of)) - month_index(calendar_date)
    day_offsets = spark.range((end - start).days + 1, numPartitions=1)
    return day_offsets.select(
        date_add(lit(start), col("id").cast("int")).alias("calendar_date")
    ).withColumns(
        {
            "calendar_year": year(calendar_date),
            "quarter_number": quarter(calendar_date),
            "quarter_label": date_format(calendar_date, "QQQ yyyy"),
            "month_number": month(calendar_date),
            "month_name": date_format(calendar_date, "MMMM"),
            "month_short": date_format(calendar_date, "MMM"),
            "month_year": date_format(calendar_date, "MMM yyyy"),
            "month_sort": year(calendar_date) * 100 + month(calendar_date),
            "iso_week": weekofyear(calendar_date),
            "weekday_number": weekday,
            "day_name": date_format(calendar_date, "EEEE"),
            "is_weekend": weekday > 5,
            "is_weekday": weekday <= 5,
            "is_current_month": months_ago == 0,
            "is_current_year": year(calendar_date) == as_of.year,
            "is_prior_month": months_ago == 1,
            "is_prior_year": months_ago == 12,
        }
    )


def with_daily_revenue(calendar_df: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add each day's billed revenue to the calendar; revenue is null on days without invoices."""
    daily_revenue = invoices.groupBy(col("invoice_date").alias("calendar_date")).agg(
        total("amount").alias("revenue")
    )
    return calendar_df.join(daily_revenue, "calendar_date", "left")
