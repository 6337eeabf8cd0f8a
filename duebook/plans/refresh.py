"""Daily report refresh that publishes one consistent set of snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from duebook.defaults import CALENDAR_DATE_RANGE
from duebook.functions.money import total
from duebook.ledger.accounts import (
    BALANCE_SHEET,
    PROFIT_AND_LOSS,
    bs_structure,
    pl_structure,
)
from duebook.ledger.quality import enforce_constraints
from duebook.operators.rows import union_all
from duebook.parallel import parallel_map
from duebook.reports.calendar import calendar
from duebook.reports.model import MODEL_OUTPUTS, ReportModel
from duebook.schemas import DAY, FORECAST, INVOICES, TOTAL, Layout
from duebook.sources import Source, Versions, files
from duebook.sources.tables import create_empty_df

STATEMENTS = {"pl_structure": PROFIT_AND_LOSS, "bs_structure": BALANCE_SHEET}

# Per snapshot, the (amount, date) columns whose control total and date range are reported to verify the refresh.
CONTROL_COLUMNS = {
    "invoice_detail": ("amount", "invoice_date"),
    "ar_aging": ("balance", "invoice_date"),
    "sales_summary": ("total_revenue", "revenue_month"),
    "cash_received": ("total_received", "payment_month"),
    "calendar": (None, "calendar_date"),
    FORECAST.name: ("forecast_revenue", "forecast_month"),
}


def refresh_reports(
    source: Source,
    reports_dir: str,
    as_of: date,
    date_range: tuple[date, date] = CALENDAR_DATE_RANGE,
) -> DataFrame:
    """Publish the views, calendar and any model outputs to ``reports_dir``; return one summary row per snapshot.

    The set becomes visible only once all of it is written and validated, so readers never see a mix of
    two days, and a failed refresh leaves the previous set in place. Payment lines and liquidity are
    also published if the source has payment links and postings.
    """
    with Versions(source.spark, reports_dir).next() as staging_dir:
        snapshots = write_in_parallel(
            _build_snapshots(source, as_of, date_range), staging_dir
        )
        # Reports require a one-to-one relationship between these two snapshots and the predictions.
        invoice_snapshots = {
            name: snapshots[name] for name in ("invoice_detail", "ar_aging")
        }
        enforce_constraints(
            {
                Layout.of(name, INVOICES.key, df.schema): df
                for name, df in invoice_snapshots.items()
            }
        )
    return union_all(_summarize_snapshot(name, df) for name, df in snapshots.items())


def load_published_model(
    spark: SparkSession, reports_dir: str, as_of: date
) -> ReportModel:
    """Load the report model from the latest published snapshots. Missing model outputs are read as empty."""
    version_dir = Versions(spark, reports_dir).current()
    if version_dir is None:
        raise FileNotFoundError(f"no report snapshots were published in {reports_dir}")
    file_names = files.list_names(spark, version_dir)

    def read_snapshot(name: str, default: DataFrame | None = None) -> DataFrame | None:
        return (
            spark.read.parquet(f"{version_dir}/{name}.parquet")
            if f"{name}.parquet" in file_names
            else default
        )

    return ReportModel(
        as_of,
        *map(read_snapshot, ("invoice_detail", "sales_summary", "cash_received")),
        *(
            read_snapshot(layout.name, create_empty_df(spark, layout))
            for layout in MODEL_OUTPUTS
        ),
        accounts=union_all(
            read_snapshot(name).withColumn("statement", lit(statement))
            for name, statement in STATEMENTS.items()
        ),
        lines=read_snapshot("invoice_lines"),
        liquidity=read_snapshot("liquidity"),
    )


def write_in_parallel(
    tables: dict[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``<output_dir>/<name>.parquet`` and return DataFrames over those files."""
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str) -> DataFrame:
        tables[name].write.parquet(f"{output_dir}/{name}.parquet")
        return spark.read.schema(tables[name].schema).parquet(
            f"{output_dir}/{name}.parquet"
        )

    return dict(zip(tables, parallel_map(spark, write_table, tables)))


def _build_snapshots(
    source: Source, as_of: date, date_range: tuple[date, date]
) -> dict[str, DataFrame]:
    model = ReportModel.of(source, as_of)
    snapshots = {
        "invoice_detail": model.detail,
        "ar_aging": model.aging,
        "sales_summary": model.sales,
        "cash_received": model.cash,
        "pl_structure": pl_structure(model.accounts),
        "bs_structure": bs_structure(model.accounts),
        "calendar": calendar(source.spark, *date_range, as_of),
        "invoice_lines": model.lines,
        "liquidity": model.liquidity,
        **{
            layout.name: source.read(layout)
            for layout in MODEL_OUTPUTS
            if source.has(layout)
        },
    }
    return {name: df for name, df in snapshots.items() if df is not None}


def _summarize_snapshot(name: str, df: DataFrame) -> DataFrame:
    amount_col, date_col = CONTROL_COLUMNS.get(name, (None, None))
    date_expr = col(date_col) if date_col else lit(None).cast(DAY)
    return df.select(
        lit(name).alias("snapshot_name"),
        count("*").alias("row_count"),
        total(amount_col or lit(None).cast(TOTAL)).alias("control_total"),
        F.min(date_expr).alias("first_date"),
        F.max(date_expr).alias("last_date"),
    )
