"""Morning pipeline: score with the saved models, refresh snapshots and publish report pages."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from duebook.functions.money import coalesce_zero, total
from duebook.functions.risk import HIGH, LOW, MEDIUM
from duebook.ml.store import ModelStore
from duebook.operators.rows import join_groups, union_all
from duebook.plans.refresh import (
    load_published_model,
    refresh_reports,
    write_in_parallel,
)
from duebook.plans.scoring import run_scoring
from duebook.reports.filters import NO_FILTER
from duebook.reports.visuals import VISUALS
from duebook.schemas import FRACTION, TOTAL
from duebook.sources import Versions, Warehouse

UNSCORED = "Unscored"


def run_morning_pipeline(
    warehouse: Warehouse, store: ModelStore, reports_dir: str, run_at: datetime
) -> DataFrame:
    """Score the warehouse, refresh the snapshots in ``reports_dir`` and publish all pages from them.

    Returns a daily summary for the collections team: prediction and call list statistics per risk tier,
    joined with the headline KPIs.
    """
    spark, as_of = warehouse.spark, run_at.date()
    run_scoring(warehouse, warehouse, store, run_at)
    refresh_reports(warehouse, reports_dir, as_of)
    pages = publish_pages(spark, reports_dir, as_of)

    tiers = spark.range(1).select(
        explode(lit([HIGH, MEDIUM, LOW, UNSCORED])).alias("risk_tier")
    )
    predictions = load_published_model(spark, reports_dir, as_of).predictions.select(
        "risk_tier", "overdue_probability"
    )
    call_list = (
        pages["call_list"].select("risk_tier", "balance").fillna(UNSCORED, "risk_tier")
    )
    tier_summary = (
        union_all([tiers, predictions, call_list])
        .groupBy("risk_tier")
        .agg(
            count("overdue_probability").alias("predictions"),
            F.min("overdue_probability").alias("min_probability"),
            F.max("overdue_probability").alias("max_probability"),
            count("balance").alias("listed_invoices"),
            coalesce_zero(total("balance")).alias("listed_balance"),
        )
    )
    kpi_cols = [
        "total_revenue",
        "outstanding_ar",
        "high_risk_invoices",
        "next_month_forecast",
    ]
    return join_groups(
        tier_summary,
        pages["overview"].select(*kpi_cols, col("model_auc").cast(FRACTION)),
        by=[],
    )


def publish_pages(
    spark: SparkSession, reports_dir: str, as_of: date
) -> dict[str, DataFrame]:
    """Write every visual's data as one version of ``<reports_dir>/pages``, reading only the latest snapshots."""
    model = load_published_model(spark, reports_dir, as_of).with_stored_pairs()
    with Versions(spark, f"{reports_dir}/pages").next() as staging_dir:
        return write_in_parallel(
            {name: visual(model, NO_FILTER) for name, visual in VISUALS.items()},
            staging_dir,
        )


def unpivot_pages(pages: dict[str, DataFrame]) -> DataFrame:
    """Unpivot charts, lists and matrices into one long table for BI tools, with up to three labels per value."""

    def to_long_format(
        visual: str,
        df: DataFrame,
        value_col: str,
        *label_cols: str,
        **extra_cols: Column,
    ) -> DataFrame:
        return df.select(
            lit(visual).alias("visual"),
            *(
                col(label).cast("string").alias(f"label_{index}")
                for index, label in enumerate(label_cols, start=1)
            ),
            col(value_col).cast(TOTAL).alias("cell_value"),
            *(column.alias(name) for name, column in extra_cols.items()),
        )

    bound_cols = [col(f"{side}_bound").alias(side) for side in ("lower", "upper")]
    band_df = pages["forecast_band"].unpivot(
        "forecast_month", bound_cols, "side", "bound"
    )
    call_list_cols = ["balance", "invoice_id", "risk_tier", "top_risk_factor"]
    account_cols = ["account_count", "section", "subsection", "account_name"]
    visuals = [
        to_long_format("status_counts", pages["status_mix"], "invoice_count", "status"),
        to_long_format(
            "debtors",
            pages["top_debtors"],
            "bucket_balance",
            "customer_name",
            "aging_bucket",
        ),
        to_long_format(
            "revenue",
            pages["actual_vs_forecast"].dropna(subset="actual_revenue"),
            "actual_revenue",
            "month_start",
        ),
        to_long_format(
            "scenarios",
            pages["scenario_lines"],
            "forecast_revenue",
            "forecast_month",
            "scenario",
        ),
        to_long_format("band", band_df, "bound", "forecast_month", "side"),
        to_long_format(
            "call_list",
            pages["call_list"],
            *call_list_cols,
            list_position=col("priority_rank"),
        ),
        *(
            to_long_format(matrix, pages[matrix], *account_cols, depth=col("depth"))
            for matrix in ("pl_matrix", "bs_matrix")
        ),
    ]
    return union_all(visuals).select(
        "visual",
        "depth",
        "label_1",
        "label_2",
        "label_3",
        "cell_value",
        "list_position",
    )
