"""Set up a company's warehouse and register it in the catalog for SQL and reporting tools."""

import re
from collections.abc import Sequence
from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from duebook.functions.invoices import AGING_BUCKETS, AGING_LIMITS
from duebook.ledger.quality import enforce_constraints
from duebook.operators.rows import union_all
from duebook.parallel import parallel_map
from duebook.schemas import INPUT_TABLES, INVOICES, MODEL_TABLES, Layout
from duebook.sources import Source, Warehouse, files

TABLES = (*INPUT_TABLES, *MODEL_TABLES)

# A catalog stores views as SQL text. Each is defined in ``views/`` and matches the DataFrame function of the
# same name. They are listed in dependency order, with the amount and day-count columns whose control
# totals show whether a view is up to date.
VIEWS = {
    "vw_invoice_detail": ("amount", "days_past_due"),
    "vw_ar_aging": ("balance", "days_past_due"),
    "vw_sales_summary": ("total_revenue", None),
    "vw_cash_received": ("total_received", None),
    "vw_pl_structure": ("display_order", None),
    "vw_bs_structure": ("display_order", None),
    "vw_ml_invoice_features": ("bank_rate", "days_since_last_payment"),
}


def build_warehouse(
    source: Source,
    warehouse: Warehouse,
    namespace: str,
    as_of: date,
    optional_tables: Sequence[Layout] = (),
) -> DataFrame:
    """Load the five input tables, truncate the four model tables, and publish them with the seven views.

    Inputs are validated before anything is overwritten. ``optional_tables`` are copied if the source has them.
    """
    _validate_namespace(namespace)
    enforce_constraints({layout: source.read(layout) for layout in INPUT_TABLES})
    warehouse.load(source, [*INPUT_TABLES, *filter(source.has, optional_tables)])
    parallel_map(
        warehouse.spark, lambda layout: warehouse.table(layout).clear(), MODEL_TABLES
    )
    return publish_namespace(warehouse, namespace, as_of)


def publish_namespace(warehouse: Warehouse, namespace: str, as_of: date) -> DataFrame:
    """Register the warehouse in the namespace, with views dated ``as_of``; return each object's row count.

    The catalog tables then reflect every write, and each load updates the views' as-of date to its load date.
    """
    _validate_namespace(namespace)
    _create_views(warehouse, namespace, as_of)
    object_kinds = {layout.name: "table" for layout in TABLES} | dict.fromkeys(
        VIEWS, "view"
    )
    return union_all(
        warehouse.spark.table(f"{namespace}.{name}").select(
            lit(name).alias("object_name"),
            lit(kind).alias("object_kind"),
            count("*").alias("row_count"),
        )
        for name, kind in object_kinds.items()
    )


def set_views_as_of(warehouse: Warehouse, as_of: date) -> None:
    """Recreate the views with the given ``as_of`` date in every namespace that still points to this warehouse."""
    invoices = warehouse.table(INVOICES)
    for name in invoices.versions.pins():
        if not invoices.is_taken(name):
            _create_views(warehouse, name.partition(".")[0], as_of)


def compute_view_totals(spark: SparkSession, namespace: str) -> DataFrame:
    """Return each view's row count and control totals, queried through the catalog."""
    return union_all(
        spark.table(f"{namespace}.{view}").select(
            lit(view).alias("view_name"),
            count("*").alias("row_count"),
            F.sum(amount_col).cast("decimal(38, 4)").alias("control_total"),
            F.sum(days_col or lit(None)).cast("bigint").alias("days_total"),
        )
        for view, (amount_col, days_col) in VIEWS.items()
    )


def _create_views(warehouse: Warehouse, namespace: str, as_of: date) -> None:
    spark = warehouse.spark
    location = files.qualify_path(spark, f"{warehouse.root}/_namespace")
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION :location",
        {"location": location},
    )
    parallel_map(
        spark,
        lambda layout: warehouse.table(layout).expose(f"{namespace}.{layout.name}"),
        TABLES,
    )

    cases = " ".join(
        f"WHEN days_past_due <= {limit} THEN '{name}'"
        for name, limit in AGING_LIMITS.items()
    )
    params = {
        "namespace": namespace,
        "as_of": as_of.isoformat(),
        "aging_cases": f"{cases} ELSE '{AGING_BUCKETS[-1]}'",
    }
    for view in VIEWS:
        definition = (resources.files(__package__) / "views" / f"{view}.sql").read_text(
            encoding="utf-8"
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {namespace}.{view} AS\n{definition.format(**params)}"
        )


def _validate_namespace(namespace: str) -> None:
    if not re.fullmatch(r"[A-Za-z]\w*", namespace, re.ASCII):
        raise ValueError(
            f"a namespace is named with letters, digits and underscores, not {namespace!r}"
        )
