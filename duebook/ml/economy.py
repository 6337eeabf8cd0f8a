"""Macroeconomic model inputs: monthly indicators, latest values and forecast scenarios."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    day,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from duebook.functions.dates import month_start, months_after
from duebook.functions.invoices import is_unsettled
from duebook.ml.names import BASE, STRESS, UPSIDE

# Indicators used by the models, with defaults for any that were never reported.
INDICATOR_DEFAULTS = {
    "bank_rate": Decimal("0.05"),
    "cpi": Decimal("150"),
    "sector_index": Decimal("100"),
}
INDICATORS = tuple(INDICATOR_DEFAULTS)

# Per scenario: (additive rate shift, CPI multiplier, sector index multiplier).
SCENARIO_SHOCKS = {
    BASE: (Decimal("0"), Decimal("1"), Decimal("1")),
    STRESS: (Decimal("0.0075"), Decimal("1.05"), Decimal("0.92")),
    UPSIDE: (Decimal("-0.0025"), Decimal("0.98"), Decimal("1.05")),
}
HORIZON_MONTHS = 12


def with_indicators(df: DataFrame, macro: DataFrame, month: Column) -> DataFrame:
    """Left join the indicators dated exactly ``month``. Missing values are not forward-filled."""
    # The date is the primary key, so the broadcast holds twelve rows per year regardless of ledger size.
    monthly = macro.filter(day("indicator_date") == 1).select(
        "indicator_date", *INDICATORS
    )
    return df.join(broadcast(monthly), month == col("indicator_date"), "left").drop(
        "indicator_date"
    )


def get_latest_indicators(macro: DataFrame) -> DataFrame:
    """Return one row with each indicator's latest non-null value. The latest month often has only a rate."""

    def latest_non_null(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), col("indicator_date")))

    return macro.agg(
        *(
            coalesce(latest_non_null(name), lit(default)).alias(name)
            for name, default in INDICATOR_DEFAULTS.items()
        )
    )


def current_rate(macro: DataFrame) -> Column:
    """Return the latest known interest rate as a scalar subquery."""
    return get_latest_indicators(macro).select("bank_rate").scalar()


def build_macro_scenarios(
    macro: DataFrame, as_of: date, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Build each scenario's indicators, held constant over the ``horizon`` months after ``as_of``."""
    rate, cpi, sector = map(col, INDICATORS)
    scenario_type = (
        "struct<scenario: string, bank_rate: double, cpi: double, sector_index: double>"
    )
    scenario_structs = [
        struct(
            lit(name), rate + rate_shift, cpi * cpi_factor, sector * sector_factor
        ).cast(scenario_type)
        for name, (rate_shift, cpi_factor, sector_factor) in SCENARIO_SHOCKS.items()
    ]
    scenarios = get_latest_indicators(macro).select(inline(array(*scenario_structs)))
    return scenarios.select(
        explode(months_after(as_of, horizon)).alias("forecast_month"), "*"
    )


def find_macro_coverage_gaps(invoices: DataFrame, macro: DataFrame) -> DataFrame:
    """Find invoice months with missing indicators, for which the corresponding features default to 0."""
    monthly_counts = invoices.groupBy(
        month_start("invoice_date").alias("month_start")
    ).agg(
        count("*").alias("invoice_count"),
        count_if(is_unsettled()).alias("unsettled_invoices"),
    )
    missing_indicators = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in INDICATORS)
    )
    return (
        monthly_counts.join(macro, col("month_start") == col("indicator_date"), "left")
        .select(
            "month_start",
            col("indicator_date").isNotNull().alias("has_macro_row"),
            missing_indicators.alias("missing_indicators"),
            "invoice_count",
            "unsettled_invoices",
        )
        .filter(col("missing_indicators") != "")
    )
