"""Parse raw responses from the interest rate feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_element_at, when

from duebook.functions.dates import month_start
from duebook.functions.json_text import parse_json_member
from duebook.schemas import FRACTION

DEFAULT_SERIES = "OVERNIGHT"


def parse_rate_observations(
    responses_df: DataFrame, series: str = DEFAULT_SERIES
) -> DataFrame:
    """Extract each response's last observation of ``series`` as the rate for the month it was fetched in.

    The feed's percentages are converted to fractions in ``bank_rate``. An invalid response yields a null
    rate instead of raising an error, with no fallback to an earlier observation.
    """
    schema = f"array<struct<`{series.replace('`', '``')}`: struct<v: string>>>"
    observations = parse_json_member(col("body"), "observations", schema)
    # A percentage with two decimal places matches the stored fraction's scale of four.
    percentage = try_element_at(observations, lit(-1))[series]["v"].try_cast(
        "decimal(5, 2)"
    )
    return responses_df.select(
        "response_id",
        "fetched_at",
        month_start(col("fetched_at").cast("date")).alias("indicator_date"),
        when(col("http_status") == 200, (percentage / 100).cast(FRACTION)).alias(
            "bank_rate"
        ),
    ).distinct()
