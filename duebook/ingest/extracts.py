"""Completeness checks for paginated extracts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
)

from duebook.functions.money import coalesce_zero
from duebook.sources.pages import RECORD_SCHEMAS, parse_pages
from duebook.sources import materialize

EXTRACT_KEY = ["extract_id", "entity"]
FIRST_POSITION = 1
# Maximum pages sorted in one window partition. Longer extracts are linked across blocks afterwards.
PAGES_PER_BLOCK = 65_536


def extract_completeness(
    pages: DataFrame, block_pages: int = PAGES_PER_BLOCK
) -> DataFrame:
    """Return page counts, record counts and the resume position, if any, per extract and entity.

    Pagination is traced from position 1. A full page links to the next position and a partial page ends
    the extract; a position without a usable page marks an interruption. If a position was fetched more
    than once, the latest usable attempt is used.
    """
    positions = materialize(_summarize_positions(pages))
    usable_pages = positions.filter(col("records").isNotNull())
    full_pages = usable_pages.filter(col("records") >= col("page_size"))
    end_positions = _traverse_from_start(_link_page_runs(full_pages, block_pages))

    is_complete = col("has_last_page").isNotNull()
    return (
        positions.groupBy(*EXTRACT_KEY)
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("pages", "unusable_pages", "records")
            )
        )
        .join(end_positions, EXTRACT_KEY, "left")
        .withColumn("position", coalesce("leads_to", lit(FIRST_POSITION)))
        .join(
            usable_pages.select(
                *EXTRACT_KEY, "position", lit(True).alias("has_last_page")
            ),
            [*EXTRACT_KEY, "position"],
            "left",
        )
        .select(
            *EXTRACT_KEY,
            "pages",
            "unusable_pages",
            "records",
            is_complete.alias("is_complete"),
            when(~is_complete, col("position")).alias("resume_position"),
        )
    )


def _summarize_positions(pages: DataFrame) -> DataFrame:
    """Count fetch attempts per position, with the page size and record count of the latest usable attempt."""
    attempts = parse_pages(
        pages, dict.fromkeys(RECORD_SCHEMAS, "struct<Id: string>")
    ).select(
        "page_id",
        "fetched_at",
        *EXTRACT_KEY,
        col("start_position").cast("bigint").alias("position"),
        "page_size",
        (col("is_readable") & (col("page_size") > 0)).alias("is_usable"),
        array_size("records").alias("records"),
    )
    recency = when(col("is_usable"), struct("fetched_at", "page_id"))
    return (
        attempts.distinct()
        .groupBy(*EXTRACT_KEY, "position")
        .agg(
            count("*").alias("pages"),
            count_if(~col("is_usable")).alias("unusable_pages"),
            max_by("page_size", recency).alias("page_size"),
            max_by("records", recency).alias("records"),
        )
    )


def _link_page_runs(full_pages: DataFrame, block_pages: int) -> DataFrame:
    """Link each full page directly to the position after its contiguous run of equally sized pages."""
    page_number = floor(col("position") / col("page_size"))
    partition_cols = [*EXTRACT_KEY, "page_size", "offset", "block"]
    # Gaps and islands: page number minus row number is constant within a contiguous run.
    run_id = page_number - row_number().over(
        Window.partitionBy(*partition_cols).orderBy("position")
    )
    run_end = F.max("position").over(Window.partitionBy(*partition_cols, "run")) + col(
        "page_size"
    )
    return (
        full_pages.withColumns(
            {
                "offset": pmod("position", "page_size"),
                "block": floor(page_number / block_pages),
            }
        )
        .withColumn("run", run_id)
        .select(*EXTRACT_KEY, "position", run_end.alias("leads_to"))
    )


def _traverse_from_start(links: DataFrame) -> DataFrame:
    """Find the last position reachable from position 1 by pointer jumping, doubling each link's span per pass."""
    while True:
        next_links = links.toDF(*EXTRACT_KEY, "leads_to", "beyond")
        start_links = links.filter(col("position") == FIRST_POSITION).drop("position")
        if start_links.join(
            next_links, [*EXTRACT_KEY, "leads_to"], "left_semi"
        ).isEmpty():
            return start_links
        extended = links.join(next_links, [*EXTRACT_KEY, "leads_to"], "left")
        links = materialize(
            extended.select(
                *EXTRACT_KEY,
                "position",
                coalesce("beyond", "leads_to").alias("leads_to"),
            )
        )
