"""Text spans: arrays of ``(kind, start, end)`` sorted by start. Offsets are in code points; ``end`` is exclusive."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, sha2, size, transform


def span_report(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return a count for each of ``kinds``, a digest of those spans for comparing runs, and all spans as a string."""

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*selected_kinds))

    def serialize(selected_spans: Column) -> Column:
        entries = transform(
            selected_spans,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return concat_ws(",", entries)

    return [
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]
