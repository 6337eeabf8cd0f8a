"""Table schemas and document helpers for a text corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from duebook.operators.skew import broadcast_if_small
from duebook.schemas import BIGINT, INT, TEXT, Field, Layout
from duebook.sources import materialize

DOC_ID = Field("doc_id", BIGINT, required=True)

DOCUMENTS = Layout(
    "documents",
    ("doc_id",),
    (
        DOC_ID,
        Field("text", TEXT),
        Field("lang", TEXT),
        Field("source", TEXT),
        Field("n_chars", BIGINT),
    ),
)
LABELS = Layout(
    "labels", ("doc_id",), (DOC_ID, Field("quality", INT), Field("toxic", INT))
)
BENCHMARK = Layout(
    "benchmark", ("item_id",), (Field("item_id", BIGINT), Field("text", TEXT))
)


def drop_null_ids(documents: DataFrame) -> DataFrame:
    return documents.filter(col("doc_id").isNotNull())


def select_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns. Null ids are dropped and null texts become empty strings."""
    return drop_null_ids(documents).select(
        "doc_id", coalesce("text", lit("")).alias("text"), *extra_columns
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded``. Texts are shuffled only if the ids cannot be broadcast."""
    ids = broadcast_if_small(materialize(excluded.select("doc_id")))
    return drop_null_ids(documents).join(
        ids, documents["doc_id"] == ids["doc_id"], "left_anti"
    )
