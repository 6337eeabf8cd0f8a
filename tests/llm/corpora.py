"""Builders for small synthetic test corpora."""

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duebook.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from duebook.plain_sql import load_statement
from tests.ledgers import make_arrow_table

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n",
    "one",
    "Ünï çödé \U0001f600 ΣΑΣ\u00a0nbsp\x0bvt\x1cfs İ",
    "1 2 3 4 5",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size words hashes start fingerprint score spans kept document dropped revision pattern terms toxic n count item"
).split()


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_document_rows(
    texts: Sequence[str | None] | Mapping[int, str | None],
) -> list[dict]:
    id_text_pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or 0}
        for doc_id, text in id_text_pairs
    ]


def create_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with operators' internal columns."""
    df = spark.createDataFrame(
        make_arrow_table(DOCUMENTS, rows), DOCUMENTS.schema
    ).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def add_duplicate_and_null_id_rows(rows: list[dict]) -> list[dict]:
    """Return ``rows`` plus two copies of the first row: an exact duplicate and one with a null ``doc_id``."""
    return [*rows, rows[0], rows[0] | {"doc_id": None}]


def write(
    folder: Path,
    rows: list[dict],
    labels: Sequence[dict] = (),
    benchmark: Sequence[dict] = (),
) -> str:
    for layout, table_rows in (
        (DOCUMENTS, rows),
        (LABELS, labels),
        (BENCHMARK, benchmark),
    ):
        pq.write_table(
            make_arrow_table(layout, list(table_rows)),
            folder / f"{layout.name}.parquet",
        )
    return str(folder)


def read(folder: str, table_name: str = DOCUMENTS.name) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_duckdb_query(folder: str, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{DOCUMENTS.name}.parquet").create_view(
            DOCUMENTS.name
        )
        return pa.table(connection.sql(load_statement(f"llm/{query_name}")))
