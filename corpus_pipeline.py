"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination and source mixing.

Each stage takes the previous stage's output and the directory containing the ``labels`` and ``benchmark``
tables. All stages but the last preserve the input schema. Edge-case handling is documented in
:mod:`duebook.llm` and on each operator; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from duebook.llm.decontamination import decontaminate
from duebook.llm.lines import drop_common_lines
from duebook.llm.mixing import mix_sources
from duebook.llm.near_duplicates import drop_near_duplicates
from duebook.llm.queries import DEFAULT_RECIPE
from duebook.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from duebook.llm.toxicity import drop_toxic, train_toxicity
from duebook.sources import Export, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop every document it predicts to be toxic."""
    return drop_toxic(docs, train_toxicity(docs, Export(spark, sf_dir).read(LABELS)))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping each line in only one of them."""
    return drop_common_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, Export(spark, sf_dir).read(BENCHMARK))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, returning one row per sampled copy, numbered by ``epoch``."""
    return mix_sources(docs, DEFAULT_RECIPE).drop("taken_for")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table, materializing each stage's output as Parquet."""
    docs = Export(spark, sf_dir).read(DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), replacing=docs)
    return docs
