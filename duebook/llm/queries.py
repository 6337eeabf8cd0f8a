"""Queries that run each operator on the full corpus in a source folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, sha2

from duebook.llm import (
    decontamination,
    identifiers,
    language,
    lines,
    mixing,
    near_duplicates,
    privacy,
    quality,
    secret_scan,
    token_counts,
    toxicity,
)
from duebook.llm.segmentation import PieceVocabulary
from duebook.llm.spans import span_report
from duebook.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from duebook.llm.vocabularies import TokenizerFile
from duebook.sources import read_tables, scratch_path

DEFAULT_RECIPE = mixing.Recipe(mixing.cyclic_weights(5, 2, 1), max_epochs=3)
COUNTING_TOKENIZER = "byte_bpe_50k.tiktoken"
MULTILINGUAL_PIECES = "byte_bpe_multi_50k.tiktoken"


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching items."""
    return decontamination.mark_contaminated(
        *read_tables(spark, folder, DOCUMENTS, BENCHMARK)
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicates.group_near_duplicates(_read_documents(spark, folder))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix, with its source's target."""
    quota = col("quotas")[0]
    return mixing.plan_mix(_read_documents(spark, folder), DEFAULT_RECIPE).select(
        "doc_id",
        "size",
        quota["source_size"].alias("source_size"),
        quota["target"].alias("target"),
        "taken",
        quota["source"].alias("source"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and keep/drop decision under the prose policy."""
    metrics = quality.write_quality_metrics(
        _read_documents(spark, folder), scratch_path(spark, "quality")
    )
    return quality.apply_policy(metrics, quality.PROSE_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the spans in each document that contain PII or terms that could reveal it."""
    sanitised = privacy.sanitise(_read_documents(spark, folder))
    return sanitised.select("doc_id", *span_report(col("spans"), identifiers.KINDS))


def language_predictions(
    spark: SparkSession, folder: str, pieces: str = MULTILINGUAL_PIECES
) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = _read_documents(spark, folder)
    held_out = _in_fold(2, of=4)
    model = language.train_languages(
        documents.filter(~held_out), PieceVocabulary(TokenizerFile.read(pieces).ranks())
    )
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the spans in each document that contain credentials or other random-looking tokens."""
    documents = _read_documents(spark, folder)
    model = secret_scan.train_randomness_model(
        secret_scan.generate_training_samples(documents)
    )
    scanned = secret_scan.find_secrets(documents, model)
    return scanned.select(
        "doc_id", *span_report(col("spans"), secret_scan.PATTERN_KINDS)
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of common lines removed from each document and a SHA-256 of the remaining text."""
    deduplicated = lines.dedup_lines(_read_documents(spark, folder))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def token_totals(
    spark: SparkSession, folder: str, tokenizer: str = COUNTING_TOKENIZER
) -> DataFrame:
    """Commit the corpus to a new ledger and return document and token totals by source and language."""
    ledger = token_counts.TokenLedger(spark, scratch_path(spark, "tokens"))
    ledger.commit(
        "first load",
        token_counts.count_tokens(
            _read_documents(spark, folder), TokenizerFile.read(tokenizer)
        ),
    )
    return ledger.totals()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    documents, labels = read_tables(spark, folder, DOCUMENTS, LABELS)
    held_out = _in_fold(0, of=5)
    scores = toxicity.score_toxicity(
        documents, toxicity.train_toxicity(documents, labels.filter(~held_out))
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_tables(spark, folder, DOCUMENTS)[0]


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
