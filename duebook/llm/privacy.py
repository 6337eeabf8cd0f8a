"""Redact PII along with correlated terms that could re-identify it (Sánchez and Batet, 2016).

Masking an email address is not enough if the text retains a rare surname that only ever co-occurs with it.
A term's disclosure score for a protected entity is their document-level pointwise mutual information (PMI),
normalised by the entity's information content: 0 if they are independent, 1 if the term implies the entity.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    inline,
    log,
    map_from_entries,
    map_keys,
    octet_length,
    size,
    struct,
    try_divide,
    xxhash64,
)

from duebook.llm.identifiers import Span, canonicalize, find_identifiers
from duebook.llm.tables import select_texts
from duebook.llm.text import TERM, terms
from duebook.operators.skew import broadcast_if_small, lookup_join
from duebook.sources import materialize

PROTECTED = "protected"
GENERALISED = "generalised"
REMOVED = "removed"

_TERM = regex.compile(TERM)
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_SANITISED_TYPE = pa.struct([("spans", pa.list_(_SPAN_TYPE)), ("text", pa.string())])


@dataclass(frozen=True)
class PrivacyPolicy:
    """Protected entities and disclosure thresholds for redaction.

    Entities are the identifiers from :mod:`duebook.llm.identifiers` and the lowercase ``protected_terms``. A term
    scoring at least ``generalise_at`` is replaced by its nearest safe ancestor in the ``broader`` taxonomy, or else by
    a type placeholder; one scoring at least ``remove_at`` is deleted. A term and entity must co-occur in at least
    ``min_documents`` documents, and the entity must appear in more than one distinct text. Near-duplicates still
    count as evidence, so deduplicate first where that matters.
    """

    generalise_at: float = 0.8
    remove_at: float = 0.95
    min_documents: int = 3
    protected_terms: frozenset[str] = frozenset()
    broader: Mapping[str, str] = field(default_factory=dict)

    def entity_spans(self, text: str) -> list[Span]:
        words = _TERM.finditer(text if self.protected_terms else "")
        protected_spans = [
            Span(PROTECTED, *word.span())
            for word in words
            if word[0].lower() in self.protected_terms
        ]
        return find_identifiers(text) + protected_spans

    def sanitised(
        self, text: str, disclosures: Mapping[str, float]
    ) -> tuple[list[Span], str | None]:
        """Return the spans of entities and revealing terms, and the redacted text (``None`` if there are no spans)."""
        replacements = {
            span: f"<{span.kind.upper()}>" for span in self.entity_spans(text)
        }
        masked_offsets = {
            offset for span in replacements for offset in range(span.start, span.end)
        }
        for word in _TERM.finditer(text if disclosures else ""):
            term = word[0].lower()
            if term not in disclosures or masked_offsets.issuperset(
                range(*word.span())
            ):
                continue
            if disclosures[term] >= self.remove_at:
                replacements[Span(REMOVED, *word.span())] = ""
            else:
                replacements[Span(GENERALISED, *word.span())] = self._generalisation(
                    term, disclosures
                )

        spans = sorted(replacements, key=lambda span: span.start)
        parts = []
        cursor = 0
        for span in spans:
            if span.end > cursor:
                parts += text[cursor : span.start], replacements[span]
                cursor = span.end
        return spans, "".join([*parts, text[cursor:]]) if spans else None

    def _generalisation(self, term: str, disclosures: Mapping[str, float]) -> str:
        ancestor, visited = term, set()
        while ancestor in self.broader and ancestor not in visited:
            visited.add(ancestor)
            ancestor = self.broader[ancestor]
            if ancestor not in disclosures and ancestor not in self.protected_terms:
                return ancestor
        return "<NUMBER>" if term.isdigit() else "<WORD>"


def sanitise(
    documents: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return each document's ``spans`` and ``text``, with entities masked and revealing terms generalised or removed.

    A term is redacted only in documents that contain the entity, so documents without PII are unchanged.
    A null or empty text has no spans. Duplicate rows are counted as separate copies.
    """
    disclosures_df = materialize(
        find_revealing_terms(documents, policy)
        .groupBy("doc_id")
        .agg(
            map_from_entries(collect_list(struct("term", "disclosure"))).alias(
                "disclosures"
            )
        )
    )
    payload_bytes = octet_length(concat_ws("", map_keys("disclosures"))) + 24 * size(
        "disclosures"
    )

    @arrow_udf(
        "struct<spans: array<struct<kind: string, start: int, end: int>>, text: string>"
    )
    def sanitise_udf(texts: pa.Array, disclosures: pa.Array) -> pa.Array:
        rows = (
            policy.sanitised(text.as_py(), dict(scores.as_py() or ()))
            for text, scores in zip(texts, disclosures)
        )
        return pa.array(rows, _SANITISED_TYPE)

    return (
        select_texts(documents)
        .join(broadcast_if_small(disclosures_df, payload_bytes), "doc_id", "left")
        .withColumn("result", sanitise_udf("text", "disclosures"))
        .select("doc_id", "result.spans", coalesce("result.text", "text").alias("text"))
    )


def find_revealing_terms(
    documents: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return ``(doc_id, term, disclosure)`` for terms that reach ``generalise_at`` for any entity in their document."""
    corpus_df = select_texts(documents)
    distinct_terms = array_distinct(terms("text"))
    entities_df = broadcast_if_small(
        materialize(_find_recurring_entities(corpus_df, policy)), 32 * size("entities")
    )
    pairs_df = (
        materialize(
            corpus_df.join(entities_df, "doc_id").select(
                "doc_id", "entities", distinct_terms.alias("terms")
            )
        )
        .select("doc_id", "terms", inline("entities"))
        .select("doc_id", "entity", "with_entity", explode("terms").alias("term"))
    )
    cooccurrences_df = materialize(
        pairs_df.groupBy("entity", "with_entity", "term")
        .agg(count("*").alias("with_both"))
        .filter(col("with_both") >= policy.min_documents)
    )
    doc_frequencies_df = materialize(
        corpus_df.select(explode(distinct_terms).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("with_term"))
        .filter(col("with_term") >= policy.min_documents)
    )

    information_content = log(corpus_df.count() / col("with_entity"))
    pmi = information_content + log(col("with_both") / col("with_term"))
    disclosures_df = materialize(
        lookup_join(
            cooccurrences_df,
            doc_frequencies_df,
            "term",
            "entity",
            payload_bytes=octet_length("term"),
        )
        .select(
            "entity", "term", try_divide(pmi, information_content).alias("disclosure")
        )
        .filter(col("disclosure") >= policy.generalise_at)
    )
    return (
        pairs_df.join(
            broadcast_if_small(disclosures_df, octet_length("term")), ["entity", "term"]
        )
        .groupBy("doc_id", "term")
        .agg(F.max("disclosure").alias("disclosure"))
    )


def _find_recurring_entities(corpus_df: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return each document's ``entities`` that are frequent enough to score, with their document frequencies.

    Entities that occur in exactly the same documents have identical statistics and are merged. This avoids an
    explosion of entity-term pairs for inputs such as a mirrored directory with thousands of addresses.
    """

    def hash_entities(text: str) -> list[int]:
        entities = {
            canonicalize(kind, text[start:end])
            for kind, start, end in policy.entity_spans(text)
        }
        return [xxhash.xxh64_intdigest(entity.encode()) >> 1 for entity in entities]

    @arrow_udf("array<long>")
    def hash_entities_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (hash_entities(text.as_py()) for text in texts), pa.list_(pa.int64())
        )

    text_hash = xxhash64("text").alias("wording")
    mentions_df = materialize(
        corpus_df.select(
            "doc_id", text_hash, hash_entities_udf("text").alias("digests")
        )
    )
    mentions_df = mentions_df.select(
        "doc_id", "wording", explode("digests").alias("digest")
    )
    recurring_df = materialize(
        mentions_df.groupBy("digest")
        .agg(
            xxhash64(F.sum(xxhash64("doc_id").cast("decimal(28)"))).alias("entity"),
            count("*").alias("with_entity"),
            (F.min("wording") < F.max("wording")).alias("in_different_texts"),
        )
        .filter(
            col("in_different_texts") & (col("with_entity") >= policy.min_documents)
        )
    )
    return (
        lookup_join(mentions_df, recurring_df, "digest", "doc_id")
        .groupBy("doc_id")
        .agg(collect_set(struct("entity", "with_entity")).alias("entities"))
    )
