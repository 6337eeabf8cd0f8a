"""Secret detection in text using only built-in DataFrame functions.

Regexes match well-known credential formats. Tokens are also scored by two character-level Markov chains, one trained
on random strings and one on ordinary identifiers, and are flagged if they are much more likely under the first.
Scanning is a single pass without a shuffle.
"""

import codecs
import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    decode,
    exists,
    explode,
    get,
    greatest,
    initcap,
    instr,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    stack,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from duebook.functions.arrays import bind
from duebook.llm.tables import select_texts
from duebook.llm.text import array_sum, prefix_sums
from duebook.operators.sampling import bounded_sample

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_DIGEST = r"[0-9a-f]{24,}"
TOKEN_CHARACTER = r"[A-Za-z0-9+/_-]"
# A few rare transitions can inflate a short token's mean score, so shorter tokens use the threshold for this length.
EVIDENCE_CHARACTERS = 20
PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

# Markov chain states, numbered from 1. State 0 represents the start of a token and any other character.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
STATES = len(ALPHABET) + 1
PSEUDO_COUNT = 0.5
SAMPLE_DOCUMENTS = 1000
WORDS_PER_IDENTIFIER = 3


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier) for each state transition."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in nats, of the token being random rather than an identifier."""
        # A string literal takes one JVM call; a list takes one per element. The split is constant-folded in planning.
        lookup = split(
            lit(",".join(f"{ratio:.4f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        return array_sum(
            transform(
                _encode_transitions(token), lambda transition: lookup[transition]
            ),
            "double",
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains to all labelled ``(token, is_random)`` samples, ignoring rows with nulls.

    If either class is missing, all log ratios are zero and the model flags no token as random.
    """
    transitions = samples.select(
        col("is_random").cast("boolean"),
        explode(_encode_transitions(col("token"))).alias("step"),
    )
    counts, state_totals = Counter(), Counter()
    for is_random, transition, count in (
        transitions.dropna().groupBy("is_random", "step").count().collect()
    ):
        counts[is_random, transition] = count
        state_totals[is_random, transition // STATES] += count
    if len({is_random for is_random, _ in counts}) < 2:
        return RandomnessModel((0.0,) * STATES**2)

    def probability(is_random: bool, state: int, next_state: int) -> float:
        observed = counts[is_random, state * STATES + next_state]
        return (observed + PSEUDO_COUNT) / (
            state_totals[is_random, state] + PSEUDO_COUNT * STATES
        )

    pairs = product(range(STATES), repeat=2)
    return RandomnessModel(
        tuple(
            math.log(probability(True, *pair) / probability(False, *pair))
            for pair in pairs
        )
    )


def generate_training_samples(
    documents: DataFrame, max_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic labelled samples from the words of at most ``max_documents`` unlabelled documents.

    Negative samples are phrases formatted as code identifiers or paths, so the model adapts to the corpus's
    languages. Positive (random) samples are digests of the same phrases in common key encodings.
    """

    def to_phrases(words: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(words), lit(1)), lit(WORDS_PER_IDENTIFIER)
        )
        return transform(
            starts,
            lambda start: concat_ws(" ", F.slice(words, start, WORDS_PER_IDENTIFIER)),
        )

    plain_words = regexp_extract_all(
        "text", lit(r"(?<![A-Za-z0-9+/_-])[A-Za-z][a-z]++(?![A-Z0-9+/_-])"), 0
    )
    phrases = (
        bounded_sample(select_texts(documents), "doc_id", max_documents)
        .select(explode(array_distinct(bind(plain_words, to_phrases))).alias("phrase"))
        .filter(col("phrase") != "")
    )

    phrase = col("phrase")
    phrase_hash = crc32("phrase")
    identifiers = [
        *(translate(phrase, " ", separator) for separator in ("", "_", "-", "/")),
        translate(initcap(phrase), " ", ""),
        upper(translate(phrase, " ", "_")),
        concat(translate(phrase, " ", "_"), lit("_"), phrase_hash % 10_000),
        concat(translate(initcap(phrase), " ", "-"), lit("-"), phrase_hash % 100),
    ]
    digest = sha2(phrase, 256)
    encoded = rtrim(base64(unhex(digest)), lit("="))
    alphanumeric = translate(encoded, "+/", "")
    keys = [
        digest,
        encoded,
        translate(encoded, "+/", "-_"),
        upper(alphanumeric),
        lower(alphanumeric),
    ]

    def choose_style(styles: list[Column]) -> Column:
        return coalesce(
            *(
                when(phrase_hash % len(styles) == i, style)
                for i, style in enumerate(styles)
            )
        )

    labelled = stack(
        lit(2), choose_style(identifiers), lit(False), choose_style(keys), lit(True)
    )
    return phrases.select(labelled.alias("token", "is_random"))


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    nats_per_character: float = 0.75,
    shortest_token: int = 12,
) -> DataFrame:
    """Return each document's secret ``spans`` and its ``text`` with each flagged region replaced by ``<SECRET>``.

    Matches of the same kind never overlap. Matches of different kinds may, and follow the order of ``PATTERN_KINDS``
    when they share a start offset. Every token with a letter and at least ``shortest_token`` characters is scored.
    It is flagged as ``random`` if its log-likelihood ratio is at least
    ``nats_per_character * max(length, EVIDENCE_CHARACTERS)``. A null or empty text has no spans.
    """

    def has_min_value_length(match: Column) -> Column:
        return length(regexp_extract(match, ASSIGNMENT, 2)) >= MIN_ASSIGNED_LENGTH

    def is_random(token: Column) -> Column:
        threshold = nats_per_character * greatest(
            length(token), lit(EVIDENCE_CHARACTERS)
        )
        return token.rlike("[A-Za-z]") & (
            model.log_likelihood_ratio(token) >= threshold
        )

    def accept_all(_: Column) -> Column:
        return lit(True)

    token_pattern = f"{TOKEN_CHARACTER}{{{shortest_token},}}"
    rules = [
        (ASSIGNMENT, has_min_value_length),
        (ACCESS_KEY, accept_all),
        (HEX_DIGEST, accept_all),
        (token_pattern, is_random),
    ]
    ranked_spans = sort_array(
        concat(*(_find_match_spans(rank, *rule) for rank, rule in enumerate(rules)))
    )
    kinds = lit([*PATTERN_KINDS, MODEL_KIND])

    def label_span(span: Column) -> Column:
        return struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    scanned = select_texts(documents).withColumn(
        "spans", transform(ranked_spans, label_span)
    )
    return scanned.select(
        "doc_id", "spans", bind(col("spans"), _mask_spans).alias("text")
    )


def _encode_transitions(token: Column) -> Column:
    """Encode each of the token's state transitions as a single integer."""

    def encode(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * STATES + state,
        )

    characters = array_remove(split(token, ""), "")
    return bind(
        transform(characters, lambda character: instr(lit(ALPHABET), character)), encode
    )


def _find_match_spans(
    rank: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return ``(start, rank, end)`` for each regex match that satisfies ``predicate``.

    Spark does not return match offsets, so they are computed as prefix sums of the match and gap lengths.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split("text", pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )

        def to_span(match: Column, end: Column) -> Column:
            fields = (
                (end - length(match)).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
            )
            return when(predicate(match), struct(*fields))

        spans = F.filter(
            zip_with(matches, ends, to_span), lambda span: span.isNotNull()
        )
        return when(exists(matches, predicate), spans).otherwise(array())

    return bind(regexp_extract_all("text", lit(pattern), 0), locate_matches)


def _mask_spans(spans: Column) -> Column:
    """Replace the spans in ``text`` with ``<SECRET>``, merging any that overlap.

    With starts and ends sorted independently, unmasked text lies wherever an end precedes the next start.
    """
    gap_starts = concat(array(lit(0)), sort_array(spans["end"]))
    gap_ends = concat(spans["start"], array(length("text")))
    gaps = F.filter(
        zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: struct(
                start.alias("start"), (end - start).alias("length")
            ),
        ),
        lambda gap: gap["length"] >= 0,
    )

    # Slicing UTF-8 by code point scans from the start of the string. Fixed-width UTF-32 allows random access.
    def redact(utf32_text: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            gap_bytes = substring(utf32_text, 4 * gap["start"] + 1, 4 * gap["length"])
            return decode(concat(lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")

        return concat_ws("<SECRET>", transform(gaps, extract_gap))

    return when(size(spans) > 0, bind(F.encode("text", "UTF-32"), redact)).otherwise(
        col("text")
    )
