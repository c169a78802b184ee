"""Detect licences in documents using the Dice coefficient of word bigrams. Matching runs entirely in the JVM.

Two sets with a Dice coefficient of at least t overlap in at least t / (2 - t) of each set. This bound allows two
lossless filters: a passage is compared only with templates of similar size, and only if it contains one of a few
blocking words, at least one of which must appear in any match.
"""

import json
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acreline.functions.evaluation import with_pushdown_barrier
from acreline.llm.license_templates import standard_templates
from acreline.operators.joins import join_null_safe

MAX_TEMPLATE_BYTES = 8 << 20
SIZE_BUCKETS_PER_DOUBLING = 2
ARTICLES = ("a", "an", "the")
STOP_WORDS = (
    "and",
    "as",
    "by",
    "for",
    "in",
    "is",
    "it",
    "of",
    "or",
    "that",
    "this",
    "to",
    "under",
    "with",
    "work",
)

# Delimiters for paragraphs, lines, sentences within a line, and sentences that may span lines.
PASSAGE_BREAKS = (r"\n[^\p{L}\p{N}\n]*\n", r"\R", r"\R|[.!?]\s", r"[.!?]\s")


def normalised_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric words, dropping articles and normalising "licence" to "license"."""
    normalised = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return reduce(
        F.array_remove, ("", *ARTICLES), F.split(normalised, r"[^\p{L}\p{N}]+")
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Match each full text and its paragraphs, lines and sentences against (licence, text) templates.

    A passage is assigned the licence of its most similar template if their Dice coefficient meets the threshold.
    Returns ``doc_id``, the best ``license`` and its ``dice`` (both null if nothing matches), and all detected
    ``licenses`` sorted by name. Ties are broken by name, ascending. Templates are broadcast, so they are rejected if
    their total size exceeds ``MAX_TEMPLATE_BYTES``.

    Returns one row per input row, so empty input produces empty output. Rows with the same id, including null, are
    treated as one document and get the same result. Null or empty texts never match, long texts are not truncated, and
    other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_overlap_ratio = threshold / (2 - threshold) - 1e-9
    template_bigrams = _template_bigrams(
        documents.sparkSession, standard_templates() if templates is None else templates
    )
    blocking_words = sorted(
        {
            word
            for row in template_bigrams.collect()
            for word in _select_blocking_words(row.wording, min_overlap_ratio)
        }
    )

    def has_blocking_word(text: Column) -> Column:
        return F.arrays_overlap(
            normalised_words(text), F.lit(blocking_words).cast("array<string>")
        )

    text = F.col("text").cast("string")
    segments = F.array_distinct(
        F.concat(F.array(text), *[F.split(text, pattern) for pattern in PASSAGE_BREAKS])
    )
    passages = documents.select(
        "doc_id", F.explode(F.when(has_blocking_word(text), segments)).alias("text")
    )
    candidates = passages.filter(has_blocking_word(text)).withColumn(
        "passage", F.xxhash64("text")
    )
    passage_bigrams = _with_bigrams(candidates, "doc_id", "passage").withColumn(
        "band", _size_bucket(F.size("bigrams"))
    )

    size = F.size("bigrams")
    min_size = F.size("wording") * min_overlap_ratio
    max_size = F.size("wording") / min_overlap_ratio
    bucketed_templates = template_bigrams.withColumn(
        "band", F.explode(F.sequence(_size_bucket(min_size), _size_bucket(max_size)))
    )
    dice = (
        2 * F.size(F.array_intersect("bigrams", "wording")) / (size + F.size("wording"))
    )
    matches = (
        passage_bigrams.join(F.broadcast(bucketed_templates), "band")
        .filter(size.between(min_size, max_size))
        .select(
            with_pushdown_barrier("doc_id", "passage", "license", dice.alias("dice"))
        )
        .filter(F.col("dice") >= threshold)
        .groupBy("doc_id", "passage")
        .agg(F.min(F.struct(-F.col("dice"), "license", "dice")).alias("best"))
        .groupBy("doc_id")
        .agg(
            F.min("best").alias("best"),
            F.array_sort(F.collect_set("best.license")).alias("licenses"),
        )
    )
    return join_null_safe(
        documents.select("doc_id"), matches, ["doc_id"], "left"
    ).select(
        "doc_id",
        "best.license",
        "best.dice",
        F.coalesce("licenses", F.array()).alias("licenses"),
    )


def _template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    templates_json = json.dumps(
        [{"license": name, "text": text} for name, text in templates]
    )
    if len(templates_json) > MAX_TEMPLATE_BYTES:
        raise ValueError(f"the templates must not exceed {MAX_TEMPLATE_BYTES} bytes")
    parsed = F.from_json(
        F.lit(templates_json), "array<struct<license string, text string>>"
    )
    df = spark.range(0, 1, numPartitions=1).select(F.inline(parsed))
    return _with_bigrams(df, "license").withColumnRenamed("bigrams", "wording")


def _with_bigrams(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute the distinct word bigrams of ``text``, dropping rows that have none."""
    n_pairs = F.size("words") - 1
    pairs = F.zip_with(
        F.slice("words", 1, n_pairs),
        F.slice("words", 2, n_pairs),
        lambda a, b: F.concat_ws(" ", a, b),
    )
    return (
        df.select(
            with_pushdown_barrier(
                *passthrough_cols, normalised_words(F.col("text")).alias("words")
            )
        )
        .filter(n_pairs > 0)
        .select(
            with_pushdown_barrier(
                *passthrough_cols, F.array_distinct(pairs).alias("bigrams")
            )
        )
    )


def _size_bucket(size: Column) -> Column:
    return F.floor(F.log2(size) * SIZE_BUCKETS_PER_DOUBLING)


def _select_blocking_words(bigrams: list[str], min_overlap_ratio: float) -> list[str]:
    """Greedily select a template's likely rarest words until any matching passage must contain at least one."""
    remaining, min_overlap, selected = (
        [bigram.split(" ") for bigram in bigrams],
        max(math.ceil(len(bigrams) * min_overlap_ratio), 1),
        [],
    )
    while len(remaining) >= min_overlap:
        words = (word for pair in remaining for word in pair)
        selected.append(
            max(words, key=lambda word: (word not in STOP_WORDS, len(word)))
        )
        remaining = [pair for pair in remaining if selected[-1] not in pair]
    return selected
