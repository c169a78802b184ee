"""Detect benchmark contamination in training documents, using spaced seeds to tolerate word substitutions.

A seed is a hash of the words selected by a fixed mask, so substitutions at other positions do not affect it. Documents
and benchmark items are joined on their seeds, and each candidate pair is verified against the surrounding words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acreline.llm.arrays import pack, unpack
from acreline.llm.documents import with_content_key, text_or_empty
from acreline.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    extend_schema,
    slice_batches,
)
from acreline.llm.words import hash_skipgrams, extract_terms
from acreline.operators.joins import join_null_safe
from acreline.sources.scratch import materialize

FILTER_BITS_PER_SEED = 2048
MAX_FILTER_BITS = 1 << 29
SEEDS_AT_ONCE = 50_000


@dataclass(frozen=True)
class OverlapConfig:
    """Matching criteria: an overlap is ``window`` consecutive aligned words with at most ``substitutions`` mismatches.

    Benchmark items shorter than the window must match exactly and in full; those below ``min_item_words`` are ignored.
    The masks must guarantee full recall: for any placement of the substitutions, some shifted mask must avoid them all.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8
    masks: tuple[str, ...] = ("1011111", "1110001101")

    def __post_init__(self):
        shifted_masks = [
            {shift + offset for offset, digit in enumerate(mask) if digit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(substituted) for positions in shifted_masks
            ):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {substituted}"
                )
        if not min(map(len, self.masks)) <= self.min_item_words <= self.window:
            raise ValueError(
                "min_item_words must lie between the shortest mask and the window"
            )

    @property
    def lead(self) -> int:
        """Maximum number of words between the start of an overlap and a seed it contains."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return verified matches as ``doc_id``, ``item_id`` and a half-open word range in the document.

    The result may contain duplicates. Words are case-insensitive runs of letters and digits. A passage shared by
    several items is attributed to the smallest ``item_id``, so boilerplate on both sides does not cause join fan-out.
    """
    items = benchmark.select("item_id", text_or_empty().alias("text"))
    seed_fields = "seed bigint, context binary, position int, n_words int"
    item_seeds = map_batches(
        items,
        partial(_extract_seeds, overlap, None),
        extend_schema(items, ["item_id"], seed_fields),
    )
    item_seeds = materialize(
        item_seeds.filter(F.col("n_words") >= overlap.min_item_words)
        .groupBy(
            "seed",
            F.col("context").alias("expected"),
            F.least("n_words", F.lit(overlap.window)).alias("length"),
        )
        .agg(F.min("item_id").alias("item_id"))
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    doc_seeds = map_batches(
        texts,
        partial(_extract_seeds, overlap, _build_seed_filter(item_seeds)),
        extend_schema(texts, ["doc_id"], seed_fields),
    )
    candidates = doc_seeds.join(item_seeds, "seed").drop("seed", "n_words")
    output_schema = extend_schema(
        candidates, ["doc_id", "item_id"], "start int, end int"
    )
    return map_batches(candidates, partial(_verify_candidates, overlap), output_schema)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag documents ``contaminated`` by an (item_id, text) benchmark, with ``n_overlap_words`` and ``item_ids``.

    Returns one row per input row, so empty input produces empty output. Rows with the same id, including null, are
    treated as one document and get the same result. Null or empty texts and an empty benchmark produce no overlaps.
    Duplicate items count once, long texts are not truncated, and other columns are ignored.
    """

    def merge_span(acc, span):
        n_added = F.greatest(
            span["end"] - F.greatest(span["start"], acc["reach"]), F.lit(0)
        )
        return F.struct(
            (acc["n"] + n_added).alias("n"),
            F.greatest(span["end"], acc["reach"]).alias("reach"),
        )

    spans = F.array_sort(F.collect_set(F.struct("start", "end")))
    n_words = F.aggregate(
        spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")), merge_span
    )["n"]
    overlap_stats = (
        find_overlaps(documents, benchmark, overlap)
        .groupBy("doc_id")
        .agg(
            n_words.alias("n_words"),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return join_null_safe(
        documents.select("doc_id"), overlap_stats, ["doc_id"], "left"
    ).select(
        "doc_id",
        F.isnotnull("n_words").alias("contaminated"),
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_overlap_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows whose own text overlaps the benchmark, preserving all input columns."""
    keyed = with_content_key(documents)
    contaminated = materialize(
        find_overlaps(keyed, benchmark, overlap).select("doc_id").distinct()
    )
    return keyed.join(contaminated, "doc_id", "left_anti").select("document.*")


def _build_seed_filter(item_seeds: DataFrame) -> Broadcast:
    """Broadcast a bitmap of the benchmark seeds to filter out nearly all non-matching seeds before the join.

    The size is capped at ``MAX_FILTER_BITS``. A very large benchmark saturates it, so more rows reach the join.
    """
    n_bits = min(
        1 << (max(item_seeds.count(), 1) * FILTER_BITS_PER_SEED).bit_length() - 1,
        MAX_FILTER_BITS,
    )
    bits = item_seeds.select(F.pmod("seed", n_bits).cast("int").alias("bit"))
    cells = bits.groupBy(F.shiftright("bit", 6).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, bit % 64)) AS bits")
    )
    table = cells.toArrow()
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[table["cell"].to_numpy()] = table["bits"].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _probe_seed_filter(seeds: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    cells = bitmap.take((seeds >> 3) & (len(bitmap) - 1))
    indices = np.flatnonzero(cells)
    return indices[(cells[indices] >> (seeds[indices] & 7)) & 1 == 1]


def _iter_chunks(indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        indices[start : start + SEEDS_AT_ONCE]
        for start in range(0, len(indices), SEEDS_AT_ONCE)
    )


def _extract_seeds(
    overlap: OverlapConfig, wanted: Broadcast | None, batches: Batches
) -> Columns:
    """Yield seeds that pass the filter, with 32-bit hashes of their context words, zero-padded at text boundaries."""
    context_offsets = np.arange(-overlap.lead, overlap.window)
    for batch in slice_batches(batches):
        words = extract_terms(batch["text"])
        hashes = words.hashes()
        for mask in overlap.masks:
            seeds = hash_skipgrams(hashes, mask).view(np.int64)
            for starts in _iter_chunks(
                _probe_seed_filter(seeds, wanted.value)
                if wanted
                else np.arange(len(seeds))
            ):
                row_idx = np.searchsorted(words.bounds, starts, "right") - 1
                mask_fits = starts + len(mask) <= words.bounds[row_idx + 1]
                starts = starts[mask_fits]
                row_idx = row_idx[mask_fits]
                context_idx = starts[:, None] + context_offsets
                in_bounds = (context_idx >= words.bounds[row_idx, None]) & (
                    context_idx < words.bounds[row_idx + 1, None]
                )
                contexts = (
                    hashes.take(context_idx, mode="clip").astype(np.uint32) | 1
                ) * in_bounds
                packed = pack(
                    contexts.ravel(), np.arange(len(starts) + 1) * len(context_offsets)
                )
                yield batch[0].take(row_idx), seeds[
                    starts
                ], packed, starts - words.bounds[row_idx], words.sizes[row_idx]


def _verify_candidates(overlap: OverlapConfig, batches: Batches) -> Columns:
    def rolling_sum(flags: np.ndarray) -> np.ndarray:
        return sliding_window_view(flags, overlap.window, axis=1).sum(axis=2)

    for batch in filter(len, batches):
        actual, expected = (
            unpack(batch[name], np.uint32)[0].reshape(len(batch), -1)
            for name in ("context", "expected")
        )
        is_aligned = (actual != 0) & (expected != 0)
        is_equal = is_aligned & (actual == expected)
        length = batch["length"].to_numpy()
        is_match = rolling_sum(is_equal) >= overlap.window - overlap.substitutions
        is_match &= rolling_sum(is_aligned) == overlap.window

        is_short = length < overlap.window
        is_verified = np.where(
            is_short, is_equal.sum(axis=1) == length, is_match.any(axis=1)
        )
        first = np.where(is_short, is_equal.argmax(axis=1), is_match.argmax(axis=1))
        last = np.where(
            is_short, first, overlap.lead - is_match[:, ::-1].argmax(axis=1)
        )
        offset = batch["position"].to_numpy() - overlap.lead
        matches = batch.filter(is_verified)
        yield matches["doc_id"], matches["item_id"], (offset + first)[is_verified], (
            offset + last + length
        )[is_verified]
