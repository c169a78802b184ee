"""Exact substring deduplication: remove repeated passages from a corpus using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted into it by a common offset smaller
than the period. Two identical word windows therefore share an aligned *anchor*: an n-gram of ``window - period + 1``
words that starts on the cover. Only anchors are hashed across the whole corpus. Duplicate anchors are extended to
their enclosing windows, and only those windows are compared. Occurrences are counted, never joined pairwise.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acreline.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    interval_mask,
    from_list_array,
    pack,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
)
from acreline.llm.blocks import BLOCK_BYTES, block_slices, write_bucketed_blocks
from acreline.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    extend_schema,
    slice_batches,
)
from acreline.llm.words import Words

# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
ROWS_PER_BATCH = 100_000

_OCCURRENCE_SCHEMA = "block bigint, place int, hash bigint, more_hash int"


class Anchoring(NamedTuple):
    window: int
    period: int

    @classmethod
    def of(cls, window: int) -> "Anchoring":
        """Choose the sparsest cover whose anchors span over 40% of the window. Shorter ones would match by chance."""
        if window < 1:
            raise ValueError("a window has at least one word")
        return cls(
            window,
            max(
                (period for period in DIFFERENCE_COVERS if 5 * period <= 3 * window),
                default=1,
            ),
        )

    @property
    def length(self) -> int:
        return self.window - self.period + 1


def find_repeats(
    documents: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every n-gram of ``window`` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and matched exactly; n-grams are compared by a 96-bit hash. All occurrences are
    removed, so no tie-breaking is needed. Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans`` (half-open
    ranges of word indices) and ``kept_text`` (the original text minus the removed words and their trailing whitespace).

    There is one output row per input row, regardless of id, so an empty input returns no rows. Duplicate rows count as
    repeats of each other. A null text stays null and has no words, long texts are not truncated, and other columns are
    ignored.
    """
    anchoring = Anchoring.of(window)
    texts = documents.select("doc_id", F.col("text").cast("string"))
    block_schema = extend_schema(
        texts, ["doc_id", "text"], "block bigint, first_place int"
    )
    blocks = write_bucketed_blocks(
        map_batches(texts, partial(_number, block_bytes), block_schema)
    )
    text_blocks = blocks.drop("doc_id")

    anchors = map_groups(
        text_blocks, "block", partial(_hash_anchors, anchoring), _OCCURRENCE_SCHEMA
    )
    windows = map_cogroups(
        text_blocks,
        _find_duplicate_positions(anchors),
        "block",
        partial(_extend_anchors, anchoring),
        _OCCURRENCE_SCHEMA,
    )
    result_ddl = "n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>, kept_text binary"
    schema = extend_schema(texts, ["doc_id"], result_ddl)
    deduplicated = map_cogroups(
        blocks,
        _find_duplicate_positions(windows),
        "block",
        partial(_remove_repeated_spans, window),
        schema,
    )
    return deduplicated.withColumn("kept_text", F.col("kept_text").cast("string"))


def remove_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove repeated passages, preserving all columns. Documents emptied by the removal are dropped."""
    repeats = find_repeats(
        documents.select(F.struct("*").dropFields("text").alias("doc_id"), "text"),
        window,
    )
    retained = repeats.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    )
    columns = {
        name: F.col("kept_text") if name == "text" else F.col("doc_id")[name]
        for name in documents.columns
    }
    return retained.select(*[column.alias(name) for name, column in columns.items()])


def _find_duplicate_positions(occurrences: DataFrame) -> DataFrame:
    """Collect the positions of duplicate hashes per block. Each list is bounded by the block's word count."""
    hash_count = F.count("*").over(Window.partitionBy("hash", "more_hash"))
    duplicates = occurrences.withColumn("n_equal", hash_count).filter(
        F.col("n_equal") > 1
    )
    return duplicates.groupBy("block").agg(F.collect_list("place").alias("places"))


def _number(block_bytes: int, batches: Batches) -> Columns:
    """Append each text's block id and its byte offset within the block, ``first_place``.

    A word's position in the block is its index plus its text's ``first_place``. Positions cannot collide because no
    text has more words than bytes.
    """
    for block_id, block_offset, batch in block_slices(batches, block_bytes):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield *batch.columns, np.full(
            len(batch), block_id
        ), block_offset + sizes_to_offsets(sizes)[:-1]


def _iter_block_slices(block: pa.Table, matches: pa.Table | None = None) -> Columns:
    """Yield each slice of a block with its words, their block positions, and the indices of words in ``matches``."""
    is_match = np.zeros(
        pc.max(block["first_place"]).as_py() + block["text"].nbytes, bool
    )
    if matches:
        is_match[from_list_array(matches["places"])[0]] = True
    for batch in slice_batches(block.to_batches()):
        words = Words(batch["text"])
        positions = concat_ranges(batch["first_place"].to_numpy(), words.sizes).astype(
            np.int32
        )
        yield batch, words, positions, np.flatnonzero(is_match[positions])


def _hash_ngrams(words: Words, starts: np.ndarray, length: int) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, words.runs(starts, length))), np.int64
    ).reshape(-1, 2)


def _hash_anchors(anchoring: Anchoring, block: pa.Table) -> Columns:
    is_on_cover = np.isin(
        np.arange(anchoring.period), DIFFERENCE_COVERS[anchoring.period]
    )
    occurrences = []
    for _, words, positions, _ in _iter_block_slices(block):
        starts = words.run_starts(anchoring.length)
        doc_positions = concat_ranges(np.zeros_like(words.sizes), words.sizes)[starts]
        starts = starts[is_on_cover[doc_positions % anchoring.period]]
        # An anchor hash collision only adds a few window comparisons, so half of the hash is enough.
        occurrences.append(
            (positions[starts], _hash_ngrams(words, starts, anchoring.length) * (1, 0))
        )
    return _emit_occurrences(block, occurrences)


def _extend_anchors(anchoring: Anchoring, block: pa.Table, shared: pa.Table) -> Columns:
    occurrences = []
    for _, words, positions, anchors in _iter_block_slices(block, shared):
        contains_anchor = interval_mask(
            np.maximum(anchors - anchoring.period + 1, 0), anchors + 1, len(words)
        )
        starts = words.run_starts(anchoring.window)
        starts = starts[contains_anchor[starts]]
        occurrences.append(
            (positions[starts], _hash_ngrams(words, starts, anchoring.window))
        )
    return _emit_occurrences(block, occurrences)


def _emit_occurrences(
    block: pa.Table, occurrences: list[tuple[np.ndarray, np.ndarray]]
) -> Columns:
    """Yield rows for a block's hashed n-grams. At most three rows per n-gram share a key with other blocks.

    If an n-gram occurs four or more times, two occurrences keep their hash for corpus-wide matching. The rest are
    salted with the block id: they still match each other, but a very common passage no longer skews a single task.
    """
    block_id = block["block"][0].as_py()
    positions, hashes = map(np.concatenate, zip(*occurrences))
    primary_hash = hashes[:, 0].copy()
    secondary_hash = hashes[:, 1].astype(np.int32)
    order = np.argsort(primary_hash)
    _, starts, counts = np.unique(
        primary_hash[order], return_index=True, return_counts=True
    )
    is_frequent = counts >= 4
    primary_hash[
        order[concat_ranges(starts[is_frequent] + 2, counts[is_frequent] - 2)]
    ] += (block_id + 1)
    for start in range(0, len(positions), ROWS_PER_BATCH):
        chunk = slice(start, start + ROWS_PER_BATCH)
        yield np.full(len(positions[chunk]), block_id), positions[chunk], primary_hash[
            chunk
        ], secondary_hash[chunk]


def _remove_repeated_spans(window: int, block: pa.Table, repeated: pa.Table) -> Columns:
    for batch, words, _, starts in _iter_block_slices(block, repeated):
        is_removed = interval_mask(starts, starts + window, len(words))
        row_indices = offsets_to_row_indices(words.bounds)
        continues_span = (
            is_removed[:-1] & is_removed[1:] & (row_indices[:-1] == row_indices[1:])
        )
        span_starts = np.flatnonzero(is_removed & ~np.append(False, continues_span))
        span_ends = np.flatnonzero(is_removed & ~np.append(continues_span, False))
        span_offsets = np.searchsorted(span_starts, words.bounds)
        doc_starts = words.bounds[row_indices[span_starts]]
        spans = pa.StructArray.from_arrays(
            [span_starts - doc_starts, span_ends + 1 - doc_starts], ["start", "end"]
        )

        text_ends = words.text_bounds[1:] - 1
        byte_starts = words.starts[span_starts]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[span_ends + 1],
            text_ends[row_indices[span_ends]],
        )
        drop_mask = interval_mask(
            np.append(byte_starts, text_ends),
            np.append(byte_ends, text_ends + 1),
            len(words.data),
        )
        output_offsets = (
            words.text_bounds
            - np.arange(len(batch) + 1)
            - sizes_to_offsets(byte_ends - byte_starts)[span_offsets]
        )
        yield (
            batch["doc_id"],
            words.sizes,
            row_sums(is_removed, words.bounds).astype(np.int64),
            to_list_array(spans, span_offsets),
            pc.if_else(
                batch["text"].is_valid(),
                pack(words.data[~drop_mask], output_offsets),
                None,
            ),
        )
