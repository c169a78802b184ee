"""Encode each distinct word in a corpus once, then join the token ids back to every occurrence.

1. Texts are split into words. Each block of documents builds a dictionary of its distinct words and stores the
   dictionary index (*slot*) of each occurrence, so a word is shuffled once per block regardless of its frequency.
2. The dictionaries are hash-partitioned by word into buckets of bounded size, co-locating all copies of a word. Each
   word is then encoded once and its counts are summed.
3. The token ids are joined back to the blocks, which restore the original word order.

All words from one block to one bucket are packed into a single row, because per-row overhead exceeds most word sizes.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acreline.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    pack,
    row_sums,
    take_rows,
    unpack,
)
from acreline.llm.blocks import BLOCK_BYTES, block_slices, write_bucketed_blocks
from acreline.llm.tasks import (
    Batches,
    Columns,
    repartition_round_robin,
    map_batches,
    map_cogroups,
    map_groups,
    parallelism,
    extend_schema,
    slice_batches,
)
from acreline.llm.words import hash_values

WORDS_PER_BUCKET = 250_000

_WORD_LIST_SCHEMA = "words binary, word_sizes binary, counts binary"
_ENCODED_WORDS_SCHEMA = "block bigint, bucket int, ids binary, id_sizes binary, counts binary, n_new_words bigint"

Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
Encoder = Callable[[Sequence[bytes]], list[list[int]] | pa.ListArray]


class EncodedTexts(NamedTuple):
    """A batch of documents with their token ids and each word's corpus frequency, stored as ragged arrays.

    Summing ``n_new_words`` over all batches gives the number of distinct words in the counted documents.
    """

    documents: pa.RecordBatch
    ids: np.ndarray
    id_bounds: np.ndarray
    word_counts: np.ndarray
    word_bounds: np.ndarray
    n_new_words: int


def token_id_dtype(vocabulary_size: int) -> type:
    return np.uint16 if vocabulary_size <= 1 << 16 else np.uint32


def encode_distinct_words(
    documents: DataFrame,
    split: Splitter,
    encode: Encoder,
    vocabulary_size: int,
    finish: Callable[[EncodedTexts], Sequence],
    schema: StructType,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Encode (doc_id, text, counted) rows and apply ``finish`` to each encoded batch to build the output columns.

    ``split`` returns the words and per-text offsets for a batch of texts, and ``encode`` returns the token ids for each
    word in a sequence. Word frequencies only include documents where ``counted`` is true.
    """
    dtype = token_id_dtype(vocabulary_size)
    block_schema = extend_schema(
        documents,
        ["doc_id", "counted"],
        f"block bigint, slots binary, n_words int, {_WORD_LIST_SCHEMA}",
    )
    blocks = write_bucketed_blocks(
        map_batches(
            documents,
            partial(_build_block_dictionaries, split, block_bytes),
            block_schema,
        )
    )

    n_dictionary_entries = blocks.agg(F.sum("n_words")).first()[0] or 0
    n_buckets = max(
        parallelism(documents.sparkSession),
        math.ceil(n_dictionary_entries / WORDS_PER_BUCKET),
    )
    dictionaries = blocks.filter(F.col("n_words") > 0).select(
        "block", "words", "word_sizes", "counts"
    )
    bucketed_words = map_batches(
        dictionaries,
        partial(_partition_words, n_buckets),
        f"block bigint, bucket int, {_WORD_LIST_SCHEMA}",
    )
    encoded_words = map_groups(
        repartition_round_robin(bucketed_words, "bucket", n_buckets),
        "bucket",
        partial(_encode_bucket, encode, dtype),
        _ENCODED_WORDS_SCHEMA,
    )
    return map_cogroups(
        blocks,
        encoded_words,
        "block",
        partial(_reassemble_documents, n_buckets, dtype, finish),
        schema,
    )


def _build_block_dictionaries(
    split: Splitter, block_bytes: int, batches: Batches
) -> Columns:
    """Emit one row per document with its dictionary indices. The first row of each block also holds the dictionary."""
    for block, slices in groupby(block_slices(batches, block_bytes), itemgetter(0)):
        document_batches, dictionary_arrays, offsets = [], [], []
        for _, _, batch_slice in slices:
            words, word_offsets = split(batch_slice["text"])
            document_batches.append(
                batch_slice.select(["doc_id", "counted"]).take(
                    np.arange(len(batch_slice))
                )
            )
            dictionary_arrays.append(words.dictionary_encode())
            offsets.append(word_offsets)
        dictionary_arrays = (
            pa.chunked_array(dictionary_arrays).unify_dictionaries().chunks
        )
        words = dictionary_arrays[0].dictionary
        slots = [chunk.indices.to_numpy() for chunk in dictionary_arrays]
        counts = np.zeros(len(words), np.int32)
        for batch, batch_slots, batch_offsets in zip(document_batches, slots, offsets):
            is_counted = np.repeat(
                batch["counted"].to_numpy(False), np.diff(batch_offsets)
            )
            counts += np.bincount(batch_slots[is_counted], minlength=len(words))
        for batch_index, (batch, batch_slots, batch_offsets) in enumerate(
            zip(document_batches, slots, offsets)
        ):
            n_words = np.zeros(len(batch), np.int32)
            n_words[0] = 0 if batch_index else len(words)
            packed_words = _pack_words(words, counts, sizes_to_offsets(n_words))
            yield *batch.columns, np.full(len(batch), block), pack(
                batch_slots, batch_offsets
            ), n_words, *packed_words


def _pack_words(
    words: pa.Array, counts: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, ...]:
    return *_pack_ragged(*unpack(words), offsets), pack(counts, offsets)


def _pack_ragged(
    values: np.ndarray, value_offsets: np.ndarray, row_offsets: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    return pack(values, value_offsets[row_offsets]), pack(
        np.diff(value_offsets).astype(np.int32), row_offsets
    )


def _unpack_words(batch: pa.Table | pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    sizes, offsets = unpack(batch["word_sizes"], np.int32)
    return pack(unpack(batch["words"])[0], sizes_to_offsets(sizes)), offsets


def _assign_buckets(words: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the words by hash bucket, and the sorted bucket ids.

    A block's words are shuffled in this order, and their encodings are returned in the same order.
    """
    buckets = (hash_values(words) % np.uint64(n_buckets)).astype(np.int32)
    order = np.argsort(buckets, kind="stable")
    return order, buckets[order]


def _partition_words(n_buckets: int, batches: Batches) -> Columns:
    for row in (
        batch.slice(row_index, 1)
        for batch in batches
        for row_index in range(len(batch))
    ):
        words, _ = _unpack_words(row)
        order, word_buckets = _assign_buckets(words, n_buckets)
        buckets, sizes = np.unique(word_buckets, return_counts=True)
        packed_words = _pack_words(
            words.take(order),
            unpack(row["counts"], np.int32)[0][order],
            sizes_to_offsets(sizes),
        )
        yield pa.repeat(row["block"][0], len(buckets)), buckets, *packed_words


def _encode_bucket(encode: Encoder, dtype: type, parcels: pa.Table) -> Columns:
    words, offsets = _unpack_words(parcels)
    dictionary_array = words.dictionary_encode()
    word_indices = dictionary_array.indices.to_numpy()
    token_ids = from_list_array(
        pa.array(
            encode(dictionary_array.dictionary.to_numpy(False)),
            pa.list_(pa.from_numpy_dtype(dtype)),
        )
    )
    total_counts = np.bincount(
        word_indices, unpack(parcels["counts"], np.int32)[0]
    ).astype(np.int64)
    is_new_word = np.zeros(len(words), bool)
    is_new_word[np.unique(word_indices, return_index=True)[1]] = total_counts > 0
    yield (
        parcels["block"],
        parcels["bucket"],
        *_pack_ragged(*take_rows(*token_ids, word_indices), offsets),
        pack(total_counts[word_indices], offsets),
        row_sums(is_new_word, offsets).astype(np.int64),
    )


def _reassemble_documents(
    n_buckets: int, dtype: type, finish: Callable, block: pa.Table, answers: pa.Table
) -> Columns:
    answers = answers.sort_by("bucket")
    token_ids = unpack(answers["ids"], dtype)[0], sizes_to_offsets(
        unpack(answers["id_sizes"], np.int32)[0]
    )
    counts = unpack(answers["counts"], np.int64)[0]
    slot_to_encoded_index = np.argsort(
        _assign_buckets(_unpack_words(block)[0], n_buckets)[0]
    )
    n_new_words = pc.sum(answers["n_new_words"], min_count=0).as_py()
    for batch in slice_batches(block.to_batches(), "slots"):
        slots, offsets = unpack(batch["slots"], np.int32)
        encoded_indices = slot_to_encoded_index[slots]
        batch_token_ids, token_offsets = take_rows(*token_ids, encoded_indices)
        yield finish(
            EncodedTexts(
                batch,
                batch_token_ids,
                token_offsets[offsets],
                counts[encoded_indices],
                offsets,
                n_new_words,
            )
        )
        n_new_words = 0
