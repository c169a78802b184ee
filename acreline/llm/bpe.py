"""Byte-level BPE tokenization. Encoding shuffles distinct words; decoding joins token ids with the vocabulary."""

import base64
import os
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acreline.llm.arrays import to_list_array, sizes_to_offsets, pack, row_sums, unpack
from acreline.llm.blocks import BLOCK_BYTES
from acreline.llm.documents import text_or_empty
from acreline.llm.merges import MergeTable, Ranks, merge_bytes
from acreline.llm.pretokens import SPLIT_PATTERN, pre_tokens
from acreline.llm.tasks import extend_schema
from acreline.llm.word_shuffle import EncodedTexts, encode_distinct_words

__all__ = ["SPLIT_PATTERN", "Ranks", "decode", "encode", "merge_bytes", "read_ranks"]

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_RANK_FILE_BYTES = 32 << 20
ROWS_PER_JOIN = 500


def read_ranks(path: str | None = None) -> Ranks:
    """Load a file with one base64 token and rank per line. Defaults to the multilingual file in ``$TOKENIZER_DIR``.

    The ranks are broadcast, so files larger than ``MAX_RANK_FILE_BYTES`` are rejected.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a rank file, or set TOKENIZER_DIR")
    rank_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    if rank_file.stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{rank_file} is too large to broadcast")
    lines = map(bytes.split, filter(None, rank_file.read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{rank_file} lacks single bytes, so it cannot encode every text"
        )
    return ranks


def encode(
    documents_df: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Pre-tokenize each document with ``pattern`` and encode each distinct match once, without special tokens.

    Returns ``doc_id``, ``ids`` and ``packed_ids`` (the same ids as little-endian uint32, for training data loaders).
    There is one output row per input row, including duplicates and rows with a null id, so empty input gives empty
    output. Null or empty text yields no ids, long text is not truncated, and other columns are ignored.

    ``round_trip`` adds the same ``decoded`` column as ``decode``, but without a second Python worker per task.
    """
    merge_table_bc = documents_df.sparkSession.sparkContext.broadcast(MergeTable(ranks))

    def encode_words(words: Sequence[bytes]) -> pa.ListArray:
        return merge_table_bc.value.encode(words)

    texts_df = documents_df.select(
        "doc_id", text_or_empty().alias("text"), F.lit(False).alias("counted")
    )
    schema = extend_schema(texts_df, ["doc_id"], "ids array<int>, packed_ids binary")
    split = partial(pre_tokens, pattern)
    finalize = _id_columns
    if round_trip:
        finalize = partial(
            _round_trip_columns,
            _broadcast_token_bytes(documents_df.sparkSession, ranks),
        )
        schema.add("decoded", "binary")
    return encode_distinct_words(
        texts_df,
        split,
        encode_words,
        max(ranks.values()) + 1,
        finalize,
        schema,
        block_bytes,
    )


def _id_columns(texts: EncodedTexts) -> Sequence:
    ids = texts.ids.astype("<i4")
    return (
        texts.documents["doc_id"],
        to_list_array(ids, texts.id_bounds),
        pack(ids, texts.id_bounds),
    )


def _round_trip_columns(token_bytes: Broadcast, texts: EncodedTexts) -> Sequence:
    doc_ids, ids, packed_ids = _id_columns(texts)
    return doc_ids, ids, packed_ids, _decode_token_ids(ids, token_bytes.value)


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    The vocabulary is broadcast, and each task hash-joins its ids against it in batches. This preserves token order,
    whereas exploding to one Spark row per token and joining would need a full corpus shuffle to restore the order.

    An empty list decodes to empty bytes. The result is null if the list is null or contains a null or unknown id.
    All rows, including duplicates, and all other columns are preserved.
    """
    vocab_bc = _broadcast_token_bytes(encoded_df.sparkSession, ranks)

    @F.arrow_udf("binary")
    def token_bytes(id_lists: pa.Array) -> pa.Array:
        batches = (
            id_lists.slice(start, ROWS_PER_JOIN)
            for start in range(0, max(len(id_lists), 1), ROWS_PER_JOIN)
        )
        return pa.concat_arrays(
            [_decode_token_ids(batch, vocab_bc.value) for batch in batches]
        )

    return encoded_df.withColumn(
        "decoded", token_bytes(F.col("ids").try_cast("array<int>"))
    )


def _broadcast_token_bytes(spark: SparkSession, ranks: Ranks) -> Broadcast:
    vocab = pa.table(
        {
            "id": pa.array(ranks.values(), pa.int32()),
            "bytes": pa.array(list(ranks), pa.binary()),
        }
    )
    return spark.sparkContext.broadcast(vocab)


def _decode_token_ids(id_lists: pa.ListArray, vocab: pa.Table) -> pa.Array:
    offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    tokens = vocab["bytes"].take(pc.index_in(id_lists.flatten(), vocab["id"]))
    data, byte_offsets = unpack(tokens)
    is_decodable = id_lists.is_valid().to_numpy(False) & (
        row_sums(tokens.is_null().to_numpy(), offsets) == 0
    )
    return pc.if_else(is_decodable, pack(data, byte_offsets[offsets]), None).cast(
        pa.binary()
    )
