import hashlib
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from acreline.llm import bpe, merges, queries
from acreline.llm.arrays import to_list_array, pack
from acreline.llm.tasks import extend_schema
from acreline.llm.word_shuffle import encode_distinct_words
from acreline.llm.words import Words
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_dataframe


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("aeinrstéß日", min_size=1, max_size=40))
def test_merge_bytes_matches_tiktoken(ranks, library, word):
    assert bpe.merge_bytes(word.encode(), ranks) == library.encode_ordinary(word)


@settings(deadline=None, database=None, max_examples=100)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=30),
    st.lists(st.text("abc", max_size=20), max_size=20),
)
def test_batch_merge_matches_per_word_merge_for_arbitrary_ranks(tokens, texts):
    ranks = {
        token.encode(): 500 - 3 * index for index, token in enumerate([*"abc", *tokens])
    }
    words = [text.encode() for text in texts]
    assert merges.MergeTable(ranks).encode(words).to_pylist() == [
        bpe.merge_bytes(word, ranks) for word in words
    ]


def test_only_oversized_words_fall_back_to_per_word_merge(ranks, library, monkeypatch):
    monkeypatch.setattr(merges, "merge_bytes", Mock(wraps=merges.merge_bytes))
    texts = [
        ("international" * 20)[:size] for size in range(1, merges.MAX_MATRIX_WIDTH + 2)
    ] + ["日本" * 9, "a" * 77]
    encoded = merges.MergeTable(ranks).encode([text.encode() for text in texts])
    assert encoded.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert merges.merge_bytes.call_count == 1


def test_edge_cases_match_tiktoken_and_round_trip_across_blocks(spark, ranks, library):
    rows = to_tuples(
        bpe.decode(
            bpe.encode(make_dataframe(spark, EDGE_CASE_ROWS), ranks, block_bytes=200),
            ranks,
        )
    )
    expected = [
        (i, tuple(library.encode_ordinary(text or "")), (text or "").encode())
        for i, text in EDGE_CASE_ROWS
    ]
    assert Counter((i, tuple(ids), decoded) for i, ids, _, decoded in rows) == Counter(
        expected
    )
    assert all(
        np.frombuffer(packed, "<u4").tolist() == ids for _, ids, packed, _ in rows
    )


def test_distinct_words_are_encoded_once_and_counted_across_blocks(spark):
    n_encoded = spark.sparkContext.accumulator(0)

    def split_words(texts):
        words = Words(texts)
        return pack(*words.spaced()), words.bounds

    def encode_words(words):
        n_encoded.add(len(words))
        return [[70_000 + len(word)] for word in words]

    def build_columns(batch):
        return to_list_array(batch.ids, batch.id_bounds), to_list_array(
            batch.word_counts, batch.word_bounds
        )

    docs = make_dataframe(spark, [(i, "a bb a") for i in range(12)]).select(
        "doc_id", "text", F.expr("doc_id < 5 AS counted")
    )
    schema = extend_schema(docs, [], "ids array<int>, counts array<bigint>")
    encoded = encode_distinct_words(
        docs, split_words, encode_words, 100_000, build_columns, schema, block_bytes=16
    )
    assert to_tuples(encoded) == [([70_002, 70_003, 70_002], [10, 5, 10])] * 12
    assert n_encoded.value == 2


def test_decode_returns_null_for_invalid_ids(spark, ranks):
    rows = [
        (1, None),
        (2, []),
        (3, [ranks[b"a"], 10**6]),
        (4, [None]),
        (5, [ranks[b"a"], ranks[b"\xff"]]),
    ]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "n int, ids array<int>").withColumn(
            "decoded", F.lit(0)
        ),
        ranks,
    )
    assert_rows(
        decoded.drop("ids"), [(1, None), (2, b""), (3, None), (4, None), (5, b"a\xff")]
    )


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        to_tuples(bpe.decode(bpe.encode(make_dataframe(spark, []), ranks), ranks)) == []
    )


def test_read_ranks_rejects_file_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single bytes"):
        bpe.read_ranks(str(tmp_path / "ranks"))


def test_token_digests_match_tiktoken_on_sample_documents(spark, small_source, library):
    expected = []
    for doc_id, text in to_tuples(
        pq.read_table(f"{small_source}/documents.parquet", columns=["doc_id", "text"])
    ):
        ids = np.array(library.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert_rows(queries.token_digests(spark, small_source), expected)
