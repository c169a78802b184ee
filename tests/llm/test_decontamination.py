from itertools import combinations

import pyarrow.parquet as pq
import pytest

from acreline.llm import decontamination, queries
from acreline.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_dataframe, generate_text

ITEM_COLUMNS = ("item_id", "text")


def test_matches_with_two_substitutions_but_not_three(spark):
    words = generate_text(1, 13).split()
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(words))
        for positions in substitutions
    ]
    result_df = find_contamination(
        make_dataframe(spark, list(enumerate(texts))),
        make_dataframe(spark, [(7, " ".join(words))], ITEM_COLUMNS),
    )
    expected = [
        (n, True, 13, [7]) if len(positions) == 2 else (n, False, 0, [])
        for n, positions in enumerate(substitutions)
    ]
    assert sorted(to_tuples(result_df)) == expected


@pytest.mark.parametrize("filter_bits", [64, 1 << 20])
def test_random_overlaps_match_brute_force_regardless_of_filter_size(
    spark, spread_out, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    items = [(n, generate_text(n, 20, 3)) for n in range(10)]
    rows = [(n, generate_text(100 + n, n, 3)) for n in range(60)]
    item_ngrams = [text.split()[i : i + 13] for _, text in items for i in range(8)]
    expected = []
    for n, text in rows:
        ngrams = [text.split()[i : i + 13] for i in range(n - 12)]
        starts = [
            i
            for i, ngram in enumerate(ngrams)
            if any(
                sum(map(str.__ne__, ngram, item_ngram)) <= 2
                for item_ngram in item_ngrams
            )
        ]
        expected.append(
            (
                n,
                bool(starts),
                len({start + offset for start in starts for offset in range(13)}),
            )
        )
    assert 5 < sum(row[1] for row in expected) < 55
    assert_rows(
        find_contamination(
            make_dataframe(spark, rows), make_dataframe(spark, items, ITEM_COLUMNS)
        ).drop("item_ids"),
        expected,
    )


def test_handles_edge_cases_short_items_and_formatting(spark):
    short_item = "what is the capital of the land of oz"
    items_df = make_dataframe(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "one"),
            (5, short_item),
            (4, short_item),
            (None, generate_text(2, 30)),
        ],
        ITEM_COLUMNS,
    )
    contaminated_rows = [
        (20, f"{generate_text(3, 40_000)} What is | the CAPITAL of the Land-of-Oz?"),
        (4, generate_text(2, 30)),
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (21, short_item.replace("oz", "nod")),
        (22, "what is the capital of"),
        (23, "the land of oz"),
    ]
    documents_df = make_dataframe(spark, [*clean_rows, *contaminated_rows])
    actual = to_tuples(find_contamination(documents_df, items_df))
    assert len(actual) == len(clean_rows) + 2
    assert sorted(row for row in actual if row[1]) == [
        (4, True, 30, []),
        (4, True, 30, []),
        (20, True, 9, [4]),
    ]
    clean_df = drop_contaminated(documents_df, items_df)
    assert clean_df.columns == documents_df.columns
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert to_tuples(
        find_contamination(
            make_dataframe(spark, rows), make_dataframe(spark, [], ITEM_COLUMNS)
        )
    ) == [(1, False, 0, [])]
    assert (
        to_tuples(
            find_contamination(
                make_dataframe(spark, []), make_dataframe(spark, rows, ITEM_COLUMNS)
            )
        )
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapConfig(masks=("111111",))


def test_flags_all_verbatim_matches_in_sample_and_few_other_documents(
    spark, sample_source
):
    items = pq.read_table(f"{sample_source}/benchmark.parquet")["text"].to_pylist()
    documents = to_tuples(
        pq.read_table(f"{sample_source}/documents.parquet", columns=["doc_id", "text"])
    )
    verbatim_ids = {
        doc_id for doc_id, text in documents if any(item in text for item in items)
    }
    flagged_ids = {
        row[0]
        for row in to_tuples(queries.benchmark_contamination(spark, sample_source))
        if row[1]
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.3 * len(verbatim_ids)
    )
