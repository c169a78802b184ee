from collections import Counter

import pytest

from acreline.llm import queries, queries_sql
from acreline.llm.substrings import DIFFERENCE_COVERS, find_repeats, remove_repeats
from tests.compare import assert_matches_sql, assert_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_dataframe, generate_text, words_of


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, block_bytes: int
) -> None:
    words_by_doc = [words_of(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    expected = Counter()
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        repeated_positions = frozenset(
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        )
        expected[
            doc_id,
            len(words),
            len(repeated_positions),
            repeated_positions,
            tuple(w for i, w in enumerate(words) if i not in repeated_positions),
        ] += 1
    actual = Counter(
        (
            *row[:3],
            frozenset(i for span in row[3] for i in range(*span.values())),
            tuple(words_of(row[4])),
        )
        for row in to_tuples(
            find_repeats(make_dataframe(spark, rows), window, block_bytes)
        )
    )
    assert actual == expected


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_passages_at_and_below_min_length_for_all_alignment_pairs(spark):
    rows = []
    for case in range(2 * 21 * 21):
        passage = generate_text(case, 34 + case % 2)
        for prefix_length in (case // 2 % 21, case // 42):
            unique_words = [f"d{len(rows)}-{n}" for n in range(23)]
            rows.append(
                (
                    len(rows),
                    " ".join(
                        [
                            *unique_words[:prefix_length],
                            passage,
                            *unique_words[21 : 21 + case % 3],
                        ]
                    ),
                )
            )
    assert_matches_brute_force(spark, rows, 35, block_bytes=50_000)


def test_edge_cases_and_frequent_passage_match_brute_force(spark):
    shared_passage_rows = [
        (
            100 + n,
            f"{generate_text(100 + n, n)}\n{generate_text(1, 40)}\t{generate_text(200 + n, 3)}",
        )
        for n in range(60)
    ]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_ROWS, *shared_passage_rows], 35, block_bytes=2_000
    )


@pytest.mark.parametrize(("window", "n_distinct"), [(1, 2000), (12, 2)])
def test_random_repeats_match_brute_force_for_custom_window_sizes(
    spark, window, n_distinct
):
    assert_matches_brute_force(
        spark,
        [(n, generate_text(n, 3 * n, n_distinct)) for n in range(40)],
        window,
        block_bytes=900,
    )


def test_remove_repeats_preserves_formatting_and_columns(spark):
    rows = [
        (1, " Title\n\na b  c\nEnd.\n"),
        (2, "a\tb c"),
        (3, "  left \n alone "),
        (4, None),
        (5, ""),
    ]
    documents_df = make_dataframe(spark, rows)
    deduplicated_df = remove_repeats(documents_df, window=3)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [(1, " Title\n\nEnd.\n"), *rows[2:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(find_repeats(make_dataframe(spark, []))) == []


def test_query_matches_reference_sql(spark, small_source):
    assert_matches_sql(
        queries.repeated_passages(spark, small_source),
        small_source,
        queries_sql.REPEATED_PASSAGES,
    )
