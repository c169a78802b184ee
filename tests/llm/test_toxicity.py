import numpy as np
import pyarrow as pa
import pytest

from acreline.llm import queries
from acreline.llm.toxicity import FtrlConfig, drop_toxic, score_toxicity, train_toxicity
from tests.compare import to_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_dataframe, generate_text


def make_example_text(n: int) -> str:
    """Generate a synthetic example. Toxic texts contain a unigram, bigram or skip-gram insult; clean texts reverse the pairs."""
    phrases = [
        "Blarg!",
        "you toad",
        f"go x{n} away",
        "toad you",
        f"away x{n} go",
        "",
        "toad you",
        f"away x{n} go",
    ]
    return (
        f"{generate_text(n, 15, 300)} {phrases[n % 8]} {generate_text(-n - 1, 15, 300)}"
    )


def labels(spark, rows: list[tuple]):
    ids, toxic = zip(*rows)
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "toxic": pa.array(toxic, pa.int32())}
        )
    )


TEXTS = [(100 + n, make_example_text(n)) for n in range(400)]
LABELS = [(100 + n, int(n % 8 < 3)) for n in range(400)] + [
    (1, 0),
    (2, 0),
    (4, None),
    (10, 0),
    (10, 0),
    (None, 1),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity(
        make_dataframe(spark, [*TEXTS, *EDGE_CASE_ROWS]), labels(spark, LABELS)
    )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    held_out_df = make_dataframe(
        spark, [(n, make_example_text(n)) for n in range(1000, 1080)]
    )
    assert all(
        (score >= 0.5) == (n % 8 < 3)
        for n, score in to_tuples(score_toxicity(held_out_df, model))
    )
    assert 3 <= len(model.weights) < 100


def test_training_is_independent_of_row_order(spark, model):
    retrained_model = train_toxicity(
        make_dataframe(spark, [*EDGE_CASE_ROWS, *reversed(TEXTS)]),
        labels(spark, LABELS[::-1]),
    )
    assert (
        np.array_equal(retrained_model.weights, model.weights)
        and retrained_model.bias == model.bias
    )


def test_edge_cases_are_scored_without_truncation_and_filtered_per_row(spark, model):
    rows = [*EDGE_CASE_ROWS, (4, "harmless " * 50_000 + "BLARG")]
    scores = to_tuples(score_toxicity(make_dataframe(spark, rows), model))
    assert [i for i, _ in scores] == [i for i, _ in rows]
    assert scores[0][1] == scores[1][1] == pytest.approx(1 / (1 + np.exp(-model.bias)))
    clean_df = drop_toxic(make_dataframe(spark, rows), model)
    assert (
        clean_df.columns == make_dataframe(spark, rows).columns
        and to_tuples(clean_df.select("doc_id", "text")) == EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    ("texts", "ftrl"), [([], FtrlConfig()), (TEXTS, FtrlConfig(max_entries=10))]
)
def test_scores_are_zero_without_training_examples(spark, texts, ftrl):
    empty_model = train_toxicity(
        make_dataframe(spark, texts), labels(spark, LABELS), ftrl
    )
    assert to_tuples(
        score_toxicity(make_dataframe(spark, [(1, "blarg")]), empty_model)
    ) == [(1, 0.0)]
    assert to_tuples(score_toxicity(make_dataframe(spark, []), empty_model)) == []


def test_held_out_sample_meets_accuracy_and_auc_thresholds(spark, sample_source):
    scored_df = queries.toxicity_scores(spark, sample_source).join(
        queries.read(spark, sample_source, "labels"), "doc_id"
    )
    score, predicted, toxic = np.array(
        to_tuples(scored_df.filter("held_out").select("score", "predicted", "toxic"))
    ).T
    assert (predicted == toxic).mean() > max(0.95, 1 - toxic.mean())
    assert (score[toxic == 1][:, None] > score[toxic == 0]).mean() > 0.9
