import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from acreline.llm.arrays import sizes_to_offsets
from acreline.llm.attention import Attention, ModelConfig
from acreline.llm.language_model import (
    N_CONTEXTS,
    TrainingConfig,
    build_windows,
    cluster_subwords,
    score_documents,
)
from tests.compare import to_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, make_dataframe, words_of

SMALL_SHAPE = ModelConfig(context=6, overlap=2, width=4, n_classes=5, n_inputs=7)
SHORT_TRAINING = TrainingConfig(n_stages=2, min_steps=60)


@pytest.fixture
def model() -> Attention:
    return Attention(
        SMALL_SHAPE,
        5 * Attention.untrained(SMALL_SHAPE, np.full(5, 0.2)).vector.astype(np.float64),
    )


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(1)
    windows = rng.integers(0, 12, (3, 6))
    classes = rng.integers(0, 5, (3, 4))
    target_mask = rng.random((3, 4)) < 0.8

    def loss(params: np.ndarray) -> float:
        return (
            -Attention(SMALL_SHAPE, params)
            .log_probabilities(windows, classes)[target_mask]
            .mean()
        )

    steps = 1e-6 * np.eye(len(model.vector))
    numerical_gradient = [
        (loss(model.vector + step) - loss(model.vector - step)) / 2e-6 for step in steps
    ]
    assert model.gradient(windows, classes, target_mask) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


@pytest.mark.parametrize("size", [1, 12])
def test_float32_matches_reference_attention_even_with_large_logits(model, size):
    weights = Attention(SMALL_SHAPE, size * model.vector).weights
    window = np.array([3, 1, 4, 1, 5, 9])
    embeddings = weights["embedding"][window]
    expected = []
    for pos in range(SMALL_SHAPE.overlap, SMALL_SHAPE.context):
        context = embeddings[: pos + 1]
        bias = weights["position_bias"][pos - SMALL_SHAPE.overlap, : pos + 1]
        scores = (context @ weights["key"]) @ (
            embeddings[pos] @ weights["query"]
        ) / math.sqrt(SMALL_SHAPE.width) + bias
        hidden = embeddings[pos] + np.exp(scores - np.logaddexp.reduce(scores)) @ (
            context @ weights["value"]
        )
        logits = weights["output"] @ hidden + weights["output_bias"]
        expected.append(np.exp(logits - np.logaddexp.reduce(logits)))
    float32_model = Attention(SMALL_SHAPE, (size * model.vector).astype(np.float32))
    windows = np.tile(window, (5, 1))
    classes = np.tile(np.arange(5)[:, None], 4)
    log_probs = float32_model.log_probabilities(windows, classes)
    assert np.exp(log_probs).T == pytest.approx(np.array(expected), abs=1e-4)
    assert (
        np.isfinite(log_probs).all()
        and np.isfinite(float32_model.gradient(windows, classes, classes >= 0)).all()
    )


def test_attention_is_causal(model):
    log_probs = model.log_probabilities(
        np.array([[1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 9, 6]]), np.zeros((2, 4), int)
    )
    assert np.isclose(*log_probs, rtol=0, atol=1e-12).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_subword_probabilities_sum_to_one(model):
    counts = np.random.default_rng(2).poisson(0.03, (40, N_CONTEXTS)).astype(float)
    vocabulary, _ = cluster_subwords(counts, SMALL_SHAPE)
    log_probs = model.log_probabilities(
        np.tile(np.arange(6), (40, 1)), np.tile(vocabulary.classes[:, None], 4)
    )
    assert np.exp(log_probs + vocabulary.log_shares[:, None]).sum(
        axis=0
    ) == pytest.approx(1)


def test_windows_target_each_token_once_and_respect_document_boundaries():
    texts = [list(range(100 * size, 101 * size)) for size in (0, 1, 3, 4, 5, 13)]
    windows = build_windows(
        np.array(sum(texts, [])),
        sizes_to_offsets(list(map(len, texts))),
        -1,
        SMALL_SHAPE,
    )
    for text, start, end in zip(texts, windows.bounds, windows.bounds[1:]):
        assert windows.targets[start:end][windows.is_real[start:end]].tolist() == [
            *text,
            -1,
        ]
        padded = [-1] * 3 + text + [-1] * 4
        assert windows.inputs[start:end].tolist() == [
            padded[4 * n : 4 * n + 6] for n in range(end - start)
        ]


def test_edge_case_counts_and_base_scores_match_brute_force(spark, ranks):
    rows = [*EDGE_CASE_ROWS, (12, "one TWO words unheard École")]
    tokenized_rows = [
        (i, i is None or i % 3 == 0, [*words_of(ascii_lower(text)), None])
        for i, text in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_rows
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            i,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (
            round(
                math.fsum(
                    math.log10((counts[token] + 1) / smoothed_total) for token in tokens
                ),
                4,
            ),
        )
        for i, held_out, tokens in tokenized_rows
    ]
    actual = to_tuples(
        score_documents(
            make_dataframe(spark, rows),
            F.col("doc_id") % 3 != 0,
            ranks,
            training=SHORT_TRAINING,
        )
    )
    assert Counter((*row[:5], round(row[5], 4)) for row in actual) == Counter(expected)
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_attention_learns_dependencies_beyond_bigrams(spark, ranks):
    rng = random.Random(3)
    sounds = {"cat": "meow", "dog": "bark", "bird": "sing", "bee": "buzz"}
    texts = [
        " ".join(f"{pet} will {sounds[pet]}" for pet in rng.choices(list(sounds), k=20))
        for _ in range(80)
    ]
    held_out = [
        (-1, "cat will meow dog will bark " * 5),
        (-2, "cat will bark dog will meow " * 5),
    ]
    scored_df = score_documents(
        make_dataframe(spark, [*enumerate(texts), *held_out]),
        F.col("doc_id") >= 0,
        ranks,
    )
    incorrect, correct = scored_df.filter("held_out").orderBy("doc_id").collect()
    assert correct.base_score == pytest.approx(incorrect.base_score)
    assert correct.score > incorrect.score + 10 and correct.score > correct.base_score


def test_handles_empty_training_set_and_empty_input(spark, ranks):
    (row,) = score_documents(
        make_dataframe(spark, [(1, "a b")]),
        F.lit(False),
        ranks,
        training=SHORT_TRAINING,
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and row.score < 0
    assert (
        to_tuples(
            score_documents(
                make_dataframe(spark, []), F.lit(True), ranks, training=SHORT_TRAINING
            )
        )
        == []
    )
