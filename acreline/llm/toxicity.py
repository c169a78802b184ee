"""Toxicity classifier: logistic regression on hashed word n-grams and skip-grams, trained with FTRL-Proximal.

Spark takes a bounded sample of labelled texts, then hashes and counts their features. FTRL is sequential, so training
runs in a single task. L1 regularization yields sparse weights, which are broadcast to score a corpus of any size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acreline.llm.arrays import pack, offsets_to_row_indices, unpack
from acreline.llm.documents import text_or_empty
from acreline.llm.tasks import SLICE_BYTES, Batches, Columns, map_batches, slice_batches
from acreline.llm.words import hash_skipgrams, extract_terms
from acreline.session import get_shuffle_partitions
from acreline.sources.scratch import materialize

# Unigrams, bigrams, and skip-grams with a one-word gap.
NGRAM_MASKS = ("1", "11", "101")
MIN_DOCUMENT_FREQUENCY = 2
FILTER_BITS = 20


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    The L1 and L2 penalties apply per pass. The training sample is capped at ``max_rows`` texts and ``max_entries``
    features in total, which also bounds the model size.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    n_passes: int = 6
    max_rows: int = 20_000
    max_entries: int = 30_000_000

    def weights(
        self, z: np.ndarray, grad_norms: np.ndarray, n_passes: int
    ) -> np.ndarray:
        """Compute closed-form weights for the given coordinates. The last is the bias, which has no L1 penalty."""
        thresholded = z - z.clip(-self.l1 * n_passes, self.l1 * n_passes)
        thresholded[-1] = z[-1]
        return thresholded / (
            -(self.beta + grad_norms) / self.alpha - self.l2 * n_passes
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: sorted 32-bit feature hashes, their non-zero weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession) -> Column:
        """Return a column with the probability that ``text`` is toxic. Each feature counts at most once per text."""
        broadcast_model = spark.sparkContext.broadcast((self.features, self.weights))
        bias = self.bias

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})])
            logits = (
                np.concatenate(
                    [
                        [],
                        *(
                            _sum_feature_weights(batch["text"], *broadcast_model.value)
                            for batch in batches
                        ),
                    ]
                )
                + bias
            )
            return pa.array(np.exp(-np.logaddexp(0, -logits)))

        return toxicity(text_or_empty())


def train_toxicity(
    documents: DataFrame, labels: DataFrame, ftrl: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Examples are sampled and ordered by a hash of ``doc_id``, so the model is independent of input row order. Null ids
    and labels are skipped, and duplicate ids are reduced to their maximum text and label. Null text is treated as
    empty. If there are no training examples, the model scores every text 0.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("order", F.xxhash64("doc_id"))
    sampled_labels = F.broadcast(matched_labels.orderBy("order").limit(ftrl.max_rows))
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    sample = texts.groupBy("order", "label").agg(F.max("text").alias("text"))
    examples = materialize(
        map_batches(sample, _featurize, "order bigint, label int, features binary")
    )

    sizes = (
        examples.select("order", "label", F.expr("length(features) DIV 4 AS size"))
        .toArrow()
        .sort_by("order")
    )
    sizes = sizes.filter(np.cumsum(sizes["size"].to_numpy()) <= ftrl.max_entries)
    if len(sizes) == 0:
        return ToxicityModel(np.empty(0, np.int32), np.empty(0), -math.inf)
    examples = examples.filter(F.col("order") <= sizes["order"][-1].as_py())

    features, scales = _build_vocabulary(
        examples, prior=(sizes["label"].to_numpy().sum() + 0.5) / (len(sizes) + 1)
    )
    broadcast = documents.sparkSession.sparkContext.broadcast
    indexed = map_batches(
        examples,
        partial(_index_features, broadcast(features)),
        "order bigint, label int, columns binary",
    )
    fit_partition = partial(_fit, ftrl, broadcast(scales))
    coefficients = map_batches(
        indexed.repartition(1), fit_partition, "column bigint, weight double"
    ).toArrow()
    feature_indices = coefficients["column"].to_numpy()
    weights = coefficients["weight"].to_numpy()
    return ToxicityModel(
        features[feature_indices[:-1]], weights[:-1], float(weights[-1])
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1, based only on its full text.

    The output has one row per input row, including duplicates and rows with a null id; empty input gives empty output.
    Null or empty text is scored using the bias only. Other columns are ignored.
    """
    return documents.select(
        "doc_id", model.score(documents.sparkSession).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns. Does not shuffle."""
    return documents.filter(model.score(documents.sparkSession) < threshold)


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of the n-grams for each mask."""
    words = extract_terms(texts)
    hashes = words.hashes()
    text_indices = offsets_to_row_indices(words.bounds)
    for mask in NGRAM_MASKS:
        starts = words.run_starts(len(mask))
        yield text_indices[starts], hash_skipgrams(hashes, mask)[starts].astype(
            np.int32
        )


def _distinct_pairs(
    text_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_indices << 32 | values.astype(np.uint32))
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs.astype(np.int32)


def _lookup_features(
    vocabulary: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the features found in the sorted vocabulary, and their vocabulary indices."""
    indices = np.searchsorted(vocabulary, features)
    in_vocabulary = (
        vocabulary.take(indices, mode="clip") == features
        if len(vocabulary)
        else np.zeros(len(features), bool)
    )
    return in_vocabulary, indices[in_vocabulary]


def _sum_feature_weights(
    texts: pa.Array, vocabulary: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    hash_mask = (1 << FILTER_BITS) - 1
    prefilter = np.zeros(hash_mask + 1, bool)
    prefilter[vocabulary & hash_mask] = True
    text_indices, features = map(np.concatenate, zip(*_hash_ngrams(texts)))
    candidates = np.flatnonzero(prefilter[features & hash_mask])
    in_vocabulary, feature_indices = _lookup_features(vocabulary, features[candidates])
    text_indices, feature_indices = _distinct_pairs(
        text_indices[candidates[in_vocabulary]], feature_indices
    )
    return np.bincount(text_indices, weights[feature_indices], len(texts))


def _featurize(batches: Batches) -> Columns:
    for batch in slice_batches(batches):
        text_indices, features = _distinct_pairs(
            *map(np.concatenate, zip(*_hash_ngrams(batch["text"])))
        )
        yield batch["order"], batch["label"], pack(
            features, np.searchsorted(text_indices, np.arange(len(batch) + 1))
        )


def _count_features(batches: Batches) -> Columns:
    for batch in slice_batches(batches, "features", 4 * SLICE_BYTES):
        features, offsets = unpack(batch["features"], np.int32)
        distinct_features, counts = np.unique(features, return_counts=True)
        toxic_features = features[
            np.repeat(batch["label"].to_numpy() == 1, np.diff(offsets))
        ]
        yield distinct_features, counts, np.bincount(
            np.searchsorted(distinct_features, toxic_features),
            minlength=len(distinct_features),
        )


def _build_vocabulary(
    examples: DataFrame, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that meet the minimum document frequency, and a scale factor for each.

    The scale is the absolute log odds ratio, used as the feature's value when present. This keeps discriminative words
    from being outweighed by the many common words, which only reflect text length.
    """
    # Most features occur only once, so pre-aggregate by sorting and use hash aggregation only after the shuffle.
    counts = (
        map_batches(examples, _count_features, "feature int, n int, n_toxic int")
        .repartition(get_shuffle_partitions(examples.sparkSession), "feature")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .filter(F.col("n") >= MIN_DOCUMENT_FREQUENCY)
    )
    odds = (F.col("n_toxic") + prior) / (F.col("n") - F.col("n_toxic") + 1 - prior)
    scale = F.abs(F.log(odds * (1 - prior) / prior)).cast("float")
    table = counts.select("feature", scale.alias("scale")).toArrow().sort_by("feature")
    return table["feature"].to_numpy(), table["scale"].to_numpy()


def _index_features(vocabulary: Broadcast, batches: Batches) -> Columns:
    """Map each example's features to vocabulary indices and append an index for the bias."""
    for batch in slice_batches(batches, "features"):
        features, offsets = unpack(batch["features"], np.int32)
        in_vocabulary, feature_indices = _lookup_features(vocabulary.value, features)
        offsets = np.append(0, np.cumsum(in_vocabulary))[offsets]
        feature_indices = np.insert(
            feature_indices, offsets[1:], len(vocabulary.value)
        ).astype(np.int32)
        yield batch["order"], batch["label"], pack(
            feature_indices, offsets + np.arange(len(offsets))
        )


def _fit(ftrl: FtrlConfig, scales: Broadcast, batches: Batches) -> Columns:
    """Run FTRL and yield the indices and non-zero weights, multiplied by the feature scales, with the bias last."""
    examples = []
    for batch in batches:
        feature_indices, offsets = unpack(batch["columns"], np.int32)
        examples += zip(
            batch["order"].to_pylist(),
            batch["label"].to_pylist(),
            np.split(feature_indices, offsets[1:-1]),
        )
    examples.sort(key=lambda example: example[:2])

    # One row per coordinate for cache locality: z, the L2 norm of its past gradients, and its feature value.
    state = np.zeros((len(scales.value) + 1, 3))
    state[:, 2] = np.append(scales.value, 1.0)
    for n_passes in range(1, ftrl.n_passes + 1):
        for _, label, feature_indices in examples:
            active_state = state.take(feature_indices, axis=0)
            z, grad_norms, values = active_state.T
            weights = ftrl.weights(z, grad_norms, n_passes)
            gradient = ((1 + math.tanh(weights @ values / 2)) / 2 - label) * values
            new_grad_norms = np.sqrt(grad_norms * grad_norms + gradient * gradient)
            z += gradient - (new_grad_norms - grad_norms) * weights / ftrl.alpha
            grad_norms[:] = new_grad_norms
            state[feature_indices] = active_state
    weights = ftrl.weights(state[:, 0], state[:, 1], ftrl.n_passes) * state[:, 2]
    selected_indices = np.append(np.flatnonzero(weights[:-1]), len(weights) - 1)
    yield selected_indices, weights[selected_indices]
