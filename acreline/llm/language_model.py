"""Score documents with a causal self-attention model trained on the corpus itself.

The model uses a class-factored softmax: attention predicts a subword's class from the preceding subwords, and that
probability is multiplied by P(subword | class). This gives a normalised distribution over the full vocabulary for the
cost of a small softmax, making it cheap enough to train on every training document and score every token.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acreline.llm.arrays import sizes_to_offsets, pack, concat_ranges, row_sums, unpack
from acreline.llm.attention import Attention, ModelConfig
from acreline.llm.bpe import Ranks
from acreline.llm.documents import text_or_empty
from acreline.llm.pretokens import SPLIT_PATTERN
from acreline.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    extend_schema,
    slice_batches,
)
from acreline.llm.word_shuffle import (
    EncodedTexts,
    encode_distinct_words,
    token_id_dtype,
)
from acreline.llm.words import Words
from acreline.sources.scratch import materialize

# Number of context buckets for clustering. A subword's features are the ids that precede it, modulo this number.
N_CONTEXTS = 61
CLUSTERING_PASSES = 12
SMOOTHING_COUNT = 0.01


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for one epoch over the training documents, which are split by hash into ``n_stages``.

    In each stage, every task trains a local copy of the weights with RMSprop, and the copies are then averaged. A task
    with fewer than ``min_steps`` batches cycles through them until it reaches that many steps.
    """

    n_stages: int = 4
    windows_per_step: int = 256
    min_steps: int = 150
    learning_rate: float = 0.02
    decay_per_stage: float = 0.5


class Vocabulary(NamedTuple):
    """Embedding index, class and within-class log probability per subword id. The last id is end-of-sequence (EOS)."""

    inputs: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray


class Windows(NamedTuple):
    """Sliding windows over texts, in which each subword and EOS token is an unmasked target exactly once."""

    inputs: np.ndarray
    targets: np.ndarray
    is_real: np.ndarray
    bounds: np.ndarray


def score_documents(
    documents: DataFrame,
    is_training: Column,
    ranks: Ranks,
    shape: ModelConfig = ModelConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the documents where ``is_training`` is true, then score all documents.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with one EOS token. Returns:

    - ``doc_id``, and ``held_out``, which is true if the document was not used for training;
    - ``n_tokens``, its words plus EOS; ``n_known``, those seen in training; ``train_tokens``, the training set total;
    - ``base_score``, its log10 probability under a unigram baseline with add-one smoothing;
    - ``score``, its log10 probability under the attention model; ``n_subwords``; and the per-subword ``perplexity``.

    The baseline gives every out-of-vocabulary word the same probability, while the model scores its subwords. The
    trained model varies slightly with the input partitioning.

    Returns one row per input row, so empty input produces empty output. Duplicate rows and rows with a null id are not
    excluded from training. A null or empty text is scored as EOS alone, long texts are not truncated, and other columns
    are ignored. Without training data, ``base_score`` is 0 and the model stays untrained.
    """
    vocab_size = max(ranks.values()) + 2
    corpus = materialize(_tokenize(documents, is_training, ranks, vocab_size))
    train_docs = corpus.filter(~F.col("held_out"))
    train_sums = [
        F.sum(F.when(~F.col("held_out"), n))
        for n in (1, F.col("n_words") + 1, F.col("n_subwords"))
    ]
    n_texts, n_tokens, n_subwords, n_distinct = (
        n or 0 for n in corpus.agg(*train_sums, F.sum("n_new_words")).first()
    )

    vocabulary, class_priors = cluster_subwords(
        _count_contexts(train_docs, vocab_size), shape
    )
    model = _train(
        train_docs,
        n_subwords,
        vocabulary,
        Attention.untrained(shape, class_priors),
        training,
    )

    passthrough_cols = [
        "doc_id",
        "held_out",
        "n_words",
        "n_known_words",
        "log_counts",
        "n_subwords",
    ]
    score_fn = partial(_score_batches, vocabulary, shape, model.vector)
    scored = map_batches(
        corpus.select(*passthrough_cols, "ids"),
        score_fn,
        extend_schema(corpus, passthrough_cols, "score double"),
    )
    log_total = math.log10(n_tokens + n_distinct + (n_texts > 0) + 1)
    return scored.select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known_words") + int(n_texts > 0)).alias("n_known"),
        F.lit(n_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("log_counts")
            + math.log10(n_texts + 1)
            - (F.col("n_words") + 1) * log_total
        ).alias("base_score"),
        "score",
        "n_subwords",
        F.pow(10.0, -F.col("score") / F.col("n_subwords")).alias("perplexity"),
    )


def _tokenize(
    documents: DataFrame, is_training: Column, ranks: Ranks, vocab_size: int
) -> DataFrame:
    """Compute each document's subword ids and training word-count statistics with one shuffle of distinct words."""
    ranks_bc = documents.sparkSession.sparkContext.broadcast(dict(ranks))

    def encode(words: Sequence[bytes]) -> list[list[int]]:
        encoding = tiktoken.Encoding(
            "subwords",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks_bc.value,
            special_tokens={},
        )
        return [
            encoding.encode_ordinary(word.decode(errors="replace")) for word in words
        ]

    texts = documents.select(
        "doc_id",
        text_or_empty().alias("text"),
        is_training.eqNullSafe(True).alias("counted"),
    )
    stats_fields = "n_words bigint, n_known_words bigint, log_counts double, n_new_words bigint, n_subwords bigint"
    schema = extend_schema(
        texts, ["doc_id"], f"held_out boolean, {stats_fields}, ids binary"
    )
    return encode_distinct_words(
        texts, _lower_case_words, encode, vocab_size, _summarise, schema
    )


def _lower_case_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    return pack(*words.spaced()), words.bounds


def _summarise(texts: EncodedTexts) -> Sequence:
    return (
        texts.documents["doc_id"],
        pc.invert(texts.documents["counted"]),
        np.diff(texts.word_bounds),
        row_sums(texts.word_counts > 0, texts.word_bounds).astype(np.int64),
        row_sums(np.log10(texts.word_counts + 1), texts.word_bounds),
        texts.n_new_words * (np.arange(len(texts.documents)) == 0),
        np.diff(texts.id_bounds) + 1,
        pack(texts.ids, texts.id_bounds),
    )


def _count_contexts(corpus: DataFrame, vocab_size: int) -> np.ndarray:
    """Count how often each id follows each context bucket. The result's size depends only on the vocabulary size."""

    def count_partition(batches: Batches) -> Columns:
        counts = np.zeros(vocab_size * N_CONTEXTS, np.int64)
        for batch in slice_batches(batches, "ids"):
            ids, bounds = unpack(batch["ids"], token_id_dtype(vocab_size))
            stream = np.insert(ids, bounds, vocab_size - 1).astype(np.int32)
            np.add.at(counts, stream[1:] * N_CONTEXTS + stream[:-1] % N_CONTEXTS, 1)
        cells = np.flatnonzero(counts)
        yield cells, counts[cells]

    partial_counts = map_batches(
        corpus.select("ids"), count_partition, "cell bigint, n bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(
        totals["cell"].to_numpy(), totals["n"].to_numpy(), vocab_size * N_CONTEXTS
    )
    return counts.reshape(vocab_size, N_CONTEXTS)


def cluster_subwords(
    counts: np.ndarray, shape: ModelConfig
) -> tuple[Vocabulary, np.ndarray]:
    """Cluster subwords by context distribution and return the vocabulary and class priors.

    Uses k-means with Kullback-Leibler divergence. The most frequent subwords each initialise a class and are pinned to
    it, so that attention can always distinguish them. Unseen subwords are assigned to the last class.
    """
    totals = counts.sum(axis=1)
    seen_ids = np.argsort(-totals, kind="stable")[: np.count_nonzero(totals)]
    classes = np.full(len(totals), shape.n_classes - 1)
    features = counts[seen_ids]
    centroids = features[: shape.n_classes - 1] + 0.5
    for _ in range(CLUSTERING_PASSES if len(centroids) else 0):
        classes[seen_ids] = (
            features @ np.log(centroids / centroids.sum(axis=1, keepdims=True)).T
        ).argmax(axis=1)
        classes[seen_ids[: len(centroids)]] = np.arange(len(centroids))
        centroids = (
            np.arange(len(centroids))[:, None] == classes[seen_ids]
        ) @ features + 0.5
    inputs = shape.n_inputs + classes
    frequent_ids = seen_ids[: shape.n_inputs]
    inputs[frequent_ids] = np.arange(len(frequent_ids))
    smoothed = totals + SMOOTHING_COUNT
    class_totals = np.bincount(classes, smoothed, shape.n_classes)
    vocabulary = Vocabulary(
        inputs.astype(np.int32),
        classes.astype(np.int32),
        np.log(smoothed / class_totals[classes]),
    )
    return vocabulary, class_totals / class_totals.sum()


def build_windows(
    ids: np.ndarray, bounds: np.ndarray, eos_id: int, shape: ModelConfig
) -> Windows:
    """Split texts into sliding windows. Each text is padded with EOS on both sides, so no window spans two texts."""
    sizes = np.diff(bounds)
    n_windows = sizes // shape.stride + 1
    padded_bounds = sizes_to_offsets(n_windows * shape.stride + shape.overlap + 1)
    stream = np.full(padded_bounds[-1], eos_id, ids.dtype)
    stream[concat_ranges(padded_bounds[:-1] + shape.overlap + 1, sizes)] = ids
    offsets = concat_ranges(np.zeros_like(sizes), n_windows) * shape.stride
    windows = sliding_window_view(stream, shape.context + 1)[
        np.repeat(padded_bounds[:-1], n_windows) + offsets
    ]
    target_mask = (
        np.arange(shape.stride) <= (np.repeat(sizes, n_windows) - offsets)[:, None]
    )
    return Windows(
        windows[:, :-1],
        windows[:, shape.overlap + 1 :],
        target_mask,
        sizes_to_offsets(n_windows),
    )


def _windows_from_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, shape: ModelConfig
) -> Windows:
    vocab_size = len(vocabulary.inputs)
    return build_windows(
        *unpack(batch["ids"], token_id_dtype(vocab_size)), vocab_size - 1, shape
    )


def _train(
    corpus: DataFrame,
    n_subwords: int,
    vocabulary: Vocabulary,
    model: Attention,
    plan: TrainingConfig,
) -> Attention:
    subwords_per_task = (
        plan.n_stages * plan.min_steps * plan.windows_per_step * model.shape.stride
    )
    for stage in range(plan.n_stages):
        shard = corpus.filter(
            F.pmod(F.xxhash64("doc_id", "n_subwords"), plan.n_stages) == stage
        ).select("ids")
        rate = plan.learning_rate * plan.decay_per_stage**stage
        train_fn = partial(
            _train_partition, vocabulary, model.shape, model.vector, plan, rate
        )
        replicas = map_batches(
            shard.coalesce(max(n_subwords // subwords_per_task, 1)),
            train_fn,
            "weighted binary",
        )
        weighted_sum = replicas.rdd.treeAggregate(
            0.0, lambda acc, row: acc + np.frombuffer(row.weighted), np.add
        )
        if np.ndim(weighted_sum):
            model = Attention(
                model.shape, (weighted_sum[1:] / weighted_sum[0]).astype(np.float32)
            )
    return model


def _train_partition(
    vocabulary: Vocabulary,
    shape: ModelConfig,
    vector: np.ndarray,
    plan: TrainingConfig,
    rate: float,
    batches: Batches,
) -> Columns:
    """Train on one partition and yield its batch count, followed by the updated weights scaled by that count."""
    model = Attention(shape, vector.copy())
    square_avg = np.zeros_like(vector)
    minibatches = _training_batches(batches, vocabulary, shape, plan.windows_per_step)
    buffered = list(islice(minibatches, plan.min_steps))
    for step, minibatch in enumerate(
        chain(islice(cycle(buffered), plan.min_steps), minibatches), 1
    ):
        gradient = model.gradient(*minibatch)
        # The epsilon keeps the running average for unused weights from decaying into denormals, which are slow.
        square_avg += (np.square(gradient) + 1e-12 - square_avg) * max(1 / step, 0.01)
        model.vector -= rate * gradient / np.sqrt(square_avg)
    if buffered:
        n_batches = step - plan.min_steps + len(buffered)
        yield ([(n_batches * np.append(1.0, model.vector)).tobytes()],)


def _training_batches(
    batches: Batches, vocabulary: Vocabulary, shape: ModelConfig, batch_size: int
) -> Iterator[tuple]:
    rng = np.random.default_rng(0)
    for batch in slice_batches(batches, "ids"):
        windows = _windows_from_batch(batch, vocabulary, shape)
        order = rng.permutation(len(windows.inputs))
        for indices in np.array_split(order, math.ceil(len(order) / batch_size)):
            inputs, targets, target_mask = (array[indices] for array in windows[:3])
            yield vocabulary.inputs.take(inputs), vocabulary.classes.take(
                targets
            ), target_mask


def _score_batches(
    vocabulary: Vocabulary, shape: ModelConfig, vector: np.ndarray, batches: Batches
) -> Columns:
    model = Attention(shape, vector)
    for batch in slice_batches(batches, "ids"):
        windows = _windows_from_batch(batch, vocabulary, shape)
        inputs = vocabulary.inputs.take(windows.inputs)
        classes = vocabulary.classes.take(windows.targets)
        log_probs = vocabulary.log_shares.take(
            windows.targets
        ) + model.log_probabilities(inputs, classes)
        window_scores = np.einsum("ij,ij->i", log_probs, windows.is_real)
        yield *batch.drop_columns("ids").columns, row_sums(
            window_scores, windows.bounds
        ) / math.log(10)
