"""Five-stage pipeline that filters, deduplicates and tokenizes the ``documents`` table of an input folder.

Each stage takes the session, the previous stage's output and the input folder, which also contains ``labels`` and
``benchmark``. Every stage except the last preserves its input columns, regardless of their names, and empty input
produces empty output. Texts are never truncated, and null text is treated as empty but remains null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acreline.llm import bpe
from acreline.llm.decontamination import drop_contaminated
from acreline.llm.queries import read, train_toxicity_model
from acreline.llm.simhash import drop_near_duplicates
from acreline.llm.substrings import remove_repeats
from acreline.llm.tasks import ensure_min_partitions
from acreline.llm.toxicity import drop_toxic
from acreline.sources.scratch import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents' labels and drop rows scoring 0.5 or more. Without labels, keep all rows."""
    return drop_toxic(ensure_min_partitions(docs), train_toxicity_model(docs, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each near-duplicate group. Repeated rows and empty texts count as duplicates."""
    return drop_near_duplicates(
        ensure_min_partitions(docs), shingle_words=3, max_distance=2
    )


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 35-word span that occurs more than once and update ``n_chars``. Drop rows that lose all their words."""
    deduped = remove_repeats(ensure_min_partitions(docs), window=35)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps the benchmark. Each row is checked independently of its id."""
    return drop_contaminated(
        ensure_min_partitions(docs), read(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its ``doc_id``, token ``ids``, ``n_tokens`` and decoded ``text``."""
    tokenized = bpe.encode(
        ensure_min_partitions(docs), bpe.read_ranks(), round_trip=True
    )
    n_tokens = F.size("ids").cast("bigint")
    text = F.col("decoded").cast("string")
    return tokenized.select(
        "doc_id", "ids", n_tokens.alias("n_tokens"), text.alias("text")
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared folder."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
