"""Queries that run each operator with its production settings on a full table from the source directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acreline.llm import bpe
from acreline.llm.decontamination import find_contamination
from acreline.llm.documents import text_or_empty
from acreline.llm.language_model import score_documents
from acreline.llm.licenses import scan_licenses
from acreline.llm.search import quantize, top_inner_products
from acreline.llm.sharding import assign_shards
from acreline.llm.simhash import find_near_duplicate_groups
from acreline.llm.substrings import find_repeats
from acreline.llm.tasks import ensure_min_partitions
from acreline.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from acreline.llm.warc import read_warc, resolve_revisits, write_warc
from acreline.sources.scratch import new_scratch_path

ROW_OVERHEAD_BYTES = 16


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_model_scores(
    spark: SparkSession, source: str, rank_file: str | None = None
) -> DataFrame:
    """Score every document with an attention model and a word-count model, both trained on six of seven folds."""
    return score_documents(
        ensure_min_partitions(read(spark, source, "documents")),
        ~in_fold(2, 7),
        bpe.read_ranks(rank_file),
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        ensure_min_partitions(read(spark, source, "documents")),
        shingle_words=3,
        max_distance=2,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Count the words removed from each document as repeated passages, and hash the remaining words."""
    repeats = find_repeats(
        ensure_min_partitions(read(spark, source, "documents")), window=35
    )
    normalized_text = F.trim(
        F.regexp_replace(
            text_or_empty("kept_text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return repeats.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 neighbours by quantized inner product for each embedding whose id is a multiple of 20."""
    vectors = read(spark, source, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def train_toxicity_model(documents: DataFrame, source: str) -> ToxicityModel:
    """Train the toxicity model on four of five label folds, holding out the remaining fold for evaluation."""
    return train_toxicity(
        documents, read(documents.sparkSession, source, "labels").filter(~in_fold(0, 5))
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity and flag whether its label was held out from training."""
    documents = read(spark, source, "documents")
    scores = score_toxicity(
        ensure_min_partitions(documents), train_toxicity_model(documents, source)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", predicted.alias("predicted")
    )


def token_digests(
    spark: SparkSession, source: str, rank_file: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE and return its token count and digests of the ids and decoded bytes."""
    return bpe.encode(
        ensure_min_partitions(read(spark, source, "documents")),
        bpe.read_ranks(rank_file),
        round_trip=True,
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new directory, then read them back and return their record metadata."""
    output_dir = output_dir or new_scratch_path(spark, "warc")
    write_warc(read(spark, source, "pages"), output_dir)
    records = resolve_revisits(read_warc(spark, output_dir).drop("payload", "url"))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read(spark, source, "documents"))


def balanced_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, keeping identical texts in the same shard."""
    text = text_or_empty()
    document_sizes = read(spark, source, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.sha2(text, 256).alias("text_digest"),
    )
    assigned = assign_shards(
        document_sizes,
        40,
        size=F.col("size"),
        group=F.col("text_digest"),
        order=F.col("doc_id"),
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document overlaps the benchmark, with the overlapping word count and matching items."""
    return find_contamination(
        ensure_min_partitions(read(spark, source, "documents")),
        read(spark, source, "benchmark"),
    )
