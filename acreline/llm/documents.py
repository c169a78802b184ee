"""Column helpers shared by all document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def with_content_key(documents: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct, alongside its ``text`` and a composite ``doc_id`` of id and text hash.

    The key distinguishes different texts with the same id, is never null, and sorts like the original id with nulls
    last. Operator results can be joined back on it, and nesting prevents name collisions with the operator's columns.
    """
    key = F.struct(
        F.isnull("doc_id").alias("is_missing"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    return documents.select(
        key.alias("doc_id"), "text", F.struct("*").alias("document")
    )
