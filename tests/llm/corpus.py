"""Small test corpora. All texts are synthetic, including the malformed and toxic-looking ones."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "block",
    "count",
    "document",
    "fingerprint",
    "ids",
    "key",
    "label",
    "n_words",
    "row",
    "score",
    "size",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "two  Words\n"),
    (
        6,
        "ÉCOLE école İstanbul no break line \x1c\x85 日本語のテキスト 🙂🙂 nul\x00byte",
    ),
    (7, "It's 12345 o'clock, isn't it?   \n\n  <|endoftext|>  "),
    (8, generate_text(8, 60_000)),
    (9, "x" * 20_000),
    (10, generate_text(10, 50)),
    (10, generate_text(10, 50)),
    (11, generate_text(11, 40)),
    (11, generate_text(12, 40)),
    (None, generate_text(13, 40)),
    (-(2**63), "again " * 80),
]


def make_dataframe(
    spark: SparkSession,
    rows: list[tuple],
    column_names: tuple[str, ...] = ("doc_id", "text"),
) -> DataFrame:
    """Build a multi-partition DataFrame of an id and text columns, plus ``CONFLICTING_COLUMNS`` to test name collisions."""
    columns = list(zip(*rows)) or [()] * len(column_names)
    arrays = [
        pa.array(column, pa.string() if index else pa.int64())
        for index, column in enumerate(columns)
    ]
    df = spark.createDataFrame(pa.table(arrays, names=column_names)).coalesce(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
