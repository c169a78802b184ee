"""Column expressions for building and parsing the paths of published and stored files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A collection publishes <collection>-collection/state.json and <collection>-collection/dataset/<file>.
COLLECTION_SUFFIX = "-collection"
STATE_FILE = "state.json"
DATASET_FOLDER = "dataset"

# Percent-encoding codes used in paths for control characters, '%', '.', '/', ':' and the backslash.
ESCAPE_CODES = "[01][0-9A-F]|2[5EF]|3A|5C"


def percent_decode(path: Column | str, codes: str = "[0-9A-F]{2}") -> Column:
    """Decode percent escapes matching ``codes``, leaving any other '%' and every '+' unchanged."""
    return F.url_decode(
        F.replace(
            F.regexp_replace(path, f"%(?!{codes})", "%25"), F.lit("+"), F.lit("%2B")
        )
    )


def state_path(collection: Column | str) -> Column:
    return F.concat(collection, F.lit(f"{COLLECTION_SUFFIX}/{STATE_FILE}"))


def dataset_path(
    collection: Column | str, dataset: Column | str, extension: str = "sqlite3"
) -> Column:
    return F.concat(
        collection,
        F.lit(f"{COLLECTION_SUFFIX}/{DATASET_FOLDER}/"),
        dataset,
        F.lit(f".{extension}"),
    )


def is_hidden(path: Column) -> Column:
    """Check whether any path segment is empty or starts with '_' or '.'. File readers skip these paths."""
    return path.rlike(r"(?:\A|/)(?:[_./]|\z)")


def parent_folder(path: Column) -> Column:
    """Return the part of the path before the last '/'."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1)
