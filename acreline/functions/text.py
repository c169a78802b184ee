"""String expressions. Comparisons are exact, and *empty* means null or ''."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

PADDING = " \t\r\n"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs, CR and LF. Other whitespace is preserved."""
    return F.btrim(text, F.lit(PADDING))


def is_non_empty(text: Column | str) -> Column:
    """Check that the text is neither null nor ''. Never returns null."""
    return F.isnotnull(text) & (F.octet_length(text) > 0)


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Build an IN predicate that can be pushed down to the scan.

    ``isin`` makes several JVM calls per value. This makes a single call, and hex literals avoid the need for escaping.
    """
    literals = ", ".join(
        f"CAST(X'{value.encode().hex()}' AS STRING)" for value in values
    )
    return F.expr(f"`{column}` IN ({literals})" if literals else "false")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def digest(*columns: str) -> Column:
    """Return a SHA-256 hex digest of the column values, distinguishing null from ''."""
    return F.sha2(F.to_json(F.struct(*columns), {"timeZone": "UTC"}), 256)


def fingerprint(*columns: str) -> list[Column]:
    """Return a null-aware 128-bit hash of the column values as two 64-bit columns, ``high`` and ``low``.

    This is much cheaper than ``digest``, and the collision probability across a trillion rows is below 1 in 10**14.
    """
    hash_inputs = [expr for column in columns for expr in (F.isnull(column), column)]
    return [
        F.xxhash64(F.lit(name), *hash_inputs).alias(name) for name in ("high", "low")
    ]
