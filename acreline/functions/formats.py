"""Strict parsing of CSV and JSON documents stored in a column.

Each provider file has its own header, and a malformed file must be rejected entirely. Spark's file readers
apply one schema to all files and tolerate invalid quoting, so documents are validated and split with column
expressions instead. Possessive quantifiers keep regex matching linear and avoid JVM stack overflows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from acreline.functions.text import ascii_lower, trim

_QUOTED = r'"(?:[^"]++|"")*+"'
_CSV_CELL = rf'(?>{_QUOTED}|[^",\r\n]*+)'
_CSV_DOCUMENT = rf"\A{_CSV_CELL}(?:(?:,|\r?\n){_CSV_CELL})*+\z"

_JSON_WHITESPACE = r"[ \t\r]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_MEMBER = rf"{_JSON_STRING}{_JSON_WHITESPACE}:{_JSON_WHITESPACE}(?:{_JSON_STRING}|null){_JSON_WHITESPACE}"
_JSON_RECORD = rf"\A{_JSON_WHITESPACE}\{{{_JSON_WHITESPACE}(?:{_JSON_MEMBER}(?:,{_JSON_WHITESPACE}{_JSON_MEMBER})*+)?+\}}{_JSON_WHITESPACE}\z"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def strip_bom(text: Column) -> Column:
    return F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)


def has_valid_csv_quoting(csv: Column) -> Column:
    """Check that a CSV document's quoting and line endings follow RFC 4180, allowing LF as well as CRLF."""
    return csv.rlike(_CSV_DOCUMENT)


def split_csv_rows(csv: Column) -> Column:
    """Split a CSV document into rows, preserving quoted line breaks and skipping empty lines."""
    return F.regexp_extract_all(csv, F.lit(r'(?:[^"\r\n]++|"[^"]*+")++'), 0)


def csv_cells(row: Column) -> Column:
    """Split a CSV row into unquoted cells. The row must have valid quoting."""

    def unquote(cell: Column) -> Column:
        inner = F.substr(cell, F.lit(2), F.length(cell) - 2)
        return F.when(
            cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(cell)

    cells = F.regexp_extract_all(F.concat(row, F.lit(",")), F.lit(f"({_CSV_CELL}),"))
    return F.when(row.contains('"'), F.transform(cells, unquote)).otherwise(
        F.split(row, ",")
    )


def header_name(cell: Column) -> Column:
    """Trim and lowercase a header cell. The ASCII fast path avoids loading Unicode case tables on executors."""
    name = trim(cell)
    return F.when(F.length(name) == F.octet_length(name), ascii_lower(name)).otherwise(
        F.lower(name)
    )


def json_lines(text: Column) -> Column:
    """Split a JSON Lines document into its non-empty lines."""
    return F.array_remove(F.split(text, r"\r?\n"), "")


def parse_json_record(line: Column) -> Column:
    """Parse a JSON object of strings and nulls into a map, keeping duplicate keys. Return null for other input."""
    return F.when(line.rlike(_JSON_RECORD), F.from_json(line, "map<string,string>"))


def is_json_object(text: Column) -> Column:
    """Check that the text is exactly one complete JSON object. Never returns null.

    Spark ignores content after the first JSON value. To detect it, the text is wrapped in an array and followed by a
    sentinel it cannot contain (its own hash). The text is valid only if the sentinel parses as the second element.
    """
    sentinel = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    second_element = F.get(F.from_json(wrapped, "array<string>", _STRICT_JSON), 1)
    return F.coalesce(
        trim(text).startswith("{") & (second_element == sentinel), F.lit(False)
    )


def get_json_member(json_map: Column, key: Column) -> Column:
    """Look up a key in a map parsed from JSON. For duplicate keys, return the last value."""
    position = F.array_position(F.reverse(F.map_keys(json_map)), key).cast("int")
    return F.get(F.reverse(F.map_values(json_map)), position - 1)


def has_only_integer_values(compact_json: Column) -> Column:
    """Check that every value in a minified JSON object is null or an integer of up to 18 digits."""
    return compact_json.rlike(
        rf"\A\{{(?:{_JSON_STRING}:(?:-?[0-9]{{1,18}}|null),?)*+\}}\z"
    )


def has_duplicates(items: Column) -> Column:
    return F.size(F.array_distinct(items)) < F.size(items)
