"""Validate and cast strings by field type. Values are not trimmed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from acreline.functions.geometry import is_valid_geometry

# Validation regex and target Spark type for each field type that needs a cast.
TYPE_FORMATS = {
    "integer": (r"\A-?[0-9]{1,18}\z", "bigint"),
    "decimal": (r"\A-?[0-9]{1,12}(\.[0-9]{1,6})?\z", "decimal(18,6)"),
    "date": (r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "date"),
}


def try_cast_field(text: Column, field_type: str) -> Column:
    """Cast the text to the field's Spark type, returning null if it is invalid. Geometries remain WKT strings."""
    if field_type == "text":
        return text
    if field_type == "geometry":
        return F.when(is_valid_geometry(text), text)
    pattern, spark_type = TYPE_FORMATS[field_type]
    return F.when(text.rlike(pattern), text.try_cast(spark_type))


def is_valid(text: Column, field_type: str) -> Column:
    """Check that the text is valid for the field type. Never returns null."""
    return try_cast_field(text, field_type).isNotNull()
