"""Helpers for the source file metadata exposed by Spark's file readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, replace, try_url_decode

LOADED, MALFORMED = "loaded", "malformed"


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes, preserving plus signs. Return the text unchanged if any escape is invalid."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def source_file() -> Column:
    """Return the source file's base name. Filtering on it lets Spark prune other files without opening them."""
    return percent_decode(col("_metadata.file_name"))
