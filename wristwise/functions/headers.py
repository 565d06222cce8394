"""Infer a tracker file's data type from its name and standardize its column headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, translate, when

UNKNOWN_TYPE = "unknown"

# File name substrings that identify each data type; the first matching type takes precedence.
FILE_NAME_KEYWORDS = {
    "heart_rate": ("heart", "hr"),
    "sleep": ("sleep",),
    "steps": ("step", "activity"),
}

# Accepted aliases for each standard column name.
COLUMN_ALIASES = {
    "timestamp": ("time", "date", "datetime"),
    "heart_rate": ("hr", "heartrate", "heart rate"),
    "step_count": ("steps", "step", "stepcount"),
    "sleep_stage": ("sleep", "stage"),
    "duration_minutes": ("duration",),
}

# Standard columns that a file of each data type must have.
REQUIRED_COLUMNS = {
    "heart_rate": ("timestamp", "heart_rate"),
    "steps": ("timestamp", "step_count"),
    "sleep": ("timestamp", "sleep_stage", "duration_minutes"),
}


def data_type_of(file_name: Column) -> Column:
    name = lower(file_name)
    matches = (
        when(name.rlike("|".join(keywords)), data_type)
        for data_type, keywords in FILE_NAME_KEYWORDS.items()
    )
    return coalesce(*matches, lit(UNKNOWN_TYPE))


def standard_name(header: Column) -> Column:
    """Lowercase a header, then resolve its alias or replace its spaces with underscores."""
    name = lower(header)
    matches = (
        when(name.isin(*aliases), canonical_name)
        for canonical_name, aliases in COLUMN_ALIASES.items()
    )
    return coalesce(*matches, translate(name, " ", "_"))


def required_columns(data_type: Column) -> Column:
    """Return the sorted column names required for the data type, or null for an unknown type."""
    return coalesce(
        *(
            when(data_type == t, lit(sorted(names)))
            for t, names in REQUIRED_COLUMNS.items()
        )
    )
