"""Time arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    floor,
    length,
    lit,
    substring,
    trim,
    trunc,
    when,
)

from wristwise.functions.numbers import format_fixed_point

# Supported resampling frequencies, in seconds.
FREQUENCIES = {"1min": 60, "5min": 300, "15min": 900, "30min": 1800, "1hour": 3600}

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_ZONE_PATTERN = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}([ T]{_TIME_PATTERN}{_ZONE_PATTERN}?)?\z"

# A midnight that precedes every valid timestamp, so offsets from it are positive and truncation rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"


def add_seconds(ts: Column, seconds: Column | int) -> Column:
    return ts + expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def hours_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end).cast("double") / 3600


def bin_index(ts: Column, step_seconds: Column | int) -> Column:
    """Return the index of the clock-aligned time bin containing ``ts``. Adjacent bins have consecutive indices."""
    return floor((ts - expr(_ORIGIN)).cast("long") / step_seconds)


def bin_start(index: Column, step_seconds: Column | int) -> Column:
    return add_seconds(expr(_ORIGIN), index * step_seconds)


def floor_time(ts: Column, step_seconds: int) -> Column:
    return bin_start(bin_index(ts, step_seconds), step_seconds)


def month_start(date_or_ts: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_or_ts.cast("date"), "month")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date, or a datetime with an optional zone offset, to UTC. Any other input yields null."""
    text = trim(text)
    sign = when(substring(text, -6, 1) == "+", 1).when(
        substring(text, -6, 1) == "-", -1
    )
    offset = (
        substring(text, -5, 2).try_cast("int") * 3600
        + substring(text, -2, 2).try_cast("int") * 60
    )
    utc_offset_seconds = coalesce(
        when(length(text) > len("yyyy-MM-dd"), sign * offset), lit(0)
    )
    return when(
        text.rlike(TIMESTAMP_PATTERN),
        add_seconds(text.try_cast("timestamp_ntz"), -utc_offset_seconds),
    )


def frequency_seconds(name: Column) -> Column:
    """Convert a frequency name to seconds, returning null if it is unsupported."""
    return coalesce(
        *(when(name == label, seconds) for label, seconds in FREQUENCIES.items())
    )


def cadence_label(gap_seconds: Column) -> Column:
    """Label a sampling interval as ``sub_minute``, a supported frequency, or minutes such as ``2.5min``."""
    return coalesce(
        when(gap_seconds.isNull(), "insufficient_data").when(
            gap_seconds < 60, "sub_minute"
        ),
        *(
            when(gap_seconds == seconds, label)
            for label, seconds in FREQUENCIES.items()
        ),
        concat(format_fixed_point(gap_seconds / 60, 1), lit("min")),
    )
