"""Parallel parsing of multiline CSV files, where quoted cells may contain line breaks.

Spark reads such a file in a single task because a line alone does not show whether it starts inside quotes. Here
each line is tested for both cases. A line either *preserves*, *sets* or *toggles* the quote state, so the state
before a line follows from the last line that set it and the number of toggles since. This requires sorting only
line numbers, and only the lines of multiline records are grouped and merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    struct,
    when,
)

from wristwise.operators.blocks import BLOCK, BLOCK_POSITION, with_block_offsets
from wristwise.operators.joins import broadcast_if_small
from wristwise.operators.series import POSITION, Series
from wristwise.session import stage
from wristwise.sources.bulk_csv import CELL_PATTERN, QUOTED_TEXT_PATTERN
from wristwise.sources.files import source_file

LINE_KEY = ["path", "line_no"]

# These match a line that starts outside quotes and ends inside, starts and ends inside, or ends a multiline record.
OPENS_QUOTE_PATTERN = rf'^(?:{CELL_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'
QUOTE_STAYS_OPEN_PATTERN = (
    rf'^{QUOTED_TEXT_PATTERN}(?:",(?:{CELL_PATTERN},)*+"{QUOTED_TEXT_PATTERN})?\z'
)
CLOSES_QUOTE_PATTERN = rf'^{QUOTED_TEXT_PATTERN}"(?:,{CELL_PATTERN})*+\r?\z'


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.csv`` files under ``path`` as lines with ``text``, ``path``, ``source_file`` and 1-based ``line_no``.

    Lines are split on line feeds and retain any carriage return. They are staged because Spark may split the files
    differently after the cluster gains or loses executors.
    """
    raw_df = spark.read.text(
        path,
        lineSep="\n",
        recursiveFileLookup=True,
        pathGlobFilter="*.[cC][sS][vV]{,.gz,.bz2}",
    )
    position_cols = col("_metadata.file_block_start").alias(
        BLOCK
    ), monotonically_increasing_id().alias(BLOCK_POSITION)
    file_cols = col("_metadata.file_path").alias("path"), source_file().alias(
        "source_file"
    )
    lines_df = with_block_offsets(
        stage(raw_df.select(col("value").alias("text"), *file_cols, *position_cols)),
        ["path"],
        lit(1),
    )
    line_no = col("_offset") + col(BLOCK_POSITION) - col("_first") + 1
    return lines_df.select("path", "source_file", line_no.alias("line_no"), "text")


def merge_multiline_records(lines_df: DataFrame, max_lines: int) -> DataFrame:
    """Merge lines into one row per record, keeping its first line number and stripping its trailing line ending.

    If a quote is not properly closed within ``max_lines``, the lines after it remain separate records.
    """
    if max_lines < 1:
        raise ValueError("A record has at least one line")
    if max_lines > 1:
        tagged_df = lines_df.join(
            broadcast_if_small(
                stage(_find_multiline_record_lines(lines_df, max_lines))
            ),
            LINE_KEY,
            "left",
        )
        sorted_lines = sort_array(collect_list(struct("line_no", "text")))["text"]
        grouped_lines = tagged_df.dropna(subset="first_line").groupBy(
            "path", "source_file", "first_line"
        )
        merged_df = grouped_lines.agg(
            array_join(sorted_lines, "\n").alias("text")
        ).withColumnRenamed("first_line", "line_no")
        lines_df = (
            tagged_df.where(isnull("first_line"))
            .drop("first_line")
            .unionByName(merged_df)
        )
    return lines_df.withColumn("text", strip_line_ending(col("text")))


def strip_line_ending(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_cells(record: Column) -> Column:
    """Split a record into raw cells, stopping at invalid quoting. Joining them with commas restores a valid record."""
    return regexp_extract_all(concat(lit(","), record), lit(rf"\G,({CELL_PATTERN})"), 1)


def unquote_cell(cell: Column) -> Column:
    """Unquote and unescape a raw cell, returning null if it is empty."""
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def _find_multiline_record_lines(lines_df: DataFrame, max_lines: int) -> DataFrame:
    """Map each line of a multiline record to that record's ``first_line``."""
    text = col("text")
    line_no = col("line_no")
    first_line = col("first_line_before")
    opens = col("opens")
    stays_open = col("stays_open")
    closes = col("closes")
    quote_flags = {
        "opens": text.rlike(OPENS_QUOTE_PATTERN),
        "stays_open": text.rlike(QUOTE_STAYS_OPEN_PATTERN),
        "closes": text.rlike(CLOSES_QUOTE_PATTERN),
    }
    preserves_state = stays_open & ~opens
    toggles_state = opens & closes
    transitions_df = stage(
        lines_df.where(text.contains('"'))
        .withColumns(quote_flags)
        .where(~preserves_state)
        .select(*LINE_KEY, *quote_flags)
    )

    # ``phase`` is the parity of the state after a line plus its position, which is constant across consecutive toggles.
    phase = when(~toggles_state, (opens.cast("int") + col(POSITION)) % 2)
    starts_in_quotes = (coalesce("phase_before", lit(1)) + col(POSITION)) % 2 == 0
    # A line that cannot continue an open quote starts a new record, so an unmatched quote affects only its own line.
    is_continuation = starts_in_quotes & (stays_open | closes)
    record_ends_df = (
        Series.of(transitions_df, ["path"], ["line_no"])
        .with_position()
        .with_columns(phase=phase)
        .with_neighbours("phase", ahead=False)
        .with_columns(first_line=when(opens & ~is_continuation, line_no))
        .with_neighbours("first_line", ahead=False)
        .rows.where(is_continuation & closes & (line_no - first_line < max_lines))
    )
    record_line_no = explode(sequence(first_line, line_no))
    return record_ends_df.select(
        "path", first_line.alias("first_line"), record_line_no.alias("line_no")
    )
