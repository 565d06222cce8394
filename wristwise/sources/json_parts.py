"""Split JSON documents of any size at record boundaries, in parallel.

Spark reads a single-document file in one task, because an arbitrary offset reveals neither the nesting depth nor
whether it is inside a string. This module instead breaks the file into *fragments* before every opening brace. For each
fragment it computes the quote parity (``flips``) and the change in nesting depth when starting outside or inside a
string. Summing these, first within each input split and then across the file, gives every split's starting state.
Splits in which every fragment is a complete record need no further work. The text of the other splits is shuffled
once, and only the few records that cross a boundary are reassembled afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    first,
    floor,
    greatest,
    isnotnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    when,
)

from wristwise.functions.numbers import alias_columns, or_zero
from wristwise.operators.blocks import (
    BLOCK,
    BLOCK_POSITION,
    with_block_offsets,
    block_window,
)
from wristwise.operators.joins import make_lookup_joiner, lookup
from wristwise.session import (
    Limits,
    with_columns_evaluated_once,
    materialize,
    partition_count,
    settings,
    stage,
)
from wristwise.sources.files import source_file

PART_KEY = ["path", "part_no"]
SCAN_STATE_COLUMNS = ("flips", "rise_outside", "rise_inside")
FILE_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.[jJ][sS][oO][nN]{,.gz,.bz2}",
}

# A split's fragments are sorted together, which takes several times their raw size in memory.
SPLIT_BYTES = 16 * 2**20

BLANK_PATTERN = r"^[ \t\r\n]*+\z"
ESCAPE_OR_PLAIN_PATTERN = r'(?s)\\.?|[^"\[\]{}\\]++'
STRING_PATTERN = r'"[^"]*+"?'


def read_parts(spark: SparkSession, path: str, max_bytes: int) -> DataFrame:
    """Read each ``.json`` file under ``path`` as parts with ``text``, ``path``, ``source_file`` and ``part_no``.

    Part 0 is the text before the first boundary, and ``last_no`` is the file's last part number. A new part starts at
    each object directly inside a top-level array, or two levels deep in a top-level object. A part larger than
    ``max_bytes`` is flagged ``oversized`` and may span several rows, ordered by ``place``. Spark's reader buffers all
    text between two opening braces, and drops an opening brace that is the last byte of a file.
    """
    fragments_df = _read_fragments(spark, path)
    states_df = materialize(_compute_split_start_states(fragments_df))
    is_flat = col("is_flat")
    (n_nested,) = states_df.where(~is_flat).agg(or_zero(F.sum("n_pieces"))).first()
    flat_df, nested_df = (
        make_lookup_joiner(states_df.where(condition), ["path", BLOCK])(fragments_df)
        for condition in (is_flat, ~is_flat)
    )
    n_partitions = max(partition_count(spark, n_nested, Limits.of(spark).block_rows), 2)
    spans_df = stage(
        _build_spans(
            nested_df.repartition(n_partitions, BLOCK, "path"), max_bytes
        ).drop("stretch")
    )
    flat_df = flat_df.withColumns(
        {"n_begun": col(BLOCK_POSITION) - col("first_place") + 1, "begins": lit(True)}
    )
    spans_df = spans_df.unionByName(flat_df.select(spans_df.columns))
    text = col("text")
    position = struct(BLOCK, BLOCK_POSITION).alias("place")
    # Strip the brace prepended to a file's first fragment, since it is not in the source.
    source_text = when(
        (col(BLOCK) == 0) & (col(BLOCK_POSITION) == col("_first")), substr(text, lit(2))
    ).otherwise(text)
    part_cols = {
        "part_no": col("_offset") + col("n_begun"),
        "last_no": col("_total"),
        "text": source_text,
    }
    spans_df = with_block_offsets(spans_df, ["path"], col("begins").cast("int"))
    spans_df = spans_df.select(
        "path", "source_file", *alias_columns(part_cols), position, "begins"
    )

    continuations_df = (
        spans_df.where(~col("begins"))
        .groupBy(PART_KEY)
        .agg(F.sum(octet_length(text)).alias("more_bytes"))
    )
    spans_df = lookup(spans_df, continuations_df, PART_KEY, "left")
    needs_merge = coalesce(col("more_bytes") <= max_bytes, lit(False))
    merged_text = array_join(
        sort_array(collect_list(struct("place", text)))["text"], ""
    )
    merged_parts = spans_df.where(needs_merge).groupBy(
        *PART_KEY, "source_file", "last_no", "more_bytes"
    )
    merged_parts = merged_parts.agg(
        F.min("place").alias("place"), merged_text.alias("text")
    )
    parts_df = (
        spans_df.where(~needs_merge)
        .select(merged_parts.columns)
        .unionByName(merged_parts)
    )
    return parts_df.withColumn(
        "oversized", greatest("more_bytes", octet_length(text)) > max_bytes
    ).drop("more_bytes")


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read fragments with their quote parity and depth changes.

    The result is staged because Spark may split the files differently if the executors change.
    """
    raw_df = spark.read.text(path, lineSep="{", **FILE_READ_OPTIONS)
    (n_bytes,) = (
        spark.read.load(path, "binaryFile", **FILE_READ_OPTIONS)
        .agg(or_zero(F.sum("length")))
        .first()
    )
    columns = {
        "path": col("_metadata.file_path"),
        "source_file": source_file(),
        BLOCK: col("_metadata.file_block_start"),
        BLOCK_POSITION: monotonically_increasing_id(),
        "text": concat(lit("{"), "value"),
        "is_blank": col("value").rlike(BLANK_PATTERN),
    }
    delimiters_df = with_columns_evaluated_once(
        raw_df.select(alias_columns(columns)),
        marks=regexp_replace("text", ESCAPE_OR_PLAIN_PATTERN, ""),
    )
    delimiters = col("marks")
    by_start_state = {"outside": delimiters, "inside": concat(lit('"'), delimiters)}
    brackets_df = with_columns_evaluated_once(
        delimiters_df,
        **{
            name: regexp_replace(expr, STRING_PATTERN, "")
            for name, expr in by_start_state.items()
        },
    )
    depth_changes = {
        f"rise_{name}": 2 * (_count(name, "{") + _count(name, "[")) - length(name)
        for name in by_start_state
    }
    with settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": partition_count(
                spark, n_bytes, SPLIT_BYTES
            )
        },
    ):
        return stage(
            brackets_df.select(
                *columns,
                (_count("marks", '"') % 2).alias("flips"),
                *alias_columns(depth_changes),
            )
        )


def _compute_split_start_states(fragments_df: DataFrame) -> DataFrame:
    """Compute each split's starting quote state (``flips_before``) and depth (``level_before``, 0 between records).

    A fragment that is a single flat record changes neither, so for most files only the two ends need sorting.
    A split ``is_flat`` if it starts between records and contains only such fragments.
    """
    split_key = ["path", BLOCK]
    file_window = Window.partitionBy("path").orderBy(BLOCK)
    transitions_df = fragments_df.where(
        " OR ".join(f"{name} != 0" for name in SCAN_STATE_COLUMNS)
    )
    transitions_df = transitions_df.withColumn(
        "flips_before", _before(col("flips"), block_window(["path"]))
    )
    flips_before = col("flips_before")
    state_aggs = {
        "flips": F.sum("flips"),
        "rise_outside": F.sum(_depth_change(flips_before)),
        "rise_inside": F.sum(_depth_change(flips_before + 1)),
    }
    split_aggs = {
        "is_blank": min_by("is_blank", BLOCK_POSITION),
        "first_place": F.min(BLOCK_POSITION),
        "n_pieces": count("*"),
    }
    splits_df = fragments_df.groupBy(split_key).agg(*alias_columns(split_aggs))
    splits_df = splits_df.join(
        transitions_df.groupBy(split_key).agg(*alias_columns(state_aggs)).hint("merge"),
        split_key,
        "left",
    )
    splits_df = splits_df.withColumn("has_turns", isnotnull("flips")).fillna(
        0, SCAN_STATE_COLUMNS
    )
    # Record depth counts the brace prepended to the first fragment, the array, and the top-level object if any.
    record_depth = 2 + first("is_blank").over(file_window).cast("int")
    splits_df = splits_df.withColumn("flips_before", _before(col("flips"), file_window))
    splits_df = splits_df.withColumn(
        "level_before", _before(_depth_change(flips_before), file_window) - record_depth
    )
    is_flat = ~col("has_turns") & (flips_before % 2 == 0) & (col("level_before") == 0)
    return splits_df.select(
        *split_key,
        flips_before,
        "level_before",
        "first_place",
        "n_pieces",
        is_flat.alias("is_flat"),
    )


def _build_spans(fragments_df: DataFrame, max_bytes: int) -> DataFrame:
    """Concatenate each split's fragments into spans, breaking where a part ``begins`` and every ``max_bytes``.

    ``n_begun`` is the running count of parts started in the split.
    """
    split_window = block_window(["path"])
    flips_before = col("flips_before")
    chunk_index = floor(_before(octet_length("text"), split_window) / max_bytes)
    depth = col("level_before") + _before(_depth_change(flips_before), split_window)
    merged_text = array_join(
        sort_array(collect_list(struct(BLOCK_POSITION, "text")))["text"], ""
    )
    return (
        fragments_df.withColumns(
            {
                "flips_before": flips_before + _before(col("flips"), split_window),
                "stretch": chunk_index,
            }
        )
        .withColumn("begins", (flips_before % 2 == 0) & (depth == 0))
        .withColumn(
            "n_begun", count_if("begins").over(_cumulative_window(split_window))
        )
        .groupBy(BLOCK, "path", "source_file", "n_begun", "stretch")
        .agg(
            F.min(BLOCK_POSITION).alias(BLOCK_POSITION),
            bool_or("begins").alias("begins"),
            merged_text.alias("text"),
        )
    )


def _count(column: str, char: str) -> Column:
    return length(column) - length(replace(column, lit(char)))


def _depth_change(flips_before: Column) -> Column:
    return when(flips_before % 2 == 0, col("rise_outside")).otherwise(
        col("rise_inside")
    )


def _cumulative_window(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(value: Column, order: WindowSpec) -> Column:
    return F.sum(value).over(_cumulative_window(order)) - value
