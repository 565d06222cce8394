"""Tests that stored tables are plain Parquet directories, upsert by key, and round-trip text unchanged."""

from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error, xxhash64

from tests.support import (
    assert_same_rows,
    frame,
    override_limits,
    minute,
    stopped_while_writing,
)
from wristwise.sources.store import JobOutput, Table

SCHEMA = "part string, id int, text string"


def read_and_verify_rows(table):
    """Return the sorted rows from Spark's Parquet reader, asserting that `Table.read` returns the same rows."""
    parquet_df = table.spark.read.schema(SCHEMA).parquet(table.path)
    rows = sorted(map(tuple, parquet_df.select("part", "id", "text").collect()))
    assert rows == sorted(map(tuple, Table(table.spark, table.path).read().collect()))
    return rows


@pytest.fixture
def table(spark, tmp_path):
    table = Table(
        spark, str(tmp_path / "table"), key=["part", "id"], partition_by=["part"]
    )
    table.replace(
        frame(spark, [("a", 1, "old"), ("a", 2, "old"), ("b", 1, "old")], SCHEMA)
    )
    return table


def test_replace_moves_old_files_to_work_directory_without_deleting_them(
    spark, table, tmp_path
):
    original_files = {file.name for file in tmp_path.rglob("*.parquet")}
    table.replace(frame(spark, [("c", 1, "new")], SCHEMA))
    assert read_and_verify_rows(table) == [("c", 1, "new")]
    assert original_files == {
        file.name for file in (tmp_path / "_work").rglob("*.parquet")
    }


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).replace(spark.range(1))


def test_upsert_replaces_and_deletes_affected_keys(spark, table):
    affected_keys_df = frame(spark, [("a", 1, ""), ("b", 1, ""), ("c", 1, "")], SCHEMA)
    table.upsert(
        frame(spark, [("a", 1, "x"), ("a", 1, "y"), ("c", 1, "z")], SCHEMA),
        affected_keys_df,
    )
    assert read_and_verify_rows(table) == [
        ("a", 1, "x"),
        ("a", 1, "y"),
        ("a", 2, "old"),
        ("c", 1, "z"),
    ]


def test_repeated_upserts_do_not_accumulate_files(spark, table):
    untouched_files = set(Path(table.path, "part=b").iterdir())
    file_counts = []
    for batch in range(30):
        batch_df = frame(spark, [("a", 10 + batch, "new")], SCHEMA)
        file_counts.append(len(list(Path(table.path, "part=a").glob("*.parquet"))))
        table.upsert(batch_df)
    assert file_counts == [1] * 30
    assert len(read_and_verify_rows(table)) == 33
    assert set(Path(table.path, "part=b").iterdir()) == untouched_files


def test_growing_table_is_rebucketed_to_limit_write_amplification(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), key=["id"], bucket_by="id")

    def upsert_and_measure_bytes(n_rows):
        bytes_before = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        table.upsert(
            spark.range(n_rows).withColumn("value", xxhash64("id", lit(n_rows)))
        )
        return (
            sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
            - bytes_before
        )

    with override_limits(spark, partition_bytes=50_000):
        upsert_and_measure_bytes(0)
        assert table.matching(spark.range(3), ["id"]).isEmpty()
        for n_rows in (2_000, 10_000, 50_000):
            assert upsert_and_measure_bytes(n_rows) > 10 * n_rows
            assert upsert_and_measure_bytes(1) < 50_000
            assert (
                table.read().count()
                == table.matching(spark.range(n_rows), ["id"]).count()
                == n_rows
            )


def test_replace_interrupted_mid_commit_is_completed_by_next_upsert(spark, table):
    with stopped_while_writing("table"):
        table.replace(frame(spark, [("c", 1, "new")], SCHEMA))
    table.upsert(frame(spark, [("b", 1, "new")], SCHEMA))
    assert read_and_verify_rows(table) == [("b", 1, "new"), ("c", 1, "new")]


def test_append_new_is_idempotent(spark, table):
    for _ in range(2):
        table.append_new(frame(spark, [("a", 1, "again"), ("a", 3, "new")], SCHEMA))
    assert read_and_verify_rows(table) == [
        ("a", 1, "old"),
        ("a", 2, "old"),
        ("a", 3, "new"),
        ("b", 1, "old"),
    ]


def test_failed_write_leaves_table_unchanged(spark, table):
    original_rows = read_and_verify_rows(table)
    with pytest.raises(PySparkException):
        table.upsert(
            table.read().withColumn("text", raise_error("stopped").cast("string"))
        )
    assert read_and_verify_rows(table) == original_rows
    table.upsert(frame(spark, [("b", 1, "new")], SCHEMA))
    assert read_and_verify_rows(table) == [*original_rows[:2], ("b", 1, "new")]


def test_upsert_interrupted_mid_commit_is_completed_by_next_upsert(spark, table):
    with stopped_while_writing("table"):
        table.upsert(frame(spark, [("a", 1, "new")], SCHEMA))
    with pytest.raises(RuntimeError, match="has not finished"):
        table.read()
    table.upsert(frame(spark, [("b", 1, "new")], SCHEMA))
    assert read_and_verify_rows(table) == [
        ("a", 1, "new"),
        ("a", 2, "old"),
        ("b", 1, "new"),
    ]


def test_matching_prunes_partitions(spark, table):
    table.upsert(frame(spark, [("b", 1, "new")], SCHEMA))
    for file in Path(table.path, "part=a").glob("*.parquet"):
        file.write_text("damaged on purpose, so that reading it would fail")
    matched_df = table.matching(
        frame(spark, [("b", 1, ""), ("b", 9, "")], SCHEMA), table.key
    )
    assert [tuple(row) for row in matched_df.collect()] == [("b", 1, "new")]


def test_empty_table_preserves_schema(spark, table):
    assert (
        table.replace(frame(spark, [], SCHEMA)).dtypes
        == frame(spark, [], SCHEMA).dtypes
    )
    assert read_and_verify_rows(table) == []


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "absent")).read()


def test_job_output_defaults_to_unique_path_under_checkpoint_directory(spark):
    first = JobOutput(spark, None)
    second = JobOutput(spark, None)
    assert first.path != second.path
    assert first.path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_export_round_trips_arbitrary_text(spark, tmp_path, file_format):
    special_chars = " \t\r\n,\"'\\#\x00\ufeffa☕"
    texts = [
        "".join(characters)
        for length in (1, 2, 3)
        for characters in product(special_chars, repeat=length)
    ]
    texts += ["NULL", "\\N", "x" * 2_000_000, None]
    rows = [(text, minute(i / 7), text) for i, text in enumerate(texts)]
    input_df = frame(spark, rows, "a string, ts timestamp_ntz, b string")
    assert_same_rows(
        JobOutput(spark, str(tmp_path)).write(
            "texts", input_df, file_format=file_format
        ),
        input_df,
    )
