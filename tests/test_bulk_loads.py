"""Tests for bulk loading CSV exports, JSON logs and mixed folders. All files are synthetic, many deliberately malformed."""

import csv
import io
import json
import random
import re
from datetime import datetime
from urllib.parse import quote

import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    assert_same_rows,
    minute,
    get_sample_data_path,
    settings,
    stopped_while_writing,
    read_output_table,
)
from wristwise.cli import main
from wristwise.plans.ingest.bulk import (
    load_csv_export,
    load_json_logs,
    load_tracker_folder,
)
from wristwise.plans.ingest.uploads import (
    ingest_tracker_uploads,
    validate_tracker_uploads,
)
from wristwise.sources.bulk_csv import read_csv_export
from wristwise.sources.bulk_json import read_json_logs
from wristwise.sources.tables import DATA_TYPES, VALUE_COLUMNS

DAY = datetime(2026, 3, 1)
HEADER = "reading_id,wearer_id,Time,HR,Steps,Stage,Duration,Skin Temp,Note"
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 16_384,
    "spark.sql.files.openCostInBytes": 0,
}
NULL_VALUES = (None,) * 7


def write(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode(errors="surrogateescape"))
    return str(path)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def uploads():
    return pd.read_parquet(
        f"{get_sample_data_path('sf0.01')}/tracker_uploads.parquet"
    ).fillna({"content": ""})


@pytest.fixture(scope="module")
def uploaded_readings(spark):
    return ingest_tracker_uploads(spark, get_sample_data_path("sf0.01"))


def test_csv_load_assigns_status_per_record_and_quarantines_raw_text(spark, tmp_path):
    valid_lines = {
        '1,7,2026-03-01,70.5,-3, NULL ,NaN,1e999,"a,""b"" \\"': (
            DAY,
            70.5,
            -3,
            " NULL ",
            None,
            None,
            'a,"b" \\',
        ),
        '2,7,2026-03-01T05:30:00+05:30,x,9007199254740993,"",,,5\'11"': (
            DAY,
            None,
            2**53 + 1,
            *[None] * 3,
            "5'11\"",
        ),
        "3,7,2026-03-01,60,1e3": (DAY, 60.0, 1000, *[None] * 4),
    }
    invalid_lines = {
        "4,7,2026-03-01,70,1,,,,note,": "malformed",
        "5,7,,70,1,,,,note,x": "malformed",
        '6,7,2026-03-01,70,1,,,,"never closed': "malformed",
        '7,7,2026-03-01,"70"1,1,,,,': "malformed",
        "8,7,2026-03-01,70,1,\udcff,,,": "malformed",
        "9,7,2026-02-30,70,1,,,,": "bad_timestamp",
        "ten,7,2026-03-01,70,1,,,,": "bad_id",
    }
    lines = [
        f"\ufeff{HEADER}",
        *invalid_lines,
        "",
        *valid_lines,
        HEADER,
        *list(valid_lines)[:1] * 2,
        *list(invalid_lines)[:1],
    ]
    result = load_csv_export(
        spark,
        write(tmp_path / "export 1+1.csv", "\r\n".join(lines)),
        str(tmp_path / "out"),
    )

    expected = [
        (i, 7, 1 + 2 * (i == 1), "loaded", *values)
        for i, values in enumerate(valid_lines.values(), 1)
    ]
    expected += [
        (i if i < 10 else None, 7, 1 + (i == 4), reason, *NULL_VALUES)
        for i, reason in enumerate(invalid_lines.values(), 4)
    ]
    assert collect_sorted_rows(result) == sorted(expected, key=repr)
    quarantine = read_output_table(spark, tmp_path / "out", "quarantine")
    reasons = {
        line.replace("\udcff", "\ufffd"): reason
        for line, reason in invalid_lines.items()
    }
    assert dict(zip(quarantine.content, quarantine.reason)) == reasons
    assert set(quarantine.source_file) == {"export 1+1.csv"}


def test_csv_file_is_read_in_parallel_in_jvm_and_preserves_arbitrary_text(
    spark, tmp_path, capsys
):
    rng, buffer = random.Random(1), io.StringIO()
    symbols = [*'"",\\ \t#aé深😀\0\x85\u2028\ufeff\uffff', "NULL"]
    records = [
        [i, *("".join(rng.choices(symbols, k=rng.randrange(7))) for _ in "ab")]
        for i in range(6_000)
    ]
    records.append([-1, "long", 'x,"' * 20_000])
    writer = csv.writer(buffer)
    writer.writerow(["Stage", "unknown", "DateTime", "wearer_id", "reading_id", "note"])
    writer.writerows([stage, "?", minute(i), 1, i, note] for i, stage, note in records)
    with settings(spark, SMALL_SPLITS_CONF):
        df = read_csv_export(spark, write(tmp_path / "export.csv", buffer.getvalue()))
        assert df.select(spark_partition_id()).distinct().count() > 10
        assert not re.search("Python|Arrow|Exchange", get_query_plan(df, capsys))
        assert (
            get_query_plan(df.where("status = 'loaded'"), capsys).count("from_csv") == 1
        )
        actual = collect_sorted_rows(
            df.select("reading_id", "ts", "sleep_stage", "note")
        )
    assert actual == sorted(
        ((i, minute(i), stage or None, note or None) for i, stage, note in records),
        key=repr,
    )


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        ("reading_id,hr", "lacks the required columns wearer_id, timestamp"),
        ("", "lacks the required columns"),
        ("reading_id,wearer_id,time,Date,hr", "more than once: timestamp"),
        ("reading_id,wearer_id,time,mood", "at least one of"),
    ],
)
def test_csv_load_rejects_invalid_header(spark, tmp_path, header, complaint):
    with pytest.raises(ValueError, match=complaint):
        load_csv_export(spark, write(tmp_path / "export.csv", f"{header}\n"))


def test_csv_reload_after_failure_or_append_writes_no_duplicates(spark, tmp_path):
    path = tmp_path / "export.csv"
    output = tmp_path / "out"
    lines = [
        HEADER,
        "1,7,2026-03-01,70",
        "2,7,soon,70",
        "3,7,2026-03-01,70",
        "3,7,2026-03-01,71",
    ]
    assert load_csv_export(spark, write(path, HEADER)).isEmpty()
    with stopped_while_writing("readings"):
        load_csv_export(spark, write(path, "\n".join(lines)), str(output))
    main(["load_csv_export", str(path), "--output", str(output)])
    load_csv_export(
        spark,
        write(path, "\n".join([*lines, "4,7,2026-04-01,72", "junk"])),
        str(output),
    )
    assert read_output_table(
        spark, output, "readings", "reading_id"
    ).reading_id.tolist() == [1, 4]
    reasons = read_output_table(spark, output, "quarantine", "reason").reason.tolist()
    assert reasons == [
        "bad_timestamp",
        "bad_timestamp",
        "conflicting_id",
        "conflicting_id",
    ]


def record(reading_id, **fields):
    return json.dumps(
        {"reading_id": reading_id, "wearer_id": 2**40, "timestamp": "2026-03-01"}
        | fields
    )


def test_json_load_flattens_all_layouts_and_quarantines_only_malformed_lines(
    spark, tmp_path
):
    valid_lines = [
        f"\ufeff{record(1, step_count=-5)}",
        f' [ {record(2, step_count=None)} ,\t{record(3, Steps=" 7 ")} ] ',
        f'{{"device": {{"a": [1]}}, "data": [{record(4, step_count=float("nan"))}, {record(5, step=2**53 + 1)}]}}',
        record(6, step_count=[1], timestamp="soon"),
        *("[]", '{"data": []}', "", " \t"),
    ]
    well_formed = [
        record(9),
        f"[{record(9)},{record(10)}]",
        f'{{"data":[{record(9)}]}}',
    ]
    malformed_lines = [line[:-1] for line in well_formed] + [
        line + suffix for line in well_formed for suffix in (" x", "}", "]", "," + line)
    ]
    malformed_lines += [
        "17",
        "null",
        f"[{record(9)}, 3]",
        "[null]",
        '{"data": 3}',
        '{"data": null}',
        "{'a': 1}",
        '{"a": "\udcff"}',
    ]
    lines = valid_lines + malformed_lines
    random.Random(2).shuffle(lines)
    write(tmp_path / "logs" / "week 9" / "steps 50%.jsonl", "\n".join(lines))
    result = load_json_logs(
        spark, str(tmp_path / "logs"), "steps", str(tmp_path / "out")
    )

    step_counts = [-5, None, 7, None, 2**53 + 1, None]
    expected = [
        ("loaded", i, 2**40, DAY if i < 6 else None, n, None)
        for i, n in enumerate(step_counts, 1)
    ]
    expected += [
        ("malformed", None, None, None, None, line.replace("\udcff", "\ufffd"))
        for line in malformed_lines
    ]
    assert collect_sorted_rows(result) == sorted(
        (("steps 50%.jsonl", *row) for row in expected), key=repr
    )
    assert len(read_output_table(spark, tmp_path / "out", "quarantine")) == len(
        malformed_lines
    )


def test_json_log_is_read_in_parallel_in_jvm_and_deduplicated_on_write(
    spark, tmp_path, capsys
):
    lines = [record(i % 1_500, hr=60) for i in range(2_000)] + [
        '{"hr": 1}',
        '[{"hr": 2}, {"hr": 2}]',
        "{",
        "{",
    ]
    path = write(tmp_path / "hr.jsonl", "\n".join(lines[900:]))
    output = tmp_path / "out"
    load_json_logs(spark, path, "heart_rate", str(output))
    with settings(spark, SMALL_SPLITS_CONF):
        df = read_json_logs(
            spark, write(tmp_path / "hr.jsonl", "\n".join(lines)), "heart_rate"
        )
        assert df.select(spark_partition_id()).distinct().count() > 5
        assert not re.search("Python|Arrow|Exchange", get_query_plan(df, capsys))
        assert load_json_logs(spark, path, "heart_rate", str(output)).count() == 2_005
    assert read_output_table(
        spark, output, "heart_rate_readings"
    ).heart_rate.value_counts().to_dict() == {60: 1_500, 2: 2, 1: 1}
    assert read_output_table(spark, output, "quarantine").raw_line.tolist() == ["{"]


@pytest.mark.parametrize("data_type", DATA_TYPES)
def test_json_document_load_matches_upload_ingestion(
    spark, tmp_path, uploads, uploaded_readings, data_type
):
    expected = uploaded_readings.where(col("data_type") == data_type)
    accepted_ids = {
        row.upload_id for row in expected.select("upload_id").distinct().collect()
    }
    json_uploads = uploads[
        uploads.upload_id.isin(accepted_ids) & uploads.file_name.str.endswith(".json")
    ]
    for upload in json_uploads.itertuples():
        write(tmp_path / str(upload.upload_id), upload.content)
    stage_cols = ["sleep_stage"] if data_type == "sleep" else []
    actual = read_json_logs(spark, str(tmp_path), data_type, "documents").select(
        col("source_file").cast("long").alias("upload_id"),
        "record_no",
        "ts",
        col(VALUE_COLUMNS[data_type]).cast("double").alias("metric_value"),
        *stage_cols,
    )
    assert len(json_uploads) > 5
    assert_same_rows(
        actual,
        expected.where(col("upload_id").isin(json_uploads.upload_id.tolist())).select(
            actual.columns
        ),
    )


@pytest.mark.parametrize("data_type", ["steps", "sleep"])
def test_mixed_folder_load_matches_upload_ingestion(
    spark, tmp_path, uploads, uploaded_readings, data_type
):
    for upload in uploads.itertuples():
        name = f"{upload.wearer_id}_{upload.upload_id}_{quote(upload.file_name, safe=' ()')}"
        write(tmp_path / "inbox" / str(upload.wearer_id % 3) / name, upload.content)
    actual = load_tracker_folder(
        spark, str(tmp_path / "inbox"), data_type, str(tmp_path / "out")
    )
    file_names_df = spark.createDataFrame(
        uploads[["upload_id", "file_name"]]
    ).withColumnRenamed("file_name", "source_file")
    expected = uploaded_readings.where(col("data_type") == data_type).join(
        file_names_df, "upload_id"
    )
    assert_same_rows(actual, expected.select(actual.columns))
    verdicts = validate_tracker_uploads(
        spark, get_sample_data_path("sf0.01")
    ).toPandas()
    rejected = verdicts[
        (verdicts.data_type == data_type) & (verdicts.verdict != "accepted")
    ]
    quarantine = read_output_table(spark, tmp_path / "out", "quarantine")
    assert sorted(zip(quarantine.upload_id, quarantine.verdict)) == sorted(
        zip(rejected.upload_id, rejected.verdict)
    )


def test_files_of_other_data_types_are_never_opened(spark, tmp_path):
    inbox = tmp_path / "heart sleep"
    output = tmp_path / "out"
    steps_csv = "time,steps\n2026-03-01,5"
    step_files = {
        "1_1_.STEPS+%E6%AD%A5%3A%25.csv": steps_csv,
        "1_2_activity.csv": "",
        "steps.csv": steps_csv,
        "1_3_steps.txt": steps_csv,
    }
    for name, content in step_files.items():
        write(inbox / name, content)
    for name in (
        "1_4_sleep_and_steps.csv",
        "1_5_chrono_steps.csv",
        "1_6_export.csv",
        "1_7_%68r_steps.csv",
    ):
        write(inbox / name, steps_csv)
        # An invalid checksum makes Hadoop fail on any attempt to read the file.
        (inbox / f".{name}.crc").write_bytes(b"crc\0\0\0\2\0wrong")
    for _ in range(2):
        loaded_df = load_tracker_folder(spark, str(inbox), "steps", str(output))
    assert collect_sorted_rows(loaded_df) == [(1, 1, 1, ".STEPS+步:%.csv", DAY, 5.0)]
    assert len(read_output_table(spark, output, "readings")) == 1
    assert read_output_table(spark, output, "quarantine", "file_name")[
        ["file_name", "verdict"]
    ].values.tolist() == [
        ["activity.csv", "unreadable"],
        ["steps.csv", "missing_ids"],
        ["steps.txt", "bad_format"],
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_tracker_folder(spark, str(inbox), "sleep")


def test_empty_folder_returns_no_rows_and_unknown_data_type_raises(spark, tmp_path):
    assert load_tracker_folder(spark, str(tmp_path), "steps").collect() == []
    assert load_json_logs(spark, str(tmp_path), "steps").collect() == []
    with pytest.raises(ValueError, match="Unsupported"):
        load_tracker_folder(spark, str(tmp_path), "unknown")


def test_small_files_are_combined_into_few_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for i in range(100 * parallelism):
        write(tmp_path / str(i % 3) / f"1_{i}_steps.csv", "time,steps\n2026-03-01,5")
    loaded_df = load_tracker_folder(spark, str(tmp_path), "steps")
    assert loaded_df.count() == 100 * parallelism
    assert loaded_df.rdd.getNumPartitions() <= 2 * parallelism + 1
