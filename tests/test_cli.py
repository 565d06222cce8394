"""Tests for the CLI and the session helpers."""

from types import SimpleNamespace

import pytest

from tests.support import get_sample_data_path, read_output_table
from wristwise.catalog import discover_queries
from wristwise.cli import build_parser, main
from wristwise.session import get_checkpoint_dir


def test_every_query_is_a_documented_command():
    help_text = build_parser().format_help()
    assert all(
        name in help_text and query.__doc__
        for name, query in discover_queries().items()
    )


def test_cli_options_are_passed_to_job(spark, tmp_path, capsys):
    overrides = '{"heart_rate": {"max_threshold": 99}}'
    main(
        [
            "threshold_detection",
            get_sample_data_path(),
            "--output",
            str(tmp_path),
            "--overrides",
            overrides,
        ]
    )
    main(
        [
            "show_table",
            str(tmp_path / "report"),
            "--save",
            str(tmp_path / "copy"),
            "--format",
            "csv",
        ]
    )
    assert "anomalies_detected" in capsys.readouterr().out
    assert 99 in set(read_output_table(spark, tmp_path, "copy").max_threshold)


def test_raw_files_can_be_packed_and_ingested(spark, tmp_path):
    wearer_dir = tmp_path / "inbox" / "wearer_id=5000000001"
    wearer_dir.mkdir(parents=True)
    (wearer_dir / "my HR (1).csv").write_text("time,hr\n2026-03-01 08:00:00,70\n")
    # Deliberately invalid UTF-8.
    (wearer_dir / "steps.csv").write_bytes(b"\xff\xfe\x00")
    main(
        [
            "pack_uploads",
            str(wearer_dir.parent),
            str(tmp_path / "tracker_uploads.parquet"),
        ]
    )
    main(["ingest_tracker_uploads", str(tmp_path), "--output", str(tmp_path)])
    assert read_output_table(spark, tmp_path, "readings")[
        ["wearer_id", "metric_value"]
    ].values.tolist() == [[5000000001, 70]]
    assert read_output_table(spark, tmp_path, "quarantine")[
        ["file_name", "verdict"]
    ].values.tolist() == [["steps.csv", "unreadable"]]


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
