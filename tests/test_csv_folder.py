"""Tests for loading folders of multiline CSV files. All fixtures are synthetic, and many are deliberately malformed."""

import csv
import gzip
import io
import random
import re

import pytest

from tests.support import (
    override_limits,
    minute,
    settings,
    stopped_while_writing,
    read_output_table,
)
from tests.test_bulk_loads import (
    DAY,
    SMALL_SPLITS_CONF,
    get_query_plan,
    collect_sorted_rows,
    write,
)
from wristwise.cli import main
from wristwise.plans.ingest.bulk import load_csv_folder
from wristwise.sources.bulk_csv import read_csv_export
from wristwise.sources.csv_folder import read_csv_folder
from wristwise.sources.csv_records import merge_multiline_records, read_numbered_lines

HEADER = "reading_id,wearer_id,time,note"
BLOCK_SPLIT_LIMITS = {"series_rows": 100, "block_rows": 700, "broadcast_rows": 50}


def next_parser_state(line, state):
    """Return the CSV parser state after a line: ``quoted`` if it ends inside quotes, ``broken`` if it is malformed."""
    transitions = {
        "start": ("quoted", "start", "plain"),
        "plain": ("plain", "start", "plain"),
        "quoted": ("closed", "quoted", "quoted"),
        "closed": ("quoted", "start", "broken"),
        "broken": ("broken",) * 3,
    }
    for character in line.removesuffix("\r"):
        state = transitions[state]['",'.find(character)]
    return state


def parse_records_sequentially(lines, max_lines):
    records, start_line = dict(enumerate(lines, 1)), None
    for line_no, line in enumerate(lines, 1):
        state = next_parser_state(line, "quoted") if start_line else "broken"
        if state == "broken":
            start_line = (
                line_no if next_parser_state(line, "start") == "quoted" else None
            )
        elif state != "quoted":
            if line_no - start_line < max_lines:
                records[start_line] = "\n".join(
                    [records.pop(i) for i in range(start_line, line_no + 1)]
                )
            start_line = None
    return [(line_no, text.removesuffix("\r")) for line_no, text in records.items()]


@pytest.mark.parametrize(
    ("max_lines", "size_limits"), [(1_000, {}), (3, BLOCK_SPLIT_LIMITS)]
)
def test_record_boundaries_match_sequential_parser_for_random_quoting(
    spark, tmp_path, max_lines, size_limits
):
    rng, expected = random.Random(2), []
    for name, n_lines in {"long.csv": 12_000, "short.csv": 60, "tiny.csv": 2}.items():
        lines = [
            "".join(rng.choices('"",,a\r', k=rng.randrange(6))) for _ in range(n_lines)
        ]
        write(tmp_path / name, "\n".join([*lines, ""]))
        expected += [
            (name, *record) for record in parse_records_sequentially(lines, max_lines)
        ]
    with settings(spark, SMALL_SPLITS_CONF), override_limits(spark, **size_limits):
        records_df = merge_multiline_records(
            read_numbered_lines(spark, str(tmp_path)), max_lines
        )
        assert collect_sorted_rows(
            records_df.select("source_file", "line_no", "text")
        ) == sorted(expected, key=repr)
    assert sum("\n" in text for *_, text in expected) > 300


def test_mixed_layouts_are_split_in_jvm_and_preserve_line_breaks(
    spark, tmp_path, capsys
):
    rng = random.Random(1)
    symbols = [*'"",\n\n\r\\ aé😀\0\u2028\uffff', "\r\n", "NULL"]
    records = [
        [i, *("".join(rng.choices(symbols, k=rng.randrange(7))) for _ in "ab")]
        for i in range(4_000)
    ]
    records.insert(2_000, [-1, "longer than a split", "a line\n" * 9_000])
    layouts = [(1, {}), (-1, {"quoting": csv.QUOTE_ALL, "lineterminator": "\n"})]
    for file_no, (column_step, writer_options) in enumerate(layouts):
        rows = [
            [stage, "?", minute(i), 1, i, note]
            for i, stage, note in records[file_no::2]
        ]
        header, buffer = [
            "Stage",
            "unknown",
            "DateTime",
            "wearer_id",
            "reading_id",
            "note",
        ], io.StringIO()
        csv.writer(buffer, **writer_options).writerows(
            row[::column_step] for row in [header, *rows]
        )
        write(
            tmp_path / f"vendor={file_no}" / "export.CSV", f"\ufeff{buffer.getvalue()}"
        )
    with settings(spark, SMALL_SPLITS_CONF):
        assert len(read_numbered_lines(spark, str(tmp_path)).inputFiles()) > 10
        df = read_csv_folder(spark, str(tmp_path))
        assert not re.search("Python|Arrow", get_query_plan(df, capsys))
        actual = collect_sorted_rows(
            df.select("reading_id", "ts", "sleep_stage", "note")
        )
    assert actual == sorted(
        ((i, minute(i), stage or None, note or None) for i, stage, note in records),
        key=repr,
    )


def test_single_line_records_match_csv_export_reader(spark, tmp_path):
    notes = [
        '"a,""b"" \\"',
        "5'11\"",
        '""',
        " NULL ",
        "one,too many",
        '"70"1',
        "\udcff",
        '"never closed',
        "fine",
    ]
    lines = [f"{i},7,2026-03-01,{note}" for i, note in enumerate(notes)] + [
        "9,7,2026-02-30",
        "ten,7,2026-03-01",
        "11",
    ]
    path = write(tmp_path / "export.csv", "\r\n".join(["", HEADER, *lines, "", HEADER]))
    assert collect_sorted_rows(
        read_csv_folder(spark, path).drop("line_no")
    ) == collect_sorted_rows(read_csv_export(spark, path))


def test_bad_records_and_files_are_quarantined_and_rerun_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    lines = [
        '1,7,2026-03-01,"stray',
        "2,7,2026-03-01,",
        '3,7,2026-03-01,"two',
        'lines"',
        '4,7,soon,"a',
        "",
        'b"',
    ]
    write(input_dir / "a.csv", "\n".join([HEADER, *lines]))
    write(input_dir / "doubled.csv", "reading_id,wearer_id,time,Date,hr")
    write(input_dir / "headless.csv", "5,7,2026-03-01,x\n6,7,2026-03-01,y")
    write(input_dir / "empty.csv", "")
    write(input_dir / "notes.txt", "no export")
    (input_dir / "b.csv.gz").write_bytes(
        gzip.compress(b'Note,Date,wearer_id,reading_id\n"two\nlines",2026-03-01,7,3')
    )
    with stopped_while_writing("readings"):
        main(
            [
                "load_csv_folder",
                str(input_dir),
                "--output",
                str(output_dir),
                "--max-record-lines",
                "3",
            ]
        )
    result = load_csv_folder(spark, str(input_dir), str(output_dir))

    assert collect_sorted_rows(
        result.where("status = 'loaded'").select("reading_id", "ts")
    ) == [(2, DAY), (3, DAY)]
    readings = read_output_table(spark, output_dir, "readings", "reading_id")[
        ["source_file", "line_no", "n_copies", "note"]
    ]
    assert readings.values.tolist() == [
        ["a.csv", 3, 1, None],
        ["a.csv", 4, 2, "two\nlines"],
    ]
    quarantine = read_output_table(
        spark, output_dir, "quarantine", "source_file", "line_no"
    )
    assert quarantine[
        ["source_file", "line_no", "reason", "content"]
    ].values.tolist() == [
        ["a.csv", 2, "malformed", lines[0]],
        ["a.csv", 6, "bad_timestamp", '4,7,soon,"a\n\nb"'],
        ["doubled.csv", 1, "bad_header", "reading_id,wearer_id,time,Date,hr"],
        ["headless.csv", 1, "bad_header", "5,7,2026-03-01,x"],
        ["headless.csv", 2, "bad_header", "6,7,2026-03-01,y"],
    ]


def test_folder_without_records_returns_no_rows(spark, tmp_path):
    assert load_csv_folder(spark, str(tmp_path)).isEmpty()
    assert load_csv_folder(
        spark, write(tmp_path / "export.csv", HEADER), max_record_lines=1
    ).isEmpty()
    with pytest.raises(ValueError, match="at least one line"):
        read_csv_folder(spark, str(tmp_path), max_record_lines=0)
