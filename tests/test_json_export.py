"""Tests that large JSON documents parse as in Python, regardless of input splits. All corrupt data is synthetic."""

import gzip
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import assert_same_rows, override_limits, settings, read_output_table
from wristwise.plans.ingest.bulk import load_json_export
from wristwise.sources import json_parts
from wristwise.sources.bulk_json import read_json_logs
from wristwise.sources.json_export import read_json_export

SPECIAL_FRAGMENTS = [
    '"',
    "\\",
    "{",
    "}",
    "[",
    "]",
    "},{",
    '"data":[',
    ",",
    " ",
    "\n",
    "é",
    "\N{SLEEPING FACE}",
]


def override_split_size(spark, n_bytes):
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": n_bytes,
            "spark.sql.files.openCostInBytes": 0,
        },
    )


def write(folder, files):
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def listed(*ids):
    return "".join(f'{{"reading_id":{reading_id}}},' for reading_id in ids)


def collect_load_results(df):
    """Return, for each file, the loaded reading IDs in record order and the raw text of the rejected rows."""
    results = defaultdict(lambda: ([], []))
    for row in sorted(
        df.collect(), key=lambda row: (row.record_no or 0, row.raw_line or "")
    ):
        ids, rejected = results[row.source_file.removesuffix(".json")]
        (
            ids.append(row.reading_id)
            if row.status == "loaded"
            else rejected.append(row.raw_line)
        )
    return dict(results)


def generate_json_documents(seed, n_files):
    """Yield random (file name, JSON text, records), with brackets and quotes in strings, envelopes and nesting."""
    rng = random.Random(seed)

    def random_text():
        return "".join(rng.choices(SPECIAL_FRAGMENTS, k=rng.randint(1, 6)))

    def random_value(depth):
        kind = rng.randrange(4 if depth else 2)
        size = rng.randrange(4)
        if kind < 2:
            return [random_text(), size][kind]
        objects = [
            {random_text(): random_value(depth - 1) for _ in range(rng.randrange(3))}
            for _ in range(size)
        ]
        return objects if kind == 2 else {"data": objects}

    for file_no in range(n_files):
        size = 1 if file_no % 5 == 0 else rng.choice([0, 1, 2, 3, 25])
        records = [
            {
                "device": random_value(2),
                "reading_id": i,
                "Stage": random_text(),
                "more": random_value(1),
            }
            for i in range(size)
        ]
        envelope = {
            "before": random_value(3),
            "data": records,
            "after": random_value(3),
        }
        document = records[0] if file_no % 5 == 0 else rng.choice([records, envelope])
        dump_options = {
            "indent": rng.choice([None, 1]),
            "ensure_ascii": rng.random() < 0.5,
        }
        yield f"{file_no}.json", rng.choice(
            ["", " \n", "\N{BYTE ORDER MARK}"]
        ) + json.dumps(document, **dump_options), records


def test_valid_documents_match_sequential_parser(spark, tmp_path, any_layout):
    documents = list(generate_json_documents(seed=any_layout, n_files=30))
    path = write(tmp_path, {name: content for name, content, _ in documents})
    with override_split_size(spark, 1_501):
        table = read_json_export(spark, path, "sleep").toArrow()
    actual = zip(
        *(
            table[name].to_pylist()
            for name in ("source_file", "record_no", "reading_id", "sleep_stage")
        )
    )
    expected = [
        (name, i + 1, i, record["Stage"])
        for name, _, records in documents
        for i, record in enumerate(records)
    ]
    assert sorted(actual) == sorted(expected)
    assert_same_rows(table, read_json_logs(spark, path, "sleep", "documents"))


def test_single_line_is_split_across_tasks_in_jvm_without_data_loss(
    spark, tmp_path, monkeypatch
):
    records = [
        json.dumps({"reading_id": i, "note": '{"\\' * (i % 7), "device": {"a": [{}]}})
        for i in range(12)
    ]
    path = write(tmp_path, {"one.json": f"[{','.join(records)}]"})
    stage_calls = []

    def stage_spy(df, original_stage=json_parts.stage):
        stage_calls.append(
            (df._jdf.queryExecution().executedPlan().toString(), original_stage(df))
        )
        return stage_calls[-1][1]

    monkeypatch.setattr(json_parts, "stage", stage_spy)
    with override_split_size(spark, 23):
        parts = (
            json_parts.read_parts(spark, path, max_bytes=100)
            .orderBy("part_no")
            .collect()
        )
    assert [part.text for part in parts] == [
        "[",
        *(f"{record}," for record in records[:-1]),
        f"{records[-1]}]",
    ]
    assert len(stage_calls[0][1].inputFiles()) > 20
    assert not any("Python" in plan or "Arrow" in plan for plan, _ in stage_calls)
    assert [plan.count("Exchange hashpartitioning") for plan, _ in stage_calls] == [
        0,
        1,
    ]


def test_rejects_only_unparseable_parts_of_corrupt_documents(spark, tmp_path):
    last = '{"reading_id":9}'
    cases = {
        "bad_record": (
            f'[{listed(1)}{{"reading_id":oops}},{last}]',
            [1, 9],
            ['{"reading_id":oops},'],
        ),
        "no_comma": (
            f'[{{"reading_id":1}} {listed(2)}{last}]',
            [2, 9],
            ['{"reading_id":1} '],
        ),
        "scalar_between": (
            f"[{listed(1, 2)}null,{last}]",
            [1, 9],
            [f"{listed(2)}null,"],
        ),
        "not_utf8": (b'[{"a":"\xff"},' + f"{last}]".encode(), [9], ['{"a":"�"},']),
        "cut_in_string": (
            f'{{"data":[{listed(1, 2)}{{"note":"{{a',
            [1, 2],
            ['{"note":"{a'],
        ),
        "cut_after_data": (
            f'{{"data":[{listed(1)}{last}],"log":[{listed(7)}{{"x"',
            [1, 9],
            ['{"x"'],
        ),
        "open_quote": (
            f'[{listed(1)}{{"a:1}},{listed(3)}{last}]',
            [1],
            [f'{{"a:1}},{listed(3)}{last}]'],
        ),
        "open_brace": (f'[{listed(1)}{{"a":1,{last}]', [1], [f'{{"a":1,{last}]']),
        "text_after": (f"[{listed(1)}{last}] x", [1], [f"{last}] x"]),
        "bad_head": (
            f"{{data:[{listed(1)}{last}]}}",
            [],
            [listed(1), f"{last}]}}", "{data:["],
        ),
        "scalar": ("42", [], ["42"]),
        "nested": (f"[[{last}]]", [], [f"[[{last}]]"]),
    }
    files = {f"{name}.json": content for name, (content, _, _) in cases.items()}
    files |= {
        "empty.json": "",
        "blank.json": " \n",
        "none.json": '{"data": []}',
        "other.txt": f"[{last}]",
    }
    files["packed.json.gz"] = gzip.compress(f"[{listed(1)}{last}]".encode())
    with override_split_size(spark, 31):
        actual = collect_load_results(
            read_json_export(spark, write(tmp_path, files), "steps")
        )
    assert actual == {
        name: (ids, rejected) for name, (_, ids, rejected) in cases.items()
    } | {"packed.json.gz": ([1, 9], [])}


def test_oversized_text_is_chunked_across_rows_without_data_loss(spark, tmp_path):
    oversized = f'{{"samples":[{listed(*range(300))}{{}}]}},'
    bad_tail = f'{{"a:1}},{listed(*range(300))}{{}}]'
    files = {
        "record.json": f'[{listed(1)}{oversized}{{"reading_id":3}}]',
        "rest.json": f"[{listed(1)}{bad_tail}",
    }
    files["frame.json"] = "[" + '{"reading_id":1},"x",' * 50 + "{}]"
    with override_split_size(spark, 2_000), override_limits(spark, broadcast_rows=0):
        actual = collect_load_results(
            read_json_export(
                spark, write(tmp_path, files), "steps", max_record_bytes=200
            )
        )
    for name, ids, rejected in [
        ("record", [1, 3], oversized),
        ("rest", [1], bad_tail),
        ("frame", [], files["frame.json"]),
    ]:
        assert actual[name][0] == ids
        assert sorted("".join(actual[name][1])) == sorted(rejected) and all(
            chunk in rejected for chunk in actual[name][1]
        )
        assert max(map(len, actual[name][1])) < 250


def test_reloading_full_file_after_truncated_load_creates_no_duplicates(
    spark, tmp_path
):
    document = f'[{listed(1)}{{"steps":5}},{{"steps":5}},{listed(1, 2)}{{"steps":7}}]'
    output_dir = tmp_path / "out"
    for content in (document[:-20], document):
        result = load_json_export(
            spark,
            write(tmp_path / "in", {"steps.json": content}),
            "steps",
            str(output_dir),
        )
    assert result.agg(count("*"), F.max("record_no")).first() == (6, 6)
    readings = read_output_table(spark, output_dir, "steps_readings", "record_no")
    assert (
        readings.record_no.tolist() == [1, 2, 3, 5, 6]
        and readings.step_count.sum() == 17
    )
    assert read_output_table(spark, output_dir, "quarantine").raw_line.tolist() == [
        '{"reading'
    ]


def test_folder_without_documents_returns_no_rows(spark, tmp_path):
    assert read_json_export(spark, str(tmp_path), "steps").isEmpty()
    with pytest.raises(ValueError, match="at least one byte"):
        read_json_export(spark, str(tmp_path), "steps", max_record_bytes=0)


def test_splits_with_only_flat_records_skip_shuffle_and_restaging(
    spark, tmp_path, monkeypatch
):
    nested = f'{{"reading_id":1000,"samples":[{listed(*range(150))}{{}}]}},'
    quoted = f'{{"reading_id":1001,"note":"{"{}," * 900}"}},'
    document = f'[{listed(*range(1_000))}{nested}{quoted}{listed(*range(1_002, 2_000))}{{"reading_id":2000}}]'
    staged_dfs = []

    def stage_spy(df, original_stage=json_parts.stage):
        staged_dfs.append(original_stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr(json_parts, "stage", stage_spy)
    with override_split_size(spark, 900):
        df = read_json_export(spark, write(tmp_path, {"one.json": document}), "steps")
    assert sorted(map(tuple, df.select("record_no", "reading_id").collect())) == [
        (i + 1, i) for i in range(2_001)
    ]
    assert staged_dfs[1].count() < 300


def test_deduplicates_reading_ids_above_broadcast_threshold(spark, tmp_path):
    path = write(
        tmp_path / "in", {"steps.json": f'[{listed(1, 2, 3, 2, 1)}{{"reading_id":4}}]'}
    )
    with override_limits(spark, broadcast_rows=1):
        load_json_export(spark, path, "steps", str(tmp_path / "out"))
    assert read_output_table(
        spark, tmp_path / "out", "steps_readings", "reading_id"
    ).record_no.tolist() == [1, 2, 3, 6]
