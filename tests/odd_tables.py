"""Small synthetic input tables in which most wearers cover an edge case.

Wearer 1 is a skewed key: it holds over a third of every table, much of it at a single timestamp.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

from tests.support import append_parquet_file, minute

NAN, INFINITY = float("nan"), float("inf")
SLEEP_STAGES = [
    "awake",
    " Awake ",
    "light_sleep",
    "light_sleep",
    "deep_sleep",
    "rem_sleep",
    "",
    "léger",
    "深睡",
    None,
    None,
]
NOTES = [None] * 8 + ["", "NULL", ' a,"b" ', "back\\slash", "two\r\nlines\n", "☕"]
TIME_FORMATS = [
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S.%fZ",
    " %Y-%m-%dT%H:%M:%S+05:30 ",
    "%Y-%m-%d %H:%M:%S-00:45",
]
BEFORE_DST_TRANSITION = datetime(2026, 3, 8, 1, 50)


def _generate_series(
    rng: random.Random,
) -> dict[int, list[tuple[datetime | None, float | None]]]:
    def sample_normal(n: int, mean: float, stddev: float = 6) -> list[float]:
        return [round(rng.gauss(mean, stddev), 1) for _ in range(n)]

    def with_timestamps(interval_minutes: float, values: list) -> list[tuple]:
        return [(minute(i * interval_minutes), value) for i, value in enumerate(values)]

    anomalous = (
        [None] * 3
        + sample_normal(150, 70)
        + sample_normal(45, 140)
        + [None] * 190
        + sample_normal(25, 30, 2)
        + sample_normal(260, 85)
    )
    anomalous[60], anomalous[175], anomalous[500], anomalous[520] = (
        250.0,
        NAN,
        -10.0,
        INFINITY,
    )
    return {
        1: with_timestamps(0.5, anomalous)
        + [(minute(400), value) for value in sample_normal(230, 135) + [None] * 7],
        2: with_timestamps(
            1,
            sample_normal(200, 65)
            + [130.0] * 9
            + [120.0]
            + [130.0] * 10
            + [None] * 8
            + sample_normal(60, 95, 20),
        ),
        3: [(minute(3), 80.0)],
        4: [(minute(5), value) for value in (60.0, 61.0, None, 90.0)],
        5: with_timestamps(5, [None, NAN, -INFINITY]),
        6: with_timestamps(1.05, [72.1] * 130),
        7: [(None, 70.0), (None, None)],
        8: [(minute(0), 45.0), (minute(3000), 160.0)],
        9: [
            (
                datetime(1969, 12, 31, 23, 58, 59, 999999) + timedelta(seconds=30 * i),
                60.0 + i,
            )
            for i in range(8)
        ],
        10: [
            (BEFORE_DST_TRANSITION + timedelta(minutes=15 * i), value)
            for i, value in enumerate(sample_normal(12, 110, 15))
        ],
        2
        ** 40: with_timestamps(
            2.5, sample_normal(40, 75) + [75.0] * 50 + sample_normal(35, 75)
        ),
    }


def _shuffle_with_duplicates(rows: list[tuple], rng: random.Random) -> list[tuple]:
    """Return the rows in random order, with some duplicated once and one duplicated many times."""
    rows = rows + rng.sample(rows, len(rows) // 20) + [rows[10]] * 40
    return rng.sample(rows, len(rows))


def _write_readings(source_dir: Path, rng: random.Random) -> None:
    heart_rate_rows = []
    step_rows = []
    sleep_rows = []
    mixed_rows = []
    event_rows = []
    readings = [
        (wearer_id, *reading)
        for wearer_id, series in _generate_series(rng).items()
        for reading in series
    ]
    for reading_id, (wearer_id, ts, value) in enumerate(readings):
        common_fields = (reading_id, wearer_id, ts)
        received_at = minute(rng.uniform(0, 5000))
        step_count = (
            None
            if value is None or not abs(value) < INFINITY
            else round(value * 12 - 400)
        )
        sleep_minutes = value and value * 8 - 300
        stage = None if wearer_id == 5 else rng.choice(SLEEP_STAGES)
        raw_ts = (
            ts.strftime(rng.choice(TIME_FORMATS))
            if ts and rng.random() > 0.03
            else rng.choice([None, " ", "soon"])
        )
        extra_fields = (
            (rng.choice([None, NAN, 33.0, 33.4, 34.1, 41.0]), rng.choice(NOTES))
            if wearer_id != 5
            else (None, None)
        )
        heart_rate_rows.append((*common_fields, value, received_at))
        step_rows.append((*common_fields, step_count, received_at))
        sleep_rows.append((*common_fields, stage, sleep_minutes, received_at))
        mixed_rows.append(
            (
                reading_id,
                wearer_id,
                raw_ts,
                value,
                step_count,
                stage,
                sleep_minutes,
                *extra_fields,
            )
        )
        event_rows.append(
            (reading_id // 2, ts, None if wearer_id == 3 else wearer_id, stage, value)
        )
    tables = {
        "heart_rate_readings": heart_rate_rows,
        "step_readings": step_rows,
        "sleep_readings": sleep_rows,
    }
    for table, rows in (
        tables | {"mixed_readings": mixed_rows, "events": event_rows}
    ).items():
        append_parquet_file(source_dir, table, _shuffle_with_duplicates(rows, rng))


def _write_daily_tables(source_dir: Path, rng: random.Random) -> None:
    def random_metrics() -> tuple:
        valid_values = (
            float(rng.randint(40, 115)),
            float(rng.randint(500, 14000)),
            rng.randint(14, 44) / 4,
        )
        return tuple(
            rng.choice([None, NAN, 0.0, -1.0]) if rng.random() < 0.05 else value
            for value in valid_values
        )

    def random_date() -> date | None:
        return (
            None
            if rng.random() < 0.05
            else date(2026, 2, 1) + timedelta(days=rng.randrange(50))
        )

    boundary_cases = [
        (100.0, 3000.0, 5.0),
        (102.0, 10000.0, 10.0),
        (110.0, 2999.5, 4.25),
        (45.0, 8000.0, 10.75),
        (42.0, 5000.0, 7.0),
    ]
    metrics_by_wearer = {
        1: [random_metrics() for _ in range(300)],
        2: [random_metrics() for _ in range(41)],
        3: [(72.0, 11000.0, 8.0)],
        4: [(70.1, 9000.0, 7.1)] * 35,
        5: [(None, NAN, INFINITY)] * 2,
        6: [
            (heart_rate, None, sleep)
            for heart_rate, _, sleep in (random_metrics() for _ in range(11))
        ],
        7: boundary_cases,
        8: [(60.0, 4000.0, 6.0)] * 20 + [(61.0, 4000.0, 6.0)],
    }
    ids = count(1)
    records = [
        (next(ids), wearer_id, random_date(), *values)
        for wearer_id, rows in metrics_by_wearer.items()
        for values in rows
    ]
    append_parquet_file(source_dir, "daily_metrics", rng.sample(records, len(records)))
    revisions = [
        (
            i,
            rng.choice([1, 1, 2, 3, 99]),
            random_date(),
            *random_metrics(),
            minute(20000 * rng.randrange(4)),
        )
        for i in range(120)
    ]
    append_parquet_file(
        source_dir, "daily_revisions", _shuffle_with_duplicates(revisions, rng)
    )


def write_edge_case_tables(source_dir: Path) -> str:
    rng = random.Random(7)
    _write_readings(source_dir, rng)
    _write_daily_tables(source_dir, rng)
    wearer_settings = [
        (1, 35, 130, 25, "5min", "backward_fill"),
        (2, 100, 90, 0, None, "drop"),
        (4, None, 60, -1, "1MIN", None),
        (5, None, None, None, "15min", "zero"),
        (8, 50, None, 1, "1hour", "forward_fill"),
        (10, None, 100, 2, "5min", "Interpolate"),
    ]
    append_parquet_file(source_dir, "wearer_settings", wearer_settings)
    metric_rules = [
        ("heart_rate", "heart_rate", 30.0, 220.0, 40.0, 120.0, 10),
        ("sleep", "duration_minutes", 0.0, 1440.0, 180.0, 720.0, 0),
        ("skin", "skin_temp", 20.0, 45.0, 30.0, 38.0, 1),
    ]
    return append_parquet_file(source_dir, "metric_rules", metric_rules)
