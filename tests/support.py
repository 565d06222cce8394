"""Helpers for building input tables and comparing results."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wristwise.session import SETTING_PREFIX, settings
from wristwise.sources.folders import HadoopFileSystem
from wristwise.sources.store import Table
from wristwise.sources.tables import SCHEMAS
from wristwise.statements import render_duckdb_statement

START = datetime(2026, 3, 1, 8)

# For a few hundred rows, code generation takes longer than execution, so most tests run in interpreted mode.
INTERPRETED_CONF = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}
CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}
SPLIT_LIMITS = {"series_rows": 30, "block_rows": 170, "model_points": 12}


def get_sample_data_path(scale: str = "sf0.001") -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def minute(n: float) -> datetime:
    return START + timedelta(minutes=n)


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def append_parquet_file(
    source_dir: Path, table: str, rows: list[tuple] | pa.Table
) -> str:
    """Append one Parquet file to a table under ``source_dir`` and return that directory as a query source string."""
    table_dir = source_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else to_arrow_table(rows, SCHEMAS[table])
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )
    return str(source_dir)


def write_heart_rate_only_feeds(source_dir: Path, series: dict[int, np.ndarray]) -> str:
    """Write one heart rate reading per minute for each wearer, plus empty step and sleep feeds."""
    readings = [
        (wearer_id, minute(i), x)
        for wearer_id, values in series.items()
        for i, x in enumerate(values.tolist())
    ]
    append_parquet_file(source_dir, "step_readings", [])
    append_parquet_file(source_dir, "sleep_readings", [])
    return append_parquet_file(
        source_dir,
        "heart_rate_readings",
        [(i, *reading, START) for i, reading in enumerate(readings)],
    )


def override_limits(spark: SparkSession, **values: int):
    """Override the size limits so that small inputs exercise the code paths for very large groups."""
    return settings(
        spark, {SETTING_PREFIX + name: value for name, value in values.items()}
    )


def with_read_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``counter`` each time Spark reads one."""

    def increment_counter() -> bool:
        counter.add(1)
        return True

    return df.where(udf(increment_counter, "boolean").asNondeterministic()())


@contextmanager
def stopped_while_writing(table: str) -> Iterator[None]:
    """Inject a failure mid-commit, after the table's old files are moved out but before the new ones are moved in.

    A job that appends to the table fails right after the append, before it can record that the rows were written.
    """
    original_move = HadoopFileSystem.move
    original_append_new = Table.append_new

    def append_then_fail(target: Table, df: DataFrame) -> None:
        original_append_new(target, df)
        if target.path.endswith(f"/{table}"):
            raise OSError("stopped on purpose")

    def failing_move(fs: HadoopFileSystem, path: str, target: str) -> None:
        if f"/_work/{table}/" in path and "/_work/" not in target:
            raise OSError("stopped on purpose")
        original_move(fs, path, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(HadoopFileSystem, "move", failing_move)
        patch.setattr(Table, "append_new", append_then_fail)
        yield


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    ).to_pandas()


def read_output_table(
    spark: SparkSession, output_dir: Path, table: str, *sort_cols: str
) -> pd.DataFrame:
    return to_pandas(Table(spark, str(output_dir / table)).read(), *sort_cols)


def run_reference_sql(query_name: str, source: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
            else:
                connection.register(table, to_arrow_table([], SCHEMAS[table]))
        return pa.table(connection.sql(render_duckdb_statement(query_name)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-7,
                atol=1e-9,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            differences = [
                (a, b)
                for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if a != b
            ]
            assert differences[:5] == [], field.name
