"""Spark session setup, size limits for skew handling, and checkpointing helpers."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, fields

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.util import inheritable_thread_target

SETTING_PREFIX = "spark.wristwise."
MIN_TASK_ROWS = 1_000
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Limits:
    """Size limits for a single task or broadcast. Override with ``spark.wristwise.<name>``.

    series_rows: maximum series length sorted in a single task; longer series are split into blocks.
    block_rows: target row count of those blocks.
    model_points: maximum number of points compared pairwise in a single task.
    broadcast_rows, broadcast_bytes: broadcast thresholds; larger tables are joined on salted keys.
    unmeasured_rows: maximum row count at which a table of per-group aggregates is broadcast without a byte size check.
    partition_bytes: mean partition size above which a merged table's partition count is increased.
    """

    series_rows: int = 1_000_000
    block_rows: int = 125_000
    model_points: int = 4_096
    broadcast_rows: int = 200_000
    broadcast_bytes: int = 32 * 2**20
    unmeasured_rows: int = 1_000
    partition_bytes: int = 16 * 2**20

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        return cls(
            *(
                int(spark.conf.get(SETTING_PREFIX + f.name, str(f.default)))
                for f in fields(cls)
            )
        )


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended defaults. The jobs also run in any user-provided session."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName("wristwise").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wristwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` as Parquet. Slower to set up than ``materialize``, but much faster to scan for large data."""
    spark = rows.sparkSession
    get_checkpoint_dir(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/stage-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def shuffle_file_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup after each query. Intended for pipelines that materialize each step."""
    return settings(spark, {SHUFFLE_CLEANUP_CONF: "true"})


def parquet_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write Parquet with Zstandard and delta-encoded IDs and timestamps, for reading-level tables."""
    return settings(
        spark,
        {"spark.sql.parquet.compression.codec": "zstd", "parquet.writer.version": "v2"},
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lineage is preserved, so executor loss only causes recomputation.

    The cache is populated eagerly because Spark only knows its partitioning and size once it is fully materialized.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the observed DataFrame and a callable that fetches ``aggregates`` after the write, with no extra scan.

    Do not shuffle between this call and the write: Spark counts retried tasks exactly once only in a job's final stage.
    The metrics are None if Spark determined that the result was empty and skipped execution.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return observed_df, lambda: dict.fromkeys(aggregates) | observation.get


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs so that a small job does not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def partition_count(spark: SparkSession, n_rows: int, task_rows: int) -> int:
    """Return a partition count for at most ``task_rows`` rows each, rounded up so the last task wave uses all cores."""
    min_partitions = max(math.ceil(n_rows / task_rows), 1)
    n_cores = spark.sparkContext.defaultParallelism
    full_wave_partitions = min(
        math.ceil(min_partitions / n_cores) * n_cores, math.ceil(n_rows / MIN_TASK_ROWS)
    )
    return max(min_partitions, full_wave_partitions)


def sized_shuffle_partitions(
    spark: SparkSession, n_rows: int, task_rows: int
) -> AbstractContextManager[None]:
    """Size shuffle partitions by row count, since byte size understates the memory use of highly compressible rows."""
    n_partitions = partition_count(spark, n_rows, task_rows)
    conf = {
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return settings(spark, conf)


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per core before expensive per-row work. No-op if there are already enough."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores, rows.columns[0])
        if rows.rdd.getNumPartitions() < n_cores
        else rows
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow so that no Python worker is needed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so Spark cannot inline them into downstream filters and loops."""
    return rows.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
