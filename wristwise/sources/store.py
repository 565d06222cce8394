"""Output tables stored as plain Parquet, CSV or JSON directories that any tool can read.

Append-only tables use Spark's own writer, so each batch writes only its own rows.
For updates, Spark writes to a staging directory next to the table, and the result is then moved into place, either
whole or partition by partition. A job that fails during computation therefore leaves the table unchanged; one that is
interrupted between two moves leaves it unreadable until the job is rerun. Replaced files are moved to
``_work/<table>/replaced`` and never deleted. Concurrent writes to a table are not supported.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from wristwise.session import Limits, get_checkpoint_dir, run_concurrently
from wristwise.sources.folders import HadoopFileSystem

# Text formats and empty tables carry no schema, so it is stored in a sidecar file that Spark's readers ignore.
SCHEMA_FILE = "_schema.json"
MAX_FILE_ROWS = 10_000_000
BUCKET_COLUMN = "hash_bucket"

# The CSV options give a lossless RFC 4180 round trip: whitespace and line breaks are preserved.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    "csv": {
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "quoteAll": True,
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}


@dataclass(frozen=True)
class Table:
    """A file-based table. A full read needs only the path; the other fields configure writes.

    ``bucket_by`` names a column whose hash becomes an extra top-level partition. The bucket count doubles as the table
    grows, which bounds the size of the partition rewritten for a changed row. Partition values must be dates, numbers
    or simple names. ``rebalance`` compacts each partition into a few files and splits skewed ones; disable it to avoid
    the shuffle when the input is already distributed that way.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    bucket_by: str | None = None
    file_format: str = "parquet"
    rebalance: bool = True

    def exists(self) -> bool:
        """Return whether the table exists. For writers only, since it first completes any interrupted commit."""
        self._move_in()
        return self._files.exists(f"{self.path}/{SCHEMA_FILE}")

    def read(self) -> DataFrame:
        if self._files.exists(self._incoming):
            raise RuntimeError(
                f"A change to {self.path} has not finished. If it has stopped, run its job again."
            )
        return self._read([self.path])

    def matching(self, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Semi-join the table with ``keys_df``, reading only the partitions that can contain a match."""
        keys_df = keys_df.select(*on)
        return self.partitions_of(keys_df).join(
            keys_df.distinct(), list(on), "left_semi"
        )

    def partitions_of(self, keys_df: DataFrame) -> DataFrame:
        """Read the partitions that can contain the rows of ``keys_df``. Spark prunes the others."""
        partition_values = self._partition_values(keys_df)
        return self._read(
            [self.path],
            *(col(name).isin(values) for name, values in partition_values.items()),
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        if not self.exists() and self._files.glob(self.path, "*"):
            raise FileExistsError(
                f"{self.path} holds files that are not a stored table"
            )
        self._replace(df, n_buckets=1)
        self._grow()
        return self.read()

    def append_new(self, df: DataFrame) -> None:
        """Append only the rows whose key is not in the table yet, making repeated loads idempotent."""
        if not self.exists():
            self.replace(df)
            return
        new_df = df.join(
            self.matching(df, self.key), list(self.key), "left_anti"
        ).select(df.columns)
        self._writer(new_df, self._layout()["buckets"]).mode("append").save(self.path)
        self._grow()

    def upsert(self, df: DataFrame, touched: DataFrame | None = None) -> None:
        """Replace the existing rows for each key in ``touched`` with its rows in ``df``, deleting keys that have none.

        ``touched`` defaults to the keys of ``df``. It must include all of them and be cheap to read. Only the affected
        partitions are read and rewritten, so small files do not accumulate over repeated upserts.
        """
        if not self._partition_columns:
            raise ValueError(f"{self.path} needs partitions to be merged into")
        if not self.exists():
            self.replace(df)
            return
        touched = (df if touched is None else touched).select(*self.key)
        partition_dirs = self._folders_of(touched)
        existing_df = self._read(
            [f"{self.path}/{partition_dir}" for partition_dir in partition_dirs]
        )
        merged_df = df.unionByName(
            existing_df.join(touched.distinct(), list(self.key), "left_anti")
        )
        staging_dir = self._draft(merged_df, self._layout()["buckets"])
        for partition_dir in partition_dirs:
            self._files.make_folder(f"{staging_dir}/{partition_dir}")
        self._publish(staging_dir)
        self._grow()

    @cached_property
    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.path)

    @property
    def _partition_columns(self) -> list[str]:
        return (
            [BUCKET_COLUMN, *self.partition_by]
            if self.bucket_by
            else list(self.partition_by)
        )

    @property
    def _work(self) -> str:
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{slash}_work/{name}"

    @property
    def _incoming(self) -> str:
        return f"{self._work}/incoming"

    def _new_folder(self, subdir: str) -> str:
        return f"{self._work}/{subdir}/{uuid.uuid4().hex}"

    def _layout(self) -> dict:
        if not self._files.exists(f"{self.path}/{SCHEMA_FILE}"):
            raise FileNotFoundError(f"No table is stored at {self.path}")
        return {"buckets": 1} | json.loads(
            self._files.read_text(f"{self.path}/{SCHEMA_FILE}")
        )

    def _read(self, paths: list[str], *conditions: Column) -> DataFrame:
        layout = self._layout()
        schema = StructType.fromJson(layout["schema"])
        options = FORMAT_OPTIONS[layout["format"]]
        read_schema = (
            StructType([*schema, StructField(BUCKET_COLUMN, LongType())])
            if BUCKET_COLUMN in layout["partitions"]
            else schema
        )
        reader = (
            self.spark.read.format(layout["format"])
            .schema(read_schema)
            .options(basePath=self.path, **options)
        )
        return reduce(
            lambda df, condition: df.where(condition), conditions, reader.load(paths)
        ).select(schema.names)

    def _with_bucket(self, df: DataFrame, n_buckets: int) -> DataFrame:
        if self.bucket_by not in df.columns:
            return df
        return df.withColumn(
            BUCKET_COLUMN, pmod(xxhash64(self.bucket_by), lit(n_buckets))
        )

    def _writer(self, df: DataFrame, n_buckets: int) -> DataFrameWriter:
        df = self._with_bucket(df, n_buckets)
        partition_cols = self._partition_columns
        df = (
            df.hint("rebalance", *partition_cols)
            if partition_cols and self.rebalance
            else df
        )
        writer = df.write.format(self.file_format).partitionBy(*partition_cols)
        return writer.options(
            maxRecordsPerFile=MAX_FILE_ROWS, **FORMAT_OPTIONS[self.file_format]
        )

    def _draft(self, df: DataFrame, n_buckets: int) -> str:
        staging_dir = self._new_folder("drafts")
        self._writer(df, n_buckets).save(staging_dir)
        return staging_dir

    def _replace(self, df: DataFrame, n_buckets: int) -> None:
        staging_dir = self._draft(df, n_buckets)
        layout = {"format": self.file_format, "schema": df.schema.jsonValue()}
        layout |= {"partitions": self._partition_columns, "buckets": n_buckets}
        self._files.write_text(f"{staging_dir}/{SCHEMA_FILE}", json.dumps(layout))
        self._publish(staging_dir)

    def _publish(self, staging_dir: str) -> None:
        self._files.move(staging_dir, self._incoming)
        self._move_in()

    def _grow(self) -> None:
        """Rewrite the table with at least twice as many buckets once the average partition size exceeds the limit."""
        if self.bucket_by:
            subpartitions = {
                partition_dir.partition("/")[2]
                for partition_dir in self._partitions_in(self.path)
            }
            required_buckets = (
                self._files.size(self.path)
                / max(len(subpartitions), 1)
                / Limits.of(self.spark).partition_bytes
            )
            if required_buckets > self._layout()["buckets"] and subpartitions:
                self._replace(
                    self.read(), 2 ** math.ceil(math.log2(2 * required_buckets))
                )

    def _partitions_in(self, directory: str) -> list[str]:
        return self._files.glob(
            directory, "/".join(f"{name}=*" for name in self._layout()["partitions"])
        )

    def _partition_values(self, keys_df: DataFrame) -> dict[str, list]:
        """Collect the distinct values of each partition column present in ``keys_df``."""
        self._move_in()
        if (layout := self._layout())["partitions"] != self._partition_columns:
            raise ValueError(
                f"{self.path} is not a table partitioned by {self._partition_columns}"
            )
        keys_df = self._with_bucket(keys_df, layout["buckets"])
        aggs = [
            collect_set(name).alias(name)
            for name in self._partition_columns
            if name in keys_df.columns
        ]
        return keys_df.agg(*aggs).first().asDict() if aggs else {}

    def _folders_of(self, keys_df: DataFrame) -> list[str]:
        """List the existing partition directories that an upsert of ``keys_df`` rewrites."""
        partition_values = self._partition_values(keys_df)
        glob_segments = (
            f"{name}={{{','.join(map(str, partition_values.get(name, '*')))}}}"
            for name in self._partition_columns
        )
        return self._files.glob(self.path, "/".join(glob_segments))

    def _move_in(self) -> None:
        """Commit a staged table or an upsert's staged partitions. If interrupted, the next write completes it first."""
        backup_dir = self._new_folder("replaced")
        if self._files.exists(f"{self._incoming}/{SCHEMA_FILE}"):
            self._swap(self._incoming, self.path, backup_dir)
        elif self._files.exists(self._incoming):
            for partition_dir in self._partitions_in(self._incoming):
                self._swap(
                    f"{self._incoming}/{partition_dir}",
                    f"{self.path}/{partition_dir}",
                    f"{backup_dir}/{partition_dir}",
                )
            self._files.move(self._incoming, f"{backup_dir}/_draft")

    def _swap(self, source_dir: str, target_dir: str, backup_dir: str) -> None:
        if self._files.exists(target_dir):
            self._files.move(target_dir, backup_dir)
        self._files.move(source_dir, target_dir)


class JobOutput:
    """Output directory for a job's tables. Defaults to a new directory under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, path: str | None, job_name: str = "job"):
        self.spark = spark
        self.path = (
            path
            or f"{get_checkpoint_dir(spark)}/wristwise/{job_name}-{uuid.uuid4().hex}"
        )

    def table(self, name: str, **table_options) -> Table:
        return Table(self.spark, f"{self.path}/{name}", **table_options)

    def write(self, name: str, df: DataFrame, **table_options) -> DataFrame:
        """Overwrite a table and read it back, so that downstream steps do not recompute it."""
        return self.table(name, **table_options).replace(df)

    def write_all(
        self, tables: dict[str, DataFrame], **table_options
    ) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently."""
        writes = (
            partial(self.write, name, df, **table_options)
            for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes)))
