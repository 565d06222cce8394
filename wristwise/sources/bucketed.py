"""Bucketed tables that Spark can join on the bucket key without a shuffle or sort."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wristwise.session import settings
from wristwise.sources.folders import HadoopFileSystem
from wristwise.sources.store import Table

BUCKETS_FILE = "_buckets.json"


@dataclass(frozen=True)
class BucketedTable(Table):
    """A table in Spark's native bucketed layout: ``n_buckets`` files, hash-partitioned and sorted by ``key``.

    Spark only reads bucketing metadata from a catalog, so the bucket spec is stored with the data and registered on
    each read. This lets any session use the table without a metastore. Only full overwrites are supported.

    ``then_by`` lists the secondary sort columns. ``splits`` is stored with the bucket spec to record how the writer
    split skewed groups across several keys, so that readers can apply the same splits.
    """

    n_buckets: int = 1
    then_by: Sequence[str] = ()
    splits: Mapping[str, Sequence] = field(default_factory=dict)

    @property
    def order(self) -> list[str]:
        return [*self.key, *self.then_by]

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> BucketedTable:
        """Open the table at ``path`` using the key and bucket count it was written with."""
        fs = HadoopFileSystem(spark, path)
        if not fs.exists(f"{path}/{BUCKETS_FILE}"):
            raise FileNotFoundError(f"No bucketed table is stored at {path}")
        return cls(spark, path, **json.loads(fs.read_text(f"{path}/{BUCKETS_FILE}")))

    def read(self) -> DataFrame:
        schema_ddl = super().read().schema.toDDL()
        sort_cols = ", ".join(self.order)
        bucket_cols = ", ".join(self.key)
        location = self._files.qualified(self.path).replace("'", "\\'")
        with _temp_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet "
                f"CLUSTERED BY ({bucket_cols}) SORTED BY ({sort_cols}) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table_name)

    def append_new(self, df: DataFrame) -> None:
        raise TypeError("A bucketed table can only be replaced whole")

    def _draft(self, df: DataFrame, _hash_partitions: int) -> str:
        staging_dir = self._new_folder("drafts")
        bucket_cols = list(self.key)
        writer = (
            df.repartition(self.n_buckets, *bucket_cols)
            .write.bucketBy(self.n_buckets, *bucket_cols)
            .sortBy(*self.order)
        )
        with _temp_table_name(self.spark) as table_name:
            writer.saveAsTable(
                table_name, format="parquet", path=self._files.qualified(staging_dir)
            )
        bucket_spec = {
            "key": bucket_cols,
            "n_buckets": self.n_buckets,
            "then_by": self.then_by,
            "splits": self.splits,
        }
        self._files.write_text(f"{staging_dir}/{BUCKETS_FILE}", json.dumps(bucket_spec))
        return staging_dir


def sorted_bucket_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let Spark list a bucketed table's files to infer their ordering and skip redundant sorts.

    Also enables bucketed joins when the join keys are a superset of the bucket key.
    """
    conf = {
        "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
    }
    return settings(spark, conf)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and existing plans are unaffected."""
    table_name = f"wristwise_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
