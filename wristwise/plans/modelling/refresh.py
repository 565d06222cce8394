"""Incrementally refresh models as loads of readings arrive, refitting only the series that changed.

The store is append-only. Each load adds a ``load_no=<n>`` partition to every table, holding its new readings and
the results for the affected series. Its ``history`` partition is written last and commits the load, so a partial
load is invisible to readers and can be retried. A series' current results come from the latest load that updated it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wristwise.functions.times import add_seconds
from wristwise.operators.features import BASIC_WINDOW
from wristwise.operators.joins import lookup
from wristwise.operators.series import Series
from wristwise.operators.trend import HORIZON_MINUTES
from wristwise.plans.inputs import READING_ORDER, SERIES_KEY
from wristwise.plans.modelling.series_models import Modelling, model_series
from wristwise.session import stage
from wristwise.sources.folders import HadoopFileSystem
from wristwise.sources.store import SCHEMA_FILE, JobOutput, Table
from wristwise.sources.tables import read_feeds

SUMMARY_COLUMNS = (
    "n_readings",
    "n_windows",
    "n_features",
    "trend_fitted",
    "n_clusters",
    "mae",
    "rmse",
    "n_anomalies",
)


def apply_model_load(
    spark: SparkSession,
    source: str,
    models: str,
    load_no: int,
    window_size: int = BASIC_WINDOW,
    horizon_minutes: int = HORIZON_MINUTES,
    method: str = "kmeans",
    n_clusters: int = 3,
    map_method: str = "pca",
) -> DataFrame:
    """Ingest the feeds in ``source`` as one incremental load and refit only the series with new readings.

    Appends those series' modelling tables to the ``models`` directory, including a PCA or t-SNE ``projection``
    and one ``history`` row per series. Load numbers must increase. Returns the full history.
    """
    store = ModelStore(spark, models)
    config = Modelling(window_size, horizon_minutes, method, n_clusters, map_method)
    store.apply(read_feeds(spark, source), load_no, config)
    return store.history()


def read_current_models(
    spark: SparkSession, models: str, table: str = "summary"
) -> DataFrame:
    """Read a modelling table from the ``models`` directory, keeping only the latest load for each series."""
    return ModelStore(spark, models).current(table)


def refresh_series_models(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    last_hours: int = 168,
    map_method: str = "pca",
) -> DataFrame:
    """Model the feeds as an initial load plus an incremental load of the readings received in the ``last_hours``.

    Returns the history: one row per series and load that refreshed it, with its new reading count and model metrics.
    """
    store = ModelStore(spark, JobOutput(spark, output, "refresh_series_models").path)
    feeds = read_feeds(spark, source)
    (max_received_at,) = feeds.agg(F.max("received_at").cast("string")).first()
    is_recent = col("received_at") > add_seconds(
        lit(max_received_at).cast("timestamp_ntz"), -3600 * last_hours
    )
    for load_no, load_filter in enumerate((~is_recent, is_recent), start=1):
        store.apply(feeds.where(load_filter), load_no, Modelling(map_method=map_method))
    return store.history()


class ModelStore:
    """Append-only store for the readings, results and history of all loads. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def loads(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        schema_files = HadoopFileSystem(self.spark, self.path).glob(
            f"{self.path}/history", f"load_no=*/{SCHEMA_FILE}"
        )
        return sorted(
            int(name.split("/")[0].removeprefix("load_no=")) for name in schema_files
        )

    def apply(self, feeds: DataFrame, load_no: int, config: Modelling) -> None:
        """Apply a load, ignoring readings that are already stored and rows with a null timestamp or value.

        Stored readings are scanned once and filtered to the series in this load. Deduplication within the
        load reuses the sort that the models already require.
        """
        committed_loads = self.loads()
        out = _LoadOutput(self.spark, self.path, load_no)
        new_readings = feeds.select(*SERIES_KEY, *READING_ORDER, "value").dropna()
        readings = new_readings.withColumn("is_new", lit(True))
        if committed_loads:
            stored_readings = self._read("readings", committed_loads).drop("load_no")
            existing = stage(
                lookup(
                    stored_readings,
                    new_readings.select(*SERIES_KEY).distinct(),
                    SERIES_KEY,
                    "left_semi",
                )
            )
            new_readings = stage(
                readings.join(
                    existing, ["data_type", "reading_id"], "left_anti"
                ).select(readings.columns)
            )
            if load_no <= committed_loads[-1]:
                if new_readings.isEmpty():
                    return
                raise ValueError(
                    f"This load has new readings, so its number must be above {committed_loads[-1]}"
                )
            prior_readings = lookup(
                existing,
                new_readings.select(*SERIES_KEY).distinct(),
                SERIES_KEY,
                "left_semi",
            )
            readings = new_readings.unionByName(
                prior_readings.withColumn("is_new", lit(False))
            )

        def write_new_readings(series: Series) -> None:
            out.write(
                "readings",
                series.rows.where("is_new").select(
                    *SERIES_KEY, *READING_ORDER, "value"
                ),
            )

        summary = model_series(
            out,
            Series.of(readings, SERIES_KEY, READING_ORDER, drop_copies=True),
            config,
            write_new_readings,
        )
        new_counts = (
            out.table("readings")
            .read()
            .groupBy(*SERIES_KEY)
            .agg(count("*").alias("n_new"))
        )
        out.write("history", new_counts.join(summary, list(SERIES_KEY)))

    def history(self) -> DataFrame:
        is_current = col("load_no") == F.max("load_no").over(
            Window.partitionBy(*SERIES_KEY)
        )
        entries = self._read("history", self.loads())
        return entries.select(
            *SERIES_KEY,
            "load_no",
            "n_new",
            is_current.alias("is_current"),
            *SUMMARY_COLUMNS,
        )

    def current(self, table: str) -> DataFrame:
        latest_loads = self.history().where("is_current").select(*SERIES_KEY, "load_no")
        return lookup(
            self._read(table, self.loads()),
            latest_loads,
            latest_loads.columns,
            "left_semi",
        )

    def _read(self, table: str, loads: list[int]) -> DataFrame:
        """Read the given loads, merging schemas for projections and labels, whose columns depend on each load's methods."""
        if not loads:
            raise FileNotFoundError(f"No load is stored at {self.path}")
        table_path = f"{self.path}/{table}"
        merge_schema = table in ("projection", "cluster_labels")
        reader = self.spark.read.options(basePath=table_path, mergeSchema=merge_schema)
        return reader.parquet(*(f"{table_path}/load_no={load_no}" for load_no in loads))


class _LoadOutput(JobOutput):
    """Job output that writes each table to this load's partition of the corresponding store table."""

    def __init__(self, spark: SparkSession, path: str, load_no: int):
        super().__init__(spark, path)
        self.load_no = load_no

    def table(self, name: str, **layout) -> Table:
        return super().table(f"{name}/load_no={self.load_no}", **layout)
