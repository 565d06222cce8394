"""Final event-time bins, each written once, when it can no longer receive timely readings.

Whether a reading is timely depends only on its event and arrival times, never on its micro-batch. Timely readings
arrive between ``lead`` before and ``delay`` after their event time. In arrival order, none can therefore lag the
maximum event time by more than ``lead + delay``, which determines the watermark delay.

The job runs two queries. The first reads the three feeds, quarantines readings that are not timely, and publishes
the rest in arrival-time spans, so that the feeds advance together. The second uses Spark's built-in watermarking,
state for the open bins and their readings, and exactly-once file sink. A bin that opens and closes within one span is
pre-aggregated and bypasses the state store, so state holds a few hours of readings regardless of backlog size.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from wristwise.functions.numbers import (
    clip_negative,
    null_to_false,
    alias_columns,
    or_zero,
)
from wristwise.functions.times import (
    bin_index,
    bin_start,
    floor_time,
    month_start,
    seconds_between,
)
from wristwise.operators.groups import PARTITION_ROWS
from wristwise.operators.resampling import frequency_to_seconds
from wristwise.plans.inputs import SERIES_KEY
from wristwise.session import (
    observe_metrics,
    partition_count,
    sized_shuffle_partitions,
    run_concurrently,
    create_small_df,
)
from wristwise.sources.folders import HadoopFileSystem
from wristwise.sources.store import JobOutput
from wristwise.sources.tables import read_rules, union_by_name, stream_feeds
from wristwise.streaming.runner import run_query

TIMELY, LATE, EARLY, UNTIMED = STATUSES = "timely", "late", "early", "untimed"
# A timely reading's bin needs stateful aggregation, opens and closes within the reading's span, or was already closed.
NEEDS_STATE, FINISHED, WAS_CLOSED = FATES = range(3)

CLOSED_BIN_SCHEMA = "wearer_id long, bin_start timestamp_ntz, n_timely long, metric_value double, out_of_range boolean"
# A delivery row is a pre-aggregated bin, or a raw reading if ``n_timely`` is null.
DELIVERY_SCHEMA = f"{CLOSED_BIN_SCHEMA}, data_type string, reading_id long, ts timestamp_ntz, value double"


def stream_closed_bins(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    target_frequency: str = "1min",
    delay_minutes: int = 120,
    lead_minutes: int = 60,
    batch_hours: int = 240,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate the three live feeds into bins, appending each to ``bins`` once, when it closes.

    A reading is late if received over ``delay_minutes`` after its event time, and early if over ``lead_minutes`` before.
    These and readings with a null timestamp are quarantined in ``set_aside`` with the reason. The result has each closed
    bin's late and early counts and timely aggregates: mean heart rate, or total steps or minutes with negatives as 0.

    Files must arrive in ``received_at`` order, except for duplicates. At most ``batch_hours`` of arrivals are published
    at once. ``batches`` logs the row count per status, the state size and the rows dropped because their bin had closed.
    """
    if min(delay_minutes, lead_minutes) < 0 or batch_hours < 1:
        raise ValueError(
            "The delay and the lead cannot be negative, and a batch spans at least an hour"
        )
    timing = BinTiming(
        frequency_to_seconds(target_frequency), 60 * delay_minutes, 60 * lead_minutes
    )
    job = _ClosedBinProcessor(
        JobOutput(spark, output, "stream_closed_bins"),
        timing,
        read_rules(spark, source),
        batch_hours,
    )
    job.refuse_other_timing()
    feeds = stream_feeds(spark, source)
    run_query(
        feeds.writeStream.foreachBatch(job.take),
        f"{job.out.path}/_progress/feeds",
        interval,
    )
    if not job.out.table("batches").exists():
        job.take(spark.createDataFrame([], feeds.schema), -1)
    return job.result()


@dataclass(frozen=True)
class BinTiming:
    """The bin width and the maximum arrival delay and lead of a timely reading, in seconds."""

    step: int
    delay: int
    lead: int

    @property
    def open_for(self) -> int:
        """The watermark delay. A bin closes once a timely reading falls into a bin starting this much later."""
        return self.step + self.delay + self.lead

    def status(self) -> Column:
        latency = seconds_between(col("ts"), col("received_at"))
        reason = (
            when(latency.isNull(), UNTIMED)
            .when(latency > self.delay, LATE)
            .when(latency < -self.lead, EARLY)
        )
        return reason.otherwise(TIMELY)

    def bin_second(self, ts: Column) -> Column:
        """Return the bin start in seconds since year 0, as a watermark starts at 1970 and would drop earlier rows."""
        return bin_index(ts, self.step) * self.step


def aggregate_bins_with_watermark(timely_df: DataFrame, timing: BinTiming) -> DataFrame:
    """Aggregate a stream of timely readings into bins, for append mode.

    The bin is the event-time column, so the watermark closes a bin and evicts its readings from state together.
    Duplicates are dropped by the deduplication state until then, and by the watermark afterwards.
    """
    return _bins(
        _assign_bins(timely_df, timing).withWatermark(
            "bin", f"{timing.open_for} seconds"
        )
    )


def _assign_bins(timely_df: DataFrame, timing: BinTiming) -> DataFrame:
    return timely_df.withColumn("bin", timestamp_seconds(timing.bin_second(col("ts"))))


def _bins(binned_df: DataFrame) -> DataFrame:
    value = col("value")
    metric = when(col("data_type") == "heart_rate", avg(value)).otherwise(
        or_zero(F.sum(clip_negative(value)))
    )
    aggregations = {
        "n_timely": count("*"),
        "metric_value": metric,
        "out_of_range": bool_or("out_of_range"),
    }
    return (
        binned_df.dropDuplicates(["data_type", "reading_id", "bin"])
        .groupBy(*SERIES_KEY, "bin")
        .agg(*alias_columns(aggregations))
        .select(
            *SERIES_KEY,
            bin_start(unix_seconds("bin"), 1).alias("bin_start"),
            *aggregations,
        )
    )


class _ArrivalSpan(NamedTuple):
    """An arrival-time span with its timely reading count, its latest bin, and the latest bin published before it."""

    number: int
    n_readings: int
    newest: int
    before: int | None


@dataclass(frozen=True)
class _ClosedBinProcessor:
    out: JobOutput
    timing: BinTiming
    rules: DataFrame
    batch_hours: int

    def refuse_other_timing(self) -> None:
        table = self.out.table("timing")
        requested = asdict(self.timing)
        if not table.exists():
            table.replace(_create_single_row_df(self.out.spark, requested))
        elif (stored := table.read().first().asDict()) != requested:
            raise ValueError(
                f"The bins in {self.out.path} were made with other timings, in seconds: {stored}"
            )

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of new files. A batch replayed after a restart is treated like any other redelivery."""
        spark = self.out.spark
        staging_path = f"{self.out.path}/_work/deliveries/{uuid.uuid4().hex}"
        labeled_df = batch.select(
            *SERIES_KEY,
            "reading_id",
            "ts",
            "value",
            "received_at",
            self.timing.status().alias("reason"),
        )
        counts, spans, rejected_df = self._tally(labeled_df)
        quarantine = self.out.table(
            "set_aside",
            key=["month", "data_type", "reading_id"],
            partition_by=["month"],
        )
        run_concurrently(
            spark,
            lambda: self._split(labeled_df, spans, staging_path),
            lambda: quarantine.append_new(rejected_df),
        )
        log_entry = _create_single_row_df(
            spark, {"batch_id": batch_id} | counts | self._deliver(staging_path, spans)
        )
        self.out.table("batches", key=["batch_id"]).append_new(log_entry)

    def result(self) -> DataFrame:
        """Return all closed bins with their late and early counts, including bins with no timely readings."""
        spark = self.out.spark
        path = f"{self.out.path}/bins"
        reason = col("reason")
        total_rows = sum(or_zero(F.sum(f"n_{status}")) for status in STATUSES)
        latest_bin, n_input_rows = (
            self.out.table("batches")
            .read()
            .agg(F.max("newest_bin"), total_rows)
            .first()
        )
        is_closed = self.timing.bin_second(col("ts")) + self.timing.open_for <= lit(
            latest_bin
        )
        start = floor_time(col("ts"), self.timing.step).alias("bin_start")
        rejected_df = self.out.table("set_aside").read()
        key = [*SERIES_KEY, "bin_start"]
        counts = {f"n_{status}": count_if(reason == status) for status in (LATE, EARLY)}
        rejected_counts = (
            rejected_df.where(is_closed)
            .groupBy(*SERIES_KEY, start)
            .agg(*alias_columns(counts))
        )
        HadoopFileSystem(spark, path).make_folder(path)
        stored_bins = spark.read.schema(
            f"{CLOSED_BIN_SCHEMA}, data_type string"
        ).parquet(path)
        # A bin has at most two rows here, so partial aggregation before the shuffle would only waste memory.
        n_partitions = partition_count(spark, n_input_rows, PARTITION_ROWS)
        return (
            union_by_name([stored_bins, rejected_counts])
            .repartition(n_partitions, *key)
            .groupBy(key)
            .agg(
                *(or_zero(F.sum(name)).alias(name) for name in ("n_timely", *counts)),
                coalesce(
                    F.sum("metric_value"), when(col("data_type") != "heart_rate", 0.0)
                ).alias("metric_value"),
                null_to_false(bool_or("out_of_range")).alias("out_of_range"),
            )
        )

    def _span(self) -> Column:
        return bin_index(col("received_at"), 3600 * self.batch_hours)

    def _tally(
        self, labeled_df: DataFrame
    ) -> tuple[dict[str, int | None], list[_ArrivalSpan], DataFrame]:
        """Compute the input row counts, the sorted spans and the distinct readings to quarantine in one pass."""
        spark = self.out.spark
        path = f"{self.out.path}/_work/deliveries/{uuid.uuid4().hex}"
        reason, n_rows = col("reason"), col("n_rows")
        is_timely = reason == TIMELY
        rejected_cols = {
            name: when(~is_timely, col(name))
            for name in labeled_df.columns
            if name != "reason"
        }
        summary = labeled_df.groupBy(
            "reason",
            when(is_timely, self._span()).alias("span"),
            *alias_columns(rejected_cols),
        ).agg(
            count("*").alias("n_rows"),
            when(is_timely, self.timing.bin_second(F.max("ts"))).alias("newest"),
        )
        totals = {
            f"n_{status}": or_zero(F.sum(when(reason == status, n_rows)))
            for status in STATUSES
        }
        span_stats = collect_list(when(is_timely, struct("span", "n_rows", "newest")))
        observed_df, get_metrics = observe_metrics(
            summary, **totals, newest_bin=F.max("newest"), spans=span_stats
        )
        observed_df.write.parquet(path)

        counts = get_metrics()
        spans = []
        prev_latest_bin = self._newest_delivered()
        for span_number, n_readings, latest_bin in sorted(counts.pop("spans") or []):
            spans.append(
                _ArrivalSpan(span_number, n_readings, latest_bin, prev_latest_bin)
            )
            prev_latest_bin = (
                latest_bin
                if prev_latest_bin is None
                else max(prev_latest_bin, latest_bin)
            )
        rejected_df = (
            spark.read.schema(labeled_df.schema).parquet(path).where(~is_timely)
        )
        return (
            counts,
            spans,
            rejected_df.withColumn("month", month_start(col("received_at"))),
        )

    def _split(
        self, labeled_df: DataFrame, spans: list[_ArrivalSpan], staging_path: str
    ) -> None:
        """Stage timely readings partitioned by arrival span and bin status, so each later step reads one partition."""
        if not spans:
            return
        span_bounds = create_small_df(
            self.out.spark,
            spans,
            "span long, n_readings long, newest long, before long",
        )
        timely_df = labeled_df.where(col("reason") == TIMELY)
        timely_df = timely_df.withColumns(
            {"span": self._span(), "second": self.timing.bin_second(col("ts"))}
        )
        bin_second = col("second")
        prev_latest_bin = col("before")
        value = col("value")
        bin_status = (
            when(bin_second + self.timing.open_for <= prev_latest_bin, WAS_CLOSED)
            .when(
                ~null_to_false(bin_second <= prev_latest_bin)
                & (bin_second + self.timing.open_for <= col("newest")),
                FINISHED,
            )
            .otherwise(NEEDS_STATE)
        )
        timely_df.join(broadcast(span_bounds), "span", "left").join(
            self.rules, "data_type", "left"
        ).select(
            *SERIES_KEY,
            "reading_id",
            "ts",
            value,
            null_to_false(~value.between(col("valid_min"), col("valid_max"))).alias(
                "out_of_range"
            ),
            _partition_id(col("span"), bin_status).alias("part"),
        ).write.partitionBy(
            "part"
        ).parquet(
            staging_path
        )

    def _deliver(self, staging_path: str, spans: list[_ArrivalSpan]) -> dict[str, int]:
        """Publish the spans to the stateful query one at a time, making each span's files visible together."""
        spark, path = self.out.spark, self.out.path
        metrics = {"n_spans": len(spans), "n_after_closing": 0, "max_state_rows": 0}
        for span in spans:
            metrics["n_after_closing"] += self._hand_over(staging_path, span)
            stream = spark.readStream.schema(DELIVERY_SCHEMA).parquet(
                f"{path}/deliveries/*"
            )
            bins = aggregate_bins_with_watermark(
                stream.where(isnull("n_timely")), self.timing
            )
            bins = bins.unionByName(
                stream.where(isnotnull("n_timely")).select(bins.columns)
            )
            writer = (
                bins.writeStream.format("parquet")
                .partitionBy("data_type")
                .option("path", f"{path}/bins")
            )
            states = [
                progress["stateOperators"]
                for progress in run_query(
                    writer, f"{path}/_progress/bins"
                ).recentProgress
            ]
            metrics["n_after_closing"] += sum(
                op["numRowsDroppedByWatermark"] for state in states for op in state
            )
            metrics["max_state_rows"] = max(
                metrics["max_state_rows"], sum(op["numRowsTotal"] for op in states[-1])
            )
        return metrics

    def _hand_over(self, staging_path: str, span: _ArrivalSpan) -> int:
        """Publish a span's pre-aggregated bins and remaining readings, and count readings whose bin had already closed.

        The directory name ends with the span's latest bin, so one move publishes it and records which bins it closes.
        """
        spark = self.out.spark
        deliveries_path = f"{self.out.path}/deliveries"
        fs = HadoopFileSystem(spark, deliveries_path)
        reader = spark.read.schema(DELIVERY_SCHEMA)
        pending_path, finished_path, closed_path = (
            f"{staging_path}/part={_partition_id(span.number, bin_status)}"
            for bin_status in FATES
        )
        fs.make_folder(finished_path)
        with sized_shuffle_partitions(spark, span.n_readings, PARTITION_ROWS):
            _bins(_assign_bins(reader.parquet(finished_path), self.timing)).write.mode(
                "append"
            ).parquet(pending_path)
        fs.move(pending_path, f"{deliveries_path}/{uuid.uuid4().hex}_{span.newest}")
        return reader.parquet(closed_path).count() if fs.exists(closed_path) else 0

    def _newest_delivered(self) -> int | None:
        """Return the latest published bin. Only directories whose name lacks the bin suffix are scanned."""
        spark = self.out.spark
        deliveries_path = f"{self.out.path}/deliveries"
        names = HadoopFileSystem(spark, deliveries_path).glob(deliveries_path, "*")
        latest_bins = [int(name.partition("_")[2]) for name in names if "_" in name]
        if paths_to_scan := [
            f"{deliveries_path}/{name}" for name in names if "_" not in name
        ]:
            latest_bins += (
                spark.read.schema(DELIVERY_SCHEMA)
                .parquet(*paths_to_scan)
                .agg(self.timing.bin_second(F.max("ts")))
                .first()
            )
        return max(latest_bins, default=None)


def _partition_id(span: Column | int, bin_status: Column | int) -> Column | int:
    """Encode a span and bin status as one partition ID. A second partition column would widen the sorted rows."""
    return span * len(FATES) + bin_status


def _create_single_row_df(
    spark: SparkSession, figures: dict[str, int | None]
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        [lit(x).cast("long").alias(name) for name, x in figures.items()]
    )
