"""Streaming jobs for wearers' new and corrected daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from wristwise.functions.health import DAILY_METRICS, rule_violation_events
from wristwise.functions.vectors import coordinate_columns
from wristwise.plans.daily.anomalies import PopulationForest
from wristwise.plans.daily.scores import score_wearers
from wristwise.plans.ingest.merges import (
    get_days_table,
    upsert_days,
    originals_to_versions,
    revisions_to_versions,
)
from wristwise.plans.inputs import WEARER_KEY
from wristwise.session import materialize
from wristwise.sources.store import JobOutput
from wristwise.sources.tables import read_table, stream_table
from wristwise.streaming.runner import run_stream


def stream_daily_events(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append each rule violation in the incoming daily summaries to ``alerts`` exactly once."""
    out = JobOutput(spark, output, "stream_daily_events")
    events = stream_table(spark, source, "daily_revisions", files_per_batch).select(
        "*", inline(rule_violation_events())
    )
    key = ["revision_id", "anomaly_type"]
    alerts = events.select(
        *key, "wearer_id", "record_date", "metric_value", "severity", "received_at"
    )
    return _append_deduplicated(alerts, out, "alerts", key, interval)


def stream_forest_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming daily summaries with the saved population forest and append them to ``scores``.

    The first run fits the forest on the stored daily metrics; later runs load it without refitting.
    """
    out = JobOutput(spark, output, "stream_forest_scoring")
    model = PopulationForest(out)
    if not model.is_saved():
        model.fit(read_table(spark, source, "daily_metrics"))
    scores = model.score(
        stream_table(spark, source, "daily_revisions", files_per_batch)
    ).select(
        "revision_id",
        "wearer_id",
        *coordinate_columns(DAILY_METRICS),
        "anomaly_score",
        "ml_anomaly",
        "received_at",
    )
    return _append_deduplicated(scores, out, "scores", ["revision_id"], interval)


def stream_health_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each wearer's health score as new and corrected daily summaries arrive.

    Maintains the ``days`` and ``scores`` tables. Each micro-batch rescores only the wearers it contains.
    """
    out = JobOutput(spark, output, "stream_health_scores")
    days_table = get_days_table(out)
    scores_table = out.table("scores", key=WEARER_KEY, bucket_by="wearer_id")
    if not scores_table.exists():
        upsert_days(
            days_table,
            originals_to_versions(read_table(spark, source, "daily_metrics")),
        )
        scores_table.replace(score_wearers(days_table.read()))

    def merge_batch(batch: DataFrame) -> None:
        batch = materialize(batch)
        upsert_days(days_table, revisions_to_versions(batch))
        scores_table.upsert(
            score_wearers(days_table.matching(batch, WEARER_KEY)), touched=batch
        )

    return run_stream(
        stream_table(spark, source, "daily_revisions", files_per_batch),
        merge_batch,
        out,
        "scores",
        interval,
    )


def _append_deduplicated(
    stream: DataFrame,
    out: JobOutput,
    table_name: str,
    key: list[str],
    interval: str | None,
) -> DataFrame:
    """Append each row once. Duplicates keep their first arrival time, so only that day's partition is checked."""
    table = out.table(
        table_name, key=["received_day", *key], partition_by=["received_day"]
    )
    stream = stream.withColumn("received_day", col("received_at").cast("date")).drop(
        "received_at"
    )
    result_df = run_stream(
        stream,
        lambda batch: table.append_new(materialize(batch.distinct())),
        out,
        table_name,
        interval,
    )
    return result_df.drop("received_day")
