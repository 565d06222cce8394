"""Health dashboards and reports for wearers and clinicians."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from wristwise.functions.health import (
    DAILY_METRICS,
    goal_met,
    risk_level,
    risk_description,
    status_badges,
)
from wristwise.functions.numbers import alias_columns, percent
from wristwise.plans.daily.anomalies import flag_anomalous_days
from wristwise.plans.daily.history import half_period_trend
from wristwise.plans.daily.scores import AVERAGE_COLUMNS, score_wearers
from wristwise.plans.ingest.uploads import filter_latest_uploads
from wristwise.plans.inputs import WEARER_KEY
from wristwise.session import materialize
from wristwise.sources.store import JobOutput
from wristwise.sources.tables import read_table, require_columns
from wristwise.sources.uploads import daily_records, is_accepted, screen_daily_files


def daily_dashboard(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    analysis: str | None = None,
) -> DataFrame:
    """Return each wearer's health score, averages, step goal rate, status badges and anomalous day count.

    Overwrites ``dashboard`` on each run. Set ``analysis`` to the output path of a ``daily_anomaly_analysis`` run
    to reuse its scored days instead of refitting the isolation forests.
    """
    dashboard = _build_dashboard(_load_scored_days(spark, source, analysis))
    return JobOutput(spark, output, "daily_dashboard").write("dashboard", dashboard)


def uploaded_days_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """Build each wearer's dashboard from their latest accepted daily upload."""
    accepted_uploads = materialize(
        screen_daily_files(read_table(spark, source, "daily_uploads"))
    ).where(is_accepted())
    days = daily_records(
        filter_latest_uploads(accepted_uploads, WEARER_KEY)
    ).withColumnRenamed("record_no", "record_id")
    return _build_dashboard(flag_anomalous_days(materialize(days)))


def _load_scored_days(
    spark: SparkSession, source: str, analysis_path: str | None
) -> DataFrame:
    if analysis_path:
        return (
            JobOutput(spark, analysis_path)
            .table("scored_days")
            .read()
            .drop("severity", "issues")
        )
    require_columns(spark, source, "daily_metrics")
    return flag_anomalous_days(read_table(spark, source, "daily_metrics"))


def _build_dashboard(scored_days: DataFrame) -> DataFrame:
    scores = score_wearers(
        scored_days,
        goal_rate=percent(count_if(goal_met()), count("*")),
        ml_anomaly_count=count_if("ml_anomaly"),
    )
    return scores.select(
        "wearer_id",
        "n_days",
        *AVERAGE_COLUMNS,
        "health_score",
        "goal_rate",
        *alias_columns(status_badges()),
        "ml_anomaly_count",
    )


def health_report_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    analysis: str | None = None,
) -> DataFrame:
    """Build a per-wearer report with the health score, risk level and note, and each metric's mean, min and max.

    Writes ``report`` and ``half_period_trend``, and exports ``days_csv`` and ``anomalous_days_csv``.
    See ``daily_dashboard`` for the ``analysis`` parameter.
    """
    out = JobOutput(spark, output, "health_report_export")
    days = materialize(_load_scored_days(spark, source, analysis))
    exports = {
        "days_csv": days.drop("anomaly_score"),
        "anomalous_days_csv": days.where("ml_anomaly").select(
            "wearer_id", "record_date", *DAILY_METRICS
        ),
    }
    out.write_all(exports, file_format="csv")

    range_aggregates = {
        f"{stat}_{metric}": agg_fn(metric)
        for metric in DAILY_METRICS
        for stat, agg_fn in (("min", F.min), ("max", F.max))
    }
    risk = risk_level(col("health_score"), col("ml_anomaly_count"))
    report = score_wearers(
        days, **range_aggregates, ml_anomaly_count=count_if("ml_anomaly")
    ).select(
        "wearer_id",
        "n_days",
        *(
            f"{stat}_{metric}"
            for metric in DAILY_METRICS
            for stat in ("avg", "min", "max")
        ),
        "health_score",
        "ml_anomaly_count",
        risk.alias("risk_level"),
        risk_description(risk).alias("note"),
    )
    return out.write_all(
        {"report": report, "half_period_trend": half_period_trend(spark, source)}
    )["report"]
