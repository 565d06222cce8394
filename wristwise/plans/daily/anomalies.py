"""Isolation forest anomaly detection on daily metrics, per wearer or across the population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, sqrt, struct, when

from wristwise.functions.health import (
    DAILY_METRICS,
    issue_severity,
    issue_text,
    summary_severity,
)
from wristwise.functions.numbers import null_to_false, alias_columns
from wristwise.functions.vectors import POINT, dot
from wristwise.operators.blocks import exact_quantiles
from wristwise.operators.forest import (
    CONTAMINATION,
    validate_contamination,
    fit_forest,
    flag_anomalies_per_group,
    forest_score,
)
from wristwise.operators.scaling import Scaler, fit_population_scaling, standardize
from wristwise.plans.inputs import WEARER_KEY, build_model_groups
from wristwise.session import ensure_min_partitions
from wristwise.sources.store import JobOutput
from wristwise.sources.tables import read_table

SEVERITIES = ("high", "medium", "low")


def flag_anomalous_days(
    days: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Add ``anomaly_score`` and ``ml_anomaly`` to each daily record using a per-wearer isolation forest."""
    points = standardize(
        build_model_groups(days, WEARER_KEY, "record_id"), DAILY_METRICS
    ).drop("means")
    return flag_anomalies_per_group(points, contamination).rows.drop(POINT)


def daily_anomaly_analysis(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Flag each wearer's most anomalous days and annotate them with rule-based severity and issues.

    Writes ``scored_days`` (all days), ``flagged_days`` (anomalies only) and per-wearer ``severity_counts``.
    """
    out = JobOutput(spark, output, "daily_anomaly_analysis")
    is_anomaly = col("ml_anomaly")
    issue_columns = {
        "severity": when(is_anomaly, issue_severity()),
        "issues": when(is_anomaly, issue_text()),
    }
    days = flag_anomalous_days(
        read_table(spark, source, "daily_metrics"), contamination
    )
    days = out.write("scored_days", days.withColumns(issue_columns))
    out.write_all(
        {
            "flagged_days": days.where(is_anomaly).drop("ml_anomaly"),
            "severity_counts": _count_by_severity(days),
        }
    )
    return days.select(
        "record_id",
        "wearer_id",
        "record_date",
        "anomaly_score",
        "ml_anomaly",
        *issue_columns,
    )


def anomaly_severity_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count total days and isolation forest anomalies per wearer and severity."""
    return _count_by_severity(
        flag_anomalous_days(read_table(spark, source, "daily_metrics"))
    )


def _count_by_severity(days: DataFrame) -> DataFrame:
    severity_aggregates = (
        {
            "severity": lit(severity),
            "n_days": count_if(col("grade") == severity),
            "n_flagged": count_if((col("grade") == severity) & col("ml_anomaly")),
        }
        for severity in SEVERITIES
    )
    return (
        days.withColumn("grade", summary_severity())
        .groupBy("wearer_id")
        .agg(
            array(
                *(struct(*alias_columns(fields)) for fields in severity_aggregates)
            ).alias("counts")
        )
        .select("wearer_id", inline("counts"))
    )


def population_isolation_forest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Score all wearers' days with a single isolation forest and flag the top ``contamination`` fraction.

    Writes the model tables (``scaling``, ``forest`` and ``cut_off``) and ``training_scores``.
    """
    model = PopulationForest(JobOutput(spark, output, "population_isolation_forest"))
    scored = model.fit(read_table(spark, source, "daily_metrics"), contamination)
    norm = sqrt(dot(col(POINT), col(POINT)))
    return scored.select(
        "record_id", "wearer_id", norm.alias("z_norm"), "anomaly_score", "ml_anomaly"
    )


class PopulationForest:
    """An isolation forest trained on all wearers' days and persisted as three small tables."""

    def __init__(self, out: JobOutput):
        self._out = out

    def is_saved(self) -> bool:
        """Return whether a complete model is saved. ``cut_off`` is written last, so it marks completion."""
        return self._out.table("cut_off").exists()

    def fit(self, days: DataFrame, contamination: float = CONTAMINATION) -> DataFrame:
        """Fit and save the model, then return the training data scored and flagged as in ``score``."""
        validate_contamination(contamination)
        self._out.write("scaling", fit_population_scaling(days, DAILY_METRICS))
        points = self._with_point(days).select("record_id", "wearer_id", POINT)
        self._out.write("forest", fit_forest(points, "record_id"))
        scored = self._out.write(
            "training_scores", self._with_score(ensure_min_partitions(points))
        )
        quantiles = exact_quantiles(
            scored, [], {"scores": "anomaly_score"}, [1 - contamination], scored.count()
        )
        self._out.write("cut_off", quantiles.select(col("scores")[0].alias("cut_off")))
        return self._with_flag(scored)

    def score(self, days: DataFrame) -> DataFrame:
        """Add ``point``, ``anomaly_score`` and ``ml_anomaly`` from the saved model; ``days`` may be a stream."""
        return self._with_flag(self._with_score(self._with_point(days)))

    def _with_point(self, days: DataFrame) -> DataFrame:
        return days.withColumn(
            POINT, Scaler.from_table(self._out.table("scaling").read()).point()
        )

    def _with_score(self, points: DataFrame) -> DataFrame:
        return points.withColumn(
            "anomaly_score", forest_score(self._out.table("forest").read(), col(POINT))
        )

    def _with_flag(self, scored: DataFrame) -> DataFrame:
        threshold = self._out.table("cut_off").read().first().cut_off
        return scored.withColumn(
            "ml_anomaly", null_to_false(col("anomaly_score") > lit(threshold))
        )
