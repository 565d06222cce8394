"""Health rules for daily summaries: the score, risk levels, status badges and rule violations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bround,
    col,
    concat,
    concat_ws,
    count,
    get,
    greatest,
    least,
    lit,
    lower,
    struct,
    trim,
    when,
)

from wristwise.functions.numbers import clip_negative, format_fixed_point, null_to_false

DAILY_METRICS = ("heart_rate", "steps", "sleep_hours")

# Daily targets that yield a health score of 100.
RESTING_HEART_RATE = 72
STEP_GOAL = 10_000
SLEEP_GOAL_HOURS = 8

# Labels of the three behaviour clusters, in descending order of step count.
BEHAVIOR_LABELS = ("Active & Healthy", "Moderate", "At Risk")


@dataclass(frozen=True)
class DailyRule:
    """A threshold rule, violated when the metric is strictly above the limit (strictly below if ``above`` is false)."""

    name: str
    metric: str
    limit: float
    above: bool

    def broken(self) -> Column:
        value = col(self.metric)
        return null_to_false(value > self.limit if self.above else value < self.limit)

    def value_text(self, sleep_unit: str) -> Column:
        decimals, unit = {"heart_rate": (0, "BPM"), "steps": (0, "steps")}.get(
            self.metric, (1, sleep_unit)
        )
        return concat(format_fixed_point(col(self.metric), decimals), lit(f" {unit}"))


DAILY_RULES = (
    DailyRule("High Heart Rate", "heart_rate", 100, above=True),
    DailyRule("Low Heart Rate", "heart_rate", 50, above=False),
    DailyRule("Low Activity", "steps", 3000, above=False),
    DailyRule("Sleep Deficit", "sleep_hours", 5, above=False),
    DailyRule("Excessive Sleep", "sleep_hours", 10, above=True),
)


def daily_averages() -> dict[str, Column]:
    """Return the aggregates required by the score expressions: ``n_days`` and ``avg_<metric>``."""
    return {"n_days": count("*")} | {
        f"avg_{metric}": avg(metric) for metric in DAILY_METRICS
    }


def component_scores() -> dict[str, Column]:
    """Score each metric's average, capped at 100. A null average scores 0 for heart rate and 100 for the others."""
    return {
        "hr_score": greatest(
            lit(0.0), 100 - 2 * F.abs(RESTING_HEART_RATE - col("avg_heart_rate"))
        ),
        "step_score": least(lit(100.0), col("avg_steps") / (STEP_GOAL / 100)),
        "sleep_score": least(
            lit(100.0), col("avg_sleep_hours") * (100 / SLEEP_GOAL_HOURS)
        ),
    }


def health_score() -> Column:
    """Return the mean component score. Rounding to six decimals first stops summation order from affecting ties."""
    hr_score, step_score, sleep_score = component_scores().values()
    return bround(F.round((hr_score + step_score + sleep_score) / 3, 6)).try_cast("int")


def risk_level(score: Column, n_anomalies: Column) -> Column:
    return (
        when((score >= 80) & (n_anomalies == 0), "LOW")
        .when((score >= 60) & (n_anomalies <= 3), "MEDIUM")
        .otherwise("HIGH")
    )


def risk_description(level: Column) -> Column:
    return (
        when(level == "LOW", "Nothing in this period calls for attention.")
        .when(
            level == "MEDIUM",
            "Some days stand out, so activity and sleep habits deserve a look.",
        )
        .otherwise(
            "The score is low or many days stand out, so consider seeing a clinician."
        )
    )


def status_badges() -> dict[str, Column]:
    """Classify average heart rate, goal rate and average sleep as ``good``, ``moderate`` or ``risk``."""
    heart_rate, goal_rate, sleep_hours = (
        F.round(name, 6) for name in ("avg_heart_rate", "goal_rate", "avg_sleep_hours")
    )
    conditions = {
        "heart_status": (heart_rate < 75, heart_rate < 90),
        "activity_status": (goal_rate > 60, goal_rate > 30),
        "sleep_status": (sleep_hours >= 7, sleep_hours >= 6),
    }
    return {
        name: when(is_good, "good").when(is_moderate, "moderate").otherwise("risk")
        for name, (is_good, is_moderate) in conditions.items()
    }


def goal_met() -> Column:
    return null_to_false(col("steps") >= STEP_GOAL)


def step_band() -> Column:
    steps = col("steps")
    return (
        when(steps < 5000, "low").when(steps < 8000, "mid").when(steps >= 8000, "good")
    )


def behavior_label(cluster_id: Column) -> Column:
    return get(lit(list(BEHAVIOR_LABELS)), cluster_id)


def count_rule_violations() -> Column:
    return sum(rule.broken().cast("int") for rule in DAILY_RULES)


def _is_far_from_resting_rate() -> Column:
    return F.abs(col("heart_rate") - RESTING_HEART_RATE) > 30


def _severity_level(is_high: Column) -> Column:
    return (
        when(is_high, "high")
        .when(count_rule_violations() > 0, "medium")
        .otherwise("low")
    )


def summary_severity() -> Column:
    """Return the severity used in summary counts: high if heart rate is more than 30 BPM from the resting rate."""
    return _severity_level(_is_far_from_resting_rate())


def issue_severity() -> Column:
    """Return the severity displayed with a day's issues: high if heart rate is outside 45 to 110 BPM."""
    return _severity_level(~col("heart_rate").between(45, 110))


def issue_text() -> Column:
    """Format the day's rule violations as a single line, or an empty string if there are none."""
    issues = (
        when(rule.broken(), concat(lit(f"{rule.name}: "), rule.value_text("hrs")))
        for rule in DAILY_RULES
    )
    return concat_ws(" | ", *issues)


def rule_violation_events() -> Column:
    """Return an array with one (anomaly_type, metric_value, value_text, severity) struct per violated rule."""

    def build_event(rule: DailyRule) -> Column:
        is_high = (
            _is_far_from_resting_rate() if rule.metric == "heart_rate" else lit(False)
        )
        return struct(
            lit(rule.name).alias("anomaly_type"),
            col(rule.metric).alias("metric_value"),
            rule.value_text("hours").alias("value_text"),
            when(is_high, "high").otherwise("medium").alias("severity"),
        )

    return array_compact(
        array(*(when(rule.broken(), build_event(rule)) for rule in DAILY_RULES))
    )


def minutes_asleep() -> Column:
    """Return a sleep segment's duration, counting awake segments and negative durations as 0. Nulls are preserved."""
    minutes = col("duration_minutes")
    is_awake = lower(trim("sleep_stage")) == "awake"
    return when(is_awake & minutes.isNotNull(), 0.0).otherwise(clip_negative(minutes))
