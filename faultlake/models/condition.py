"""Failure risk and remaining useful life, predicted from recent equipment messages."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlake.functions.clock import (
    DAY,
    WEEK,
    elapsed,
    timestamp_ntz_lit,
    week_start,
    week_index,
)
from faultlake.functions.messages import is_error, is_warning
from faultlake.models.drift import shrink_slope, fit_vibration_trends
from faultlake.models.history import find_first_week
from faultlake.models.regression import fit_logistic_regression, fit_hazard_rate
from faultlake.sources.bronze import Bronze
from faultlake.storage.scratch import snapshot

# Exponential decay time constant: a message's recency weight falls to 1/e over this period.
_FRESHNESS_WINDOW = timedelta(days=2)
# Prior used before any overhaul is recorded: one planned overhaul every five years, plus one for
# every 100 failures or 1,000 warnings.
_PLANNED_DAYS = 1825
_FAILURES_PER_OVERHAUL = 100
_WARNINGS_PER_OVERHAUL = 1000

_FEATURE_COLUMNS = (
    "recent_warnings",
    "fresh_warnings",
    "usual_warnings",
    "recent_failures",
    "fresh_failures",
    "usual_failures",
    "failing_weeks",
)


def failure_risks(bronze: Bronze, first_week: date, weeks: int) -> DataFrame:
    """Return each equipment's weekly failure probability and ``failed`` label for ``weeks`` weeks.

    The model is trained on data before ``first_week``. Each week's risk uses only earlier weeks.
    """
    panel = _build_weekly_panel(bronze, first_week, weeks)
    failed = F.col("failures") > 0
    prior_log_odds = (
        F.log(F.col("recent_warnings") + (F.col("failing_weeks") + 0.1) / 2) - 2
    )
    risk = fit_logistic_regression(
        panel.filter(F.col("week") < 0), _log_features(), failed, prior_log_odds
    )
    return panel.filter(F.col("week") >= 0).select(
        "equipment_id",
        week_start(first_week, "week").alias("week_start"),
        failed.alias("failed"),
        risk.alias("risk"),
    )


def estimate_remaining_life(
    bronze: Bronze, overhauls: DataFrame, report_date: date, wear_factor: float = 1.5
) -> DataFrame:
    """Estimate the days from ``report_date`` until each piece of equipment needs an overhaul.

    The estimate is the time to the earlier of two events:

    - the next overhaul predicted by a survival model. The model derives its prior from the
      equipment's own failure and warning rates, and is trained on the time from each earlier week
      to the next entry in ``overhauls``;
    - the wear limit, when a sensor's vibration trend reaches ``wear_factor`` times its initial
      level.

    ``remaining_days`` is the median; ``earliest_days`` and ``latest_days`` are the 10th and 90th
    percentiles. Only data before ``report_date`` is used.
    """
    week = F.col("week")
    panel = _build_weekly_panel(bronze.before(report_date), report_date, weeks=1)
    panel = _with_overhauls(panel, overhauls, report_date)
    weekly_unplanned_rate = (
        F.col("usual_failures") / _FAILURES_PER_OVERHAUL
        + F.col("usual_warnings") / _WARNINGS_PER_OVERHAUL
    )
    daily_hazard = fit_hazard_rate(
        panel.filter(week < 0),
        [*_log_features(), F.log1p("weeks_in_service")],
        duration=(F.coalesce(F.col("next_overhaul") + 0.5, F.lit(0)) - week)
        * (WEEK / DAY),
        ended=F.col("next_overhaul").isNotNull(),
        prior=1 / _PLANNED_DAYS + weekly_unplanned_rate / (WEEK / DAY),
    )
    earliest, median, latest = (
        -math.log1p(-prob) / daily_hazard for prob in (0.1, 0.5, 0.9)
    )
    wear_days = F.col("days_to_wear_limit")
    wear_estimates = _days_to_wear_limit(bronze, report_date, wear_factor)
    return (
        panel.filter(week == 0)
        .join(wear_estimates, "equipment_id", "left")
        .select(
            "equipment_id",
            F.least(median, wear_days).alias("remaining_days"),
            F.least(earliest, wear_days).alias("earliest_days"),
            F.least(latest, wear_days).alias("latest_days"),
            F.when(wear_days < median, "wear")
            .otherwise("failures")
            .alias("limited_by"),
            median.alias("days_to_overhaul"),
            wear_days,
            "wearing_sensor_id",
            "weeks_in_service",
            F.col("recent_warnings").alias("warnings_last_week"),
            F.col("usual_failures").alias("failures_per_week"),
        )
    )


def _build_weekly_panel(bronze: Bronze, anchor: date, weeks: int) -> DataFrame:
    """Build failure counts and lagged features per equipment and ``week`` from ``anchor``."""
    age_at_week_end = (
        F.col("week") + 1 - elapsed(timestamp_ntz_lit(anchor), "ts_utc", WEEK)
    )
    recency_weight = F.exp(-age_at_week_end * (WEEK / _FRESHNESS_WINDOW))
    aggs = {
        "messages": F.count("*"),
        "warnings": F.count_if(is_warning()),
        "failures": F.count_if(is_error()),
        "late_warnings": F.sum(F.when(is_warning(), recency_weight)),
        "late_failures": F.sum(F.when(is_error(), recency_weight)),
    }
    per_sensor = snapshot(
        bronze.before(anchor + weeks * WEEK)
        .readings.withColumn("week", week_index(anchor, "ts_utc"))
        .groupBy("sensor_id", "week")
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
    )
    start_week = F.lit(find_first_week(per_sensor, "messages", anchor))
    per_equipment = (
        per_sensor.join(bronze.sensors, "sensor_id")
        .groupBy("equipment_id", F.greatest("week", start_week).alias("week"))
        .agg(*(F.sum(name).alias(name) for name in aggs))
    )
    calendar = F.explode(F.sequence(start_week, F.lit(weeks - 1))).alias("week")
    grid = bronze.equipment.select("equipment_id", calendar)
    week_window = Window.partitionBy("equipment_id").orderBy("week")
    history_window = week_window.rowsBetween(Window.unboundedPreceding, -1)
    panel = grid.join(per_equipment, ["equipment_id", "week"], "left").fillna(0)
    return snapshot(
        panel.select(
            "equipment_id",
            "week",
            "failures",
            F.lag("warnings").over(week_window).alias("recent_warnings"),
            F.lag("late_warnings").over(week_window).alias("fresh_warnings"),
            F.avg("warnings").over(history_window).alias("usual_warnings"),
            F.lag("failures").over(week_window).alias("recent_failures"),
            F.lag("late_failures").over(week_window).alias("fresh_failures"),
            F.avg("failures").over(history_window).alias("usual_failures"),
            F.avg(F.signum("failures")).over(history_window).alias("failing_weeks"),
        ).fillna(0)
    )


def _with_overhauls(panel: DataFrame, overhauls: DataFrame, anchor: date) -> DataFrame:
    """Add the week of the ``next_overhaul`` before ``anchor``, and the weeks since the last one."""
    start_ts = F.coalesce("started_at", "ended_at")
    overhaul_weeks = overhauls.filter(start_ts < timestamp_ntz_lit(anchor)).select(
        "equipment_id",
        week_index(anchor, start_ts).alias("week"),
        F.lit(True).alias("overhauled"),
    )
    week = F.col("week")
    equipment_window = Window.partitionBy("equipment_id")
    overhaul_week = F.when(F.col("overhauled"), week)
    history_window = equipment_window.orderBy(week).rowsBetween(
        Window.unboundedPreceding, -1
    )
    in_service_since = F.coalesce(
        F.max(overhaul_week).over(history_window),
        F.min(week).over(history_window),
        week,
    )
    return panel.join(
        overhaul_weeks.distinct(), ["equipment_id", "week"], "left"
    ).withColumns(
        {
            "next_overhaul": F.min(overhaul_week).over(
                equipment_window.orderBy(week.desc())
            ),
            "weeks_in_service": week - in_service_since,
        }
    )


def _log_features() -> list[Column]:
    return [F.log1p(feature) for feature in _FEATURE_COLUMNS]


def _days_to_wear_limit(
    bronze: Bronze, report_date: date, wear_factor: float
) -> DataFrame:
    slope = F.col("slope_per_day")
    current_level = F.col("fitted_vibration")
    is_rising = shrink_slope(slope, F.col("r_squared"), F.col("reading_count")) > 0
    limit = wear_factor * (current_level + slope * F.col("first_day"))
    return (
        fit_vibration_trends(bronze, report_date)
        .filter(is_rising)
        .withColumn(
            "days", F.greatest(F.try_divide(limit - current_level, slope), F.lit(0.0))
        )
        .join(bronze.sensors, "sensor_id")
        .groupBy("equipment_id")
        .agg(
            F.min("days").alias("days_to_wear_limit"),
            F.min(F.struct("days", "sensor_id"))["sensor_id"].alias(
                "wearing_sensor_id"
            ),
        )
    )
