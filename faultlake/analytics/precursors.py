"""Warnings as failure precursors: lead times, escalations and precision."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.analytics.episodes import compute_episode_spans
from faultlake.functions.clock import DAY, HOUR, WEEK, elapsed, slot_index, interval_lit
from faultlake.functions.messages import (
    has_known_level,
    is_error,
    is_finite,
    is_warning,
)
from faultlake.operators.asof import match_nearest_candidates
from faultlake.operators.joins import lookup
from faultlake.sources.bronze import Bronze
from faultlake.storage.scratch import snapshot


def compute_lead_times(readings: DataFrame, horizon: timedelta = WEEK) -> DataFrame:
    """Return each error with its sensor's previous warning within ``horizon`` and the lead time."""
    matched = _asof_match_levels(readings, is_warning(), horizon, forward=False)
    return matched.toDF("id", "sensor_id", "ts_utc", "warning_id", "lead_seconds")


def find_escalations(
    readings: DataFrame, horizon: timedelta = HOUR, within: Sequence[str] = ()
) -> DataFrame:
    """Return each warning with its sensor's next error within ``horizon`` and the delay.

    ``within`` lists additional partition columns; each partition is matched independently.
    """
    matched = _asof_match_levels(
        readings, is_error(), horizon, forward=True, within=within
    )
    return matched.toDF(
        "warning_id", "sensor_id", "warned_at", "error_id", "delay_seconds"
    )


def compute_warning_precision(
    readings: DataFrame, horizon: timedelta = DAY
) -> DataFrame:
    """For each sensor with warnings, compute the fraction followed by an error within ``horizon``.

    Many warnings with a low ``confirmed_share`` indicate nuisance alarms whose limits need tuning.
    """
    confirmed_count = F.count("error_id")
    return (
        find_escalations(readings, horizon)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("warnings"),
            confirmed_count.alias("confirmed"),
            (confirmed_count / F.count("*")).alias("confirmed_share"),
            F.count_distinct("error_id").alias("errors_announced"),
            F.avg("delay_seconds").alias("avg_notice_seconds"),
        )
    )


def summarize_pre_episode_warnings(
    bronze: Bronze, lookback: timedelta = DAY
) -> DataFrame:
    """Summarize the equipment's warnings in the ``lookback`` window before each episode.

    The range join is keyed on equipment and time slots of width ``lookback``. Episodes start over
    30 minutes apart, so a one-day lookback compares each warning with at most 96 episodes.
    """
    start_ts = F.col("started_at")
    event_ts = F.col("ts_utc")
    slot = slot_index("started_at", lookback)
    episodes = snapshot(
        compute_episode_spans(bronze).select("equipment_id", "started_at")
    )
    episode_slots = episodes.withColumn("stretch", F.explode(F.array(slot - 1, slot)))
    preceding_warnings = (
        lookup(bronze.readings.filter(is_warning()), bronze.sensors, ["sensor_id"])
        .withColumn("stretch", slot_index(event_ts, lookback))
        .join(episode_slots, ["equipment_id", "stretch"])
        .filter((event_ts >= start_ts - interval_lit(lookback)) & (event_ts < start_ts))
    )
    # The union keeps episodes without warnings. With an outer join, Spark could not split a
    # skewed partition caused by a slot with many warnings.
    return (
        preceding_warnings.unionByName(episodes, allowMissingColumns=True)
        .groupBy("equipment_id", "started_at")
        .agg(
            F.count("sensor_id").alias("warnings"),
            F.count_distinct("sensor_id").alias("warning_sensors"),
            F.avg(F.when(is_finite("temperature"), F.col("temperature"))).alias(
                "avg_temperature"
            ),
            F.max(F.when(is_finite("vibration"), F.col("vibration"))).alias(
                "max_vibration"
            ),
        )
    )


def _asof_match_levels(
    readings: DataFrame,
    is_candidate: Column,
    horizon: timedelta,
    forward: bool,
    within: Sequence[str] = (),
) -> DataFrame:
    """As-of join one message level to the other, adding the matched id and the gap in seconds."""
    key_cols = ["sensor_id", *within]
    events = readings.filter(has_known_level()).select(
        "id", *key_cols, "ts_utc", is_candidate.alias("is_partner")
    )
    matched = match_nearest_candidates(
        events, key_cols, "ts_utc", F.col("is_partner"), forward=forward, strict=True
    )
    gap = F.abs(elapsed("ts_utc", "nearest.ts_utc"))
    is_within_horizon = gap <= horizon.total_seconds()
    matched_id = F.when(is_within_horizon, F.col("nearest.id"))
    return matched.select(
        "id", "sensor_id", "ts_utc", matched_id, F.when(is_within_horizon, gap)
    )
