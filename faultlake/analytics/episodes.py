"""Failure episodes: failures sessionised per equipment with a maximum gap of 30 minutes.

Episodes start more than 30 minutes apart, so the number per equipment is bounded by the time range
regardless of failure volume. Windows over episodes can therefore safely partition by equipment.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlake.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    day_of,
    elapsed,
    timestamp_ntz_lit,
    month_sequence,
)
from faultlake.operators.joins import lookup
from faultlake.operators.sessions import sessionise, merge_spans, aggregate_slot_spans
from faultlake.sources.bronze import Bronze
from faultlake.storage.scratch import snapshot

EPISODE_GAP = timedelta(minutes=30)


def compute_episode_spans(bronze: Bronze) -> DataFrame:
    """Return one row per episode with its equipment, group, ``started_at`` and ``ended_at``."""
    equipment_cols = ["equipment_id", "group_name"]
    slots = aggregate_slot_spans(
        bronze.failures(), equipment_cols, "ts_utc", EPISODE_GAP
    )
    sessionised = sessionise(slots, ["equipment_id"], EPISODE_GAP)
    return merge_spans(sessionised, [*equipment_cols, "session"]).drop("session")


def aggregate_sensor_slots(failures: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate failures by sensor and 30-minute slot, adding the ``episode`` start time."""
    key_cols = ["equipment_id", "sensor_id"]
    failure_count = F.count("*").alias("failures")
    sensor_slots = snapshot(
        aggregate_slot_spans(
            failures, key_cols, "ts_utc", EPISODE_GAP, failure_count, *agg_exprs
        )
    )
    equipment_slots = merge_spans(sensor_slots, ["equipment_id", "slot"])
    slot_episodes = sessionise(equipment_slots, ["equipment_id"], EPISODE_GAP)
    slot_episodes = slot_episodes.select(
        "equipment_id", "slot", F.col("session").alias("episode")
    )
    return lookup(sensor_slots, slot_episodes, ["equipment_id", "slot"])


def compute_episode_details(bronze: Bronze) -> DataFrame:
    """Return each episode's failure count, distinct sensor count and first failing sensor."""
    return merge_spans(
        aggregate_sensor_slots(bronze.failures()),
        ["equipment_id", "episode"],
        F.sum("failures").alias("failures"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.min(
            F.when(F.col("started_at") == F.col("episode"), F.col("sensor_id"))
        ).alias("first_sensor_id"),
    ).drop("episode")


def compute_uptime_intervals(bronze: Bronze, report_date: date) -> DataFrame:
    """Return each episode before ``report_date`` with the uptime interval that follows it.

    The interval runs from ``ended_at`` to ``up_until``. It is ``completed`` if another episode
    follows, and right-censored at the report date otherwise.
    """
    next_start = F.lead("started_at").over(
        Window.partitionBy("equipment_id").orderBy("started_at")
    )
    return compute_episode_spans(bronze.as_of(report_date)).withColumns(
        {
            "up_until": F.coalesce(next_start, timestamp_ntz_lit(report_date)),
            "completed": next_start.isNotNull(),
        }
    )


def compute_monthly_availability(bronze: Bronze, report_date: date) -> DataFrame:
    """Compute monthly availability per equipment as the fraction of time outside episodes.

    Months range from the fleet's first plausible reading up to ``report_date``. A month with no
    episodes has availability 1. An episode that crosses a month boundary counts in both months,
    with its downtime split at the boundary.
    """
    bronze = bronze.as_of(report_date)
    month = F.col("month_start")
    period_start = month.cast("timestamp_ntz")
    period_end = F.least(
        F.add_months(month, 1).cast("timestamp_ntz"), timestamp_ntz_lit(report_date)
    )
    downtime = F.sum(
        elapsed(
            F.greatest("started_at", period_start),
            F.least("ended_at", period_end),
            MINUTE,
        )
    )
    monthly_downtime = (
        compute_episode_spans(bronze)
        .withColumn("month_start", F.explode(month_sequence("started_at", "ended_at")))
        .groupBy("equipment_id", "month_start")
        .agg(F.count("*").alias("episodes"), downtime.alias("down_minutes"))
    )
    first_day = F.lit(bronze.readings.agg(day_of(F.min("ts_utc"))).first()[0]).cast(
        "date"
    )
    month_spine = F.explode(month_sequence(first_day, F.lit(report_date - DAY))).alias(
        "month_start"
    )
    equipment_months = bronze.equipment.select(
        "equipment_id", "group_name", month_spine
    )
    return (
        equipment_months.join(monthly_downtime, ["equipment_id", "month_start"], "left")
        .select(*equipment_months.columns, "episodes", "down_minutes")
        .fillna(0, ["episodes", "down_minutes"])
        .withColumn(
            "availability",
            1 - F.col("down_minutes") / elapsed(period_start, period_end, MINUTE),
        )
    )


def compute_time_between_failures(bronze: Bronze, report_date: date) -> DataFrame:
    """Compute episode count, mean episode duration, MTBF and minimum uptime per equipment."""
    uptime = F.when(F.col("completed"), elapsed("ended_at", "up_until", HOUR))
    per_equipment = (
        compute_uptime_intervals(bronze, report_date)
        .groupBy("equipment_id")
        .agg(
            F.count("*").alias("episodes"),
            F.avg(uptime).alias("mtbf_hours"),
            F.min(uptime).alias("min_uptime_hours"),
            F.avg(elapsed("started_at", "ended_at", MINUTE)).alias(
                "avg_episode_minutes"
            ),
            F.max("ended_at").alias("last_failure_at"),
        )
    )
    equipment_ids = bronze.equipment.select("equipment_id")
    return equipment_ids.join(per_equipment, "equipment_id", "left").fillna(
        0, ["episodes"]
    )
