"""Sessionisation: group each key's events into maximal runs with gaps of at most a given length.

Events in the same time slot, when it is as wide as the gap, always share a session. Events are
therefore pre-aggregated per slot, and only the slots are sorted.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.functions.clock import slot_index, interval_lit
from faultlake.operators.series import Series, get_max_block_rows

_YEAR = timedelta(days=365)


def aggregate_slot_spans(
    events: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    gap: timedelta,
    *aggs: Column
) -> DataFrame:
    """Aggregate events by ``group_cols`` and ``slot``, adding ``started_at`` and ``ended_at``."""
    return events.groupBy(*group_cols, slot_index(time_col, gap).alias("slot")).agg(
        F.min(time_col).alias("started_at"), F.max(time_col).alias("ended_at"), *aggs
    )


def merge_spans(
    spans: DataFrame, group_cols: Sequence[str], *aggs: Column
) -> DataFrame:
    """Merge spans into one per group, from the earliest start to the latest end."""
    return spans.groupBy(*group_cols).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *aggs
    )


def sessionise(slots: DataFrame, key_cols: Sequence[str], gap: timedelta) -> DataFrame:
    """Add ``session``, the session start time, to spans that are unique per key and slot.

    With a wide gap, the time range keeps the slot count per key small. With a narrow gap, the
    slots of skewed keys are split into blocks.
    """
    if _YEAR / gap <= get_max_block_rows(slots):
        series = Series.short(slots, key_cols, ["slot"])
    else:
        series = Series.of(slots, key_cols, ["slot"], lookback=1)
    idle_time = F.col("started_at") - F.lag("ended_at").over(series.window)
    session_start = F.when(idle_time <= interval_lit(gap), None).otherwise(
        F.col("started_at")
    )
    labelled = series.look_back({"_opening": session_start}).running_last(
        "session", F.col("_opening")
    )
    return labelled.frame().drop("_opening")
