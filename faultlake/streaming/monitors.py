"""Streaming jobs that maintain running counts per event hour and per sensor."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.clock import DAY, HOUR, slot_index, slot_start, interval_lit
from faultlake.functions.messages import (
    METRICS,
    has_known_level,
    is_error,
    is_warning,
    message_id,
)
from faultlake.session import run_concurrently
from faultlake.sources.logs import readable_lines
from faultlake.storage.catalog import READINGS
from faultlake.storage.definition import Definition, by_hash, by_month
from faultlake.storage.scratch import snapshot
from faultlake.streaming.runner import StreamJob
from faultlake.warehouse import Warehouse

HOURLY_LEVELS = Definition(
    "live.hourly_levels",
    "hour_start timestamp_ntz, errors bigint, warnings bigint, other_levels bigint,"
    " late_lines bigint, last_batch bigint",
    key=("hour_start",),
    layout=by_month("hour_start"),
)
LATE_LINES = Definition(
    "live.late_lines",
    f"file_id bigint, received_at timestamp_ntz, {READINGS.ddl}, copies bigint, batch_id bigint",
)
SENSOR_STATUS = Definition(
    "live.sensor_status",
    "sensor_id bigint, last_ts timestamp_ntz, last_type_msg string, last_temperature float,"
    " last_vibration float, messages bigint, errors bigint, last_error_at timestamp_ntz",
    key=("sensor_id",),
    optional=("last_error_at",),
    layout=by_hash("sensor_id"),
)


def hourly_levels(
    lines: DataFrame, warehouse: Warehouse, patience: timedelta = DAY
) -> StreamJob:
    """Count lines per hour and level, routing those over ``patience`` late to a separate table.

    Lateness is evaluated per line: with a watermark, one clock set to 2036 would make all other
    lines late. Each hourly row stores the last batch ID applied, so replays are not double-counted.
    """
    hourly_table = warehouse.table(HOURLY_LEVELS)
    late_journal = warehouse.journal(LATE_LINES)
    is_late = F.coalesce(
        F.col("received_at") - F.col("ts_utc") > interval_lit(patience), F.lit(False)
    )
    count_conditions = {
        "errors": ~is_late & is_error(),
        "warnings": ~is_late & is_warning(),
        "other_levels": ~is_late & ~has_known_level(),
        "late_lines": is_late,
    }

    def sum_by_hour(counts_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in count_conditions)
        return counts_df.groupBy("hour_start").agg(
            *sums, F.max("last_batch").alias("last_batch")
        )

    def upsert_counts(counts_df: DataFrame, batch_id: int) -> None:
        existing_df = hourly_table.read_near(counts_df)
        applied_df = existing_df.filter(F.col("last_batch") >= batch_id)
        counts_df = counts_df.withColumn("last_batch", F.lit(batch_id))
        new_df = sum_by_hour(counts_df).join(applied_df, "hour_start", "left_anti")
        hourly_table.amend(
            sum_by_hour(
                existing_df.join(new_df, "hour_start", "left_semi").unionByName(new_df)
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages_df = readable_lines(batch_df).drop("raw_line", "id")
        # A single aggregation feeds both tables, so the lines are parsed only once.
        hour = slot_start(slot_index("ts_utc", HOUR), HOUR).alias("hour_start")
        late_line = F.when(is_late, F.struct(*messages_df.columns)).alias("line")
        counts = (
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
        aggregated_df = snapshot(
            messages_df.groupBy(hour, late_line).agg(*counts), warehouse.spark
        )
        late_df = aggregated_df.filter("line IS NOT NULL").selectExpr(
            "line.*", "late_lines AS copies"
        )
        run_concurrently(
            warehouse.spark,
            lambda: upsert_counts(aggregated_df, batch_id),
            lambda: late_journal.record(
                batch_id, late_df.withColumn("id", message_id())
            ),
        )

    return StreamJob("hourly_levels", warehouse, lines, process_batch)


def sensor_status(readings: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Track each sensor's latest message and running counts. Late rows update only the counts."""
    latest = F.max(F.struct("ts_utc", "id", "type_msg", *METRICS))
    status_df = readings.groupBy("sensor_id").agg(
        latest["ts_utc"].alias("last_ts"),
        *(latest[name].alias(f"last_{name}") for name in ("type_msg", *METRICS)),
        F.count("*").alias("messages"),
        F.count_if(is_error()).alias("errors"),
        F.max(F.when(is_error(), F.col("ts_utc"))).alias("last_error_at"),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.table(SENSOR_STATUS).amend(snapshot(batch_df, warehouse.spark))

    return StreamJob("sensor_status", warehouse, status_df, process_batch, "update")
