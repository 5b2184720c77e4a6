"""Audits of raw log lines. Each one parses the lines once."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    day_of,
    elapsed,
    timestamp_ntz_lit,
)
from faultlake.functions.messages import (
    ERROR,
    METRICS,
    has_known_level,
    is_error,
    is_warning,
    message_id,
)
from faultlake.functions.statistics import count_by_value
from faultlake.functions.text import to_text_template
from faultlake.operators.joins import lookup
from faultlake.operators.ranking import first_per_key
from faultlake.sources.bronze import FIRST_PLAUSIBLE_DAY
from faultlake.sources.deliveries import LOG, Deliveries
from faultlake.sources.logs import (
    BLANK,
    REJECT_REASONS,
    UNKNOWN_LEVEL,
    VIBRATION_ERR,
    is_readable,
    parse_lines,
    readable_lines,
    rejected_lines,
    screen_lines,
)
from faultlake.storage.catalog import REJECTED_LINES
from faultlake.storage.scratch import measured_snapshot, snapshot
from faultlake.warehouse import Warehouse

log = logging.getLogger(__name__)


def quarantine_unreadable(lines: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Quarantine unparseable lines and return their counts by reason."""
    rejects = REJECTED_LINES.conform(rejected_lines(lines))
    rejects, reason_counts = measured_snapshot(
        rejects, count_by_value("reason", REJECT_REASONS)
    )
    warehouse.table(REJECTED_LINES).append_unseen(rejects)
    log.info("unreadable lines by reason: %s", reason_counts)
    return reason_counts


def reject_templates(lines: DataFrame) -> DataFrame:
    """Group unparseable lines by reason and template to show which formats to support next."""
    return (
        rejected_lines(lines)
        .filter(F.col("reason") != BLANK)
        .groupBy("reason", to_text_template(F.col("raw_line")).alias("template"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.min("raw_line").alias("example_line"),
        )
    )


def find_duplicate_ids(lines: DataFrame) -> DataFrame:
    """Find message ids shared by multiple valid lines, and report whether the lines conflict."""
    return (
        readable_lines(lines)
        .filter(has_known_level())
        .groupBy("sensor_id", "ts_utc")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.count_distinct(is_error(), *METRICS).alias("variants"),
            (F.bool_or(is_error()) & F.bool_or(is_warning())).alias("level_conflict"),
        )
        .filter(F.col("line_count") > 1)
        .select(message_id().alias("id"), "*")
    )


def find_conflicting_readings(
    lines: DataFrame, stored_readings: DataFrame
) -> DataFrame:
    """Find stored readings that differ from valid lines with the same id. Loads skip those lines.

    ``hides_failure`` flags a stored non-ERROR message for which an ERROR line was delivered.
    """
    values = F.struct("type_msg", *METRICS)
    valid_lines = readable_lines(lines).filter(has_known_level())
    variants = valid_lines.groupBy("id", "type_msg", *METRICS).count()
    return (
        stored_readings.join(
            variants.select("id", values.alias("delivered"), "count"), "id"
        )
        .filter(values != F.col("delivered"))
        .groupBy(stored_readings.columns)
        .agg(
            F.sum("count").alias("differing_lines"),
            F.bool_or(~is_error() & (F.col("delivered.type_msg") == ERROR)).alias(
                "hides_failure"
            ),
        )
    )


def find_unknown_levels(lines: DataFrame) -> DataFrame:
    """Summarize the occurrences of each raw log level that the bronze table would reject."""
    return (
        readable_lines(lines)
        .filter(~has_known_level())
        .groupBy("type_msg")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("sensor_id").alias("sensor_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.min("ts_utc").alias("first_ts"),
            F.max("ts_utc").alias("last_ts"),
        )
    )


def vibration_dropouts(lines: DataFrame) -> DataFrame:
    """Find sensors that report vibration as ``err``, and count the failures lost as a result."""
    is_dropout = F.col("reason") == VIBRATION_ERR
    dropout_count = F.col("dropout_lines")
    readable_count = F.col("readable_lines")
    # Group errors by timestamp to check whether a parseable line covers the same failure.
    per_error = (
        parse_lines(lines)
        .filter(is_readable() | is_dropout)
        .groupBy("sensor_id", F.when(is_error(), F.col("ts_utc")).alias("failed_at"))
        .agg(
            F.count_if(is_dropout).alias("dropout_lines"),
            F.count_if(is_readable()).alias("readable_lines"),
        )
    )
    per_sensor = per_error.groupBy("sensor_id").agg(
        F.sum(dropout_count).alias("dropout_lines"),
        F.sum(readable_count).alias("readable_lines"),
        (F.sum(dropout_count) / F.sum(dropout_count + readable_count)).alias(
            "dropout_share"
        ),
        F.count_if(F.col("failed_at").isNotNull() & (readable_count == 0)).alias(
            "lost_failures"
        ),
    )
    return per_sensor.filter(dropout_count > 0)


def arrival_lags(lines: DataFrame) -> DataFrame:
    """Bucket the parseable lines by arrival lag for each arrival date."""
    lag = F.col("lag")
    minute, hour, day = (limit.total_seconds() for limit in (MINUTE, HOUR, DAY))
    buckets = {
        "ahead": lag < 0,
        "within_minute": lag.between(0, minute),
        "within_hour": (lag > minute) & (lag <= hour),
        "within_day": (lag > hour) & (lag <= day),
        "beyond_day": lag > day,
    }
    return (
        readable_lines(lines.filter(F.col("received_at").isNotNull()))
        .withColumn("lag", elapsed("ts_utc", "received_at"))
        .groupBy(day_of("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.count_if(condition).alias(bucket)
                for bucket, condition in buckets.items()
            ),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def find_clock_faults(lines: DataFrame, tolerance: timedelta = MINUTE) -> DataFrame:
    """Find sensors whose clock was reset or ran more than ``tolerance`` ahead of arrival time.

    Their ``misdated_errors`` are attributed to the wrong time in all daily and monthly aggregates.
    """
    seconds_ahead = elapsed("received_at", "ts_utc")
    is_reset = F.col("ts_utc") < timestamp_ntz_lit(FIRST_PLAUSIBLE_DAY)
    is_ahead = ~is_reset & (seconds_ahead > tolerance.total_seconds())
    per_sensor = readable_lines(lines).groupBy("sensor_id")
    return per_sensor.agg(
        F.count("*").alias("line_count"),
        F.count_if(is_reset).alias("reset_lines"),
        F.count_if(is_ahead).alias("ahead_lines"),
        F.max(F.when(is_ahead, seconds_ahead)).alias("max_ahead_seconds"),
        F.count_if((is_reset | is_ahead) & is_error()).alias("misdated_errors"),
    ).filter("reset_lines + ahead_lines > 0")


def count_line_outcomes(
    deliveries: Deliveries, stored_readings: DataFrame
) -> DataFrame:
    """Count the lines of each selected log by the outcome they would have in a load.

    If an id appears in multiple files, the insert is attributed to the file that landed first.
    """
    files = deliveries.selected_files(LOG).select("file_id", "folder", "landed_at")
    screened = screen_lines(deliveries.selected_lines())
    valid_id = F.when(F.isnull("reason"), F.col("id")).alias("id")
    counts = snapshot(screened.groupBy("file_id", "reason", valid_id).count())

    line_count = F.col("count")
    per_file = counts.groupBy("file_id").agg(
        F.sum(line_count).alias("line_count"),
        F.sum(F.when(F.col("reason") != UNKNOWN_LEVEL, line_count)).alias("rejected"),
        F.sum(F.when(F.col("reason") == UNKNOWN_LEVEL, line_count)).alias("bad_level"),
        F.sum(F.when(F.isnull("reason"), line_count - 1)).alias("repeated"),
        F.count("id").alias("distinct_ids"),
    )
    ids = counts.filter(F.isnull("reason")).select("id", "file_id")
    candidates = lookup(
        ids, deliveries.files.select("file_id", "landed_at"), ["file_id"]
    )
    inserted = (
        first_per_key(candidates, ["id"], ["landed_at", "file_id"])
        .join(stored_readings, "id", "left_anti")
        .groupBy("file_id")
        .agg(F.count("*").alias("inserted"))
    )
    outcomes = (
        files.join(per_file, "file_id", "left")
        .join(inserted, "file_id", "left")
        .fillna(0)
    )
    return outcomes.select(
        "file_id",
        "folder",
        "line_count",
        "rejected",
        "bad_level",
        "repeated",
        (F.col("distinct_ids") - F.col("inserted")).alias("already_stored"),
        "inserted",
    )
