"""Health checks for sensors that are inactive or stuck on the same values."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.clock import DAY, timestamp_ntz_lit
from faultlake.functions.messages import METRICS, is_finite
from faultlake.operators.series import Series
from faultlake.sources.bronze import Bronze


def find_silent_sensors(
    bronze: Bronze, report_date: date, max_inactivity: timedelta = 90 * DAY
) -> DataFrame:
    """Find registered sensors with no message within ``max_inactivity`` before ``report_date``."""
    activity = (
        bronze.before(report_date)
        .readings.groupBy("sensor_id")
        .agg(F.count("*").alias("reading_count"), F.max("ts_utc").alias("last_seen"))
    )
    never_seen = F.isnull("last_seen")
    return (
        bronze.sensors.join(activity, "sensor_id", "left")
        .filter(
            never_seen
            | (F.col("last_seen") < timestamp_ntz_lit(report_date - max_inactivity))
        )
        .select(
            "sensor_id",
            "equipment_id",
            F.when(never_seen, "never").otherwise("quiet").alias("status"),
            F.coalesce("reading_count", F.lit(0)).alias("reading_count"),
            "last_seen",
        )
    )


def find_stuck_runs(readings: DataFrame, min_length: int = 5) -> DataFrame:
    """Find maximal runs of consecutive finite readings with identical values for each sensor."""
    finite_readings = readings.filter(is_finite(*METRICS)).drop("type_msg")
    series = Series.of(finite_readings, ["sensor_id"], ["ts_utc", "id"], lookback=1)
    values = F.struct(*METRICS)
    is_repeat = values.eqNullSafe(F.lag(values).over(series.window))
    run_start = F.when(~F.col("repeats"), F.struct("id", "ts_utc"))
    # A run's first row only serves as its key, so the many single-row runs are never aggregated.
    with_run_start = (
        series.look_back({"repeats": is_repeat})
        .running_last("first", run_start)
        .frame()
    )
    runs = (
        with_run_start.filter("repeats")
        .groupBy("sensor_id", F.col("first.id").alias("first_id"), *METRICS)
        .agg(
            F.min("first.ts_utc").alias("started_at"),
            F.max("ts_utc").alias("ended_at"),
            (F.count("*") + 1).alias("reading_count"),
        )
    )
    long_runs = runs.filter(F.col("reading_count") >= min_length)
    return long_runs.select(
        "sensor_id", "first_id", "started_at", "ended_at", "reading_count", *METRICS
    )
