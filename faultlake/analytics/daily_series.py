"""Resample irregular sensor readings into a gap-filled daily series for charts and models."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlake.functions.clock import day_of
from faultlake.functions.messages import METRICS, is_finite
from faultlake.sources.bronze import Bronze


def build_daily_series(bronze: Bronze, report_date: date) -> DataFrame:
    """Return each sensor's daily means from its first finite reading to its last.

    Missing days are linearly interpolated, with the gap length in ``gap_days``. Readings are
    aggregated by day first, so each window partition holds at most one row per day.
    """
    finite_readings = bronze.as_of(report_date).readings.filter(is_finite(*METRICS))
    daily_means = finite_readings.groupBy(
        "sensor_id", day_of("ts_utc").alias("day")
    ).agg(
        F.count("*").alias("readings"),
        *(F.avg(metric).alias(metric) for metric in METRICS),
    )
    next_row = F.lead(F.struct("day", *METRICS)).over(
        Window.partitionBy("sensor_id").orderBy("day")
    )
    days_to_next = F.coalesce(F.date_diff("next.day", "day"), F.lit(1))
    offset = F.col("step")
    gap_filled = daily_means.withColumn("next", next_row).withColumn(
        "step", F.explode(F.sequence(F.lit(0), days_to_next - 1))
    )
    deltas = {
        metric: F.zeroifnull(F.col("next")[metric] - F.col(metric))
        for metric in METRICS
    }
    return gap_filled.select(
        "sensor_id",
        F.date_add("day", offset).alias("reading_date"),
        F.when(offset == 0, F.col("readings")).otherwise(0).alias("reading_count"),
        *(
            (F.col(metric) + deltas[metric] * offset / days_to_next).alias(metric)
            for metric in METRICS
        ),
        F.when(offset == 0, 0).otherwise(days_to_next - 1).alias("gap_days"),
    )
