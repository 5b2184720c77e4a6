"""Exact statistics of temperature and vibration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.functions.messages import METRICS, is_finite
from faultlake.functions.statistics import sample_deviation
from faultlake.operators.series import Series
from faultlake.sources.bronze import Bronze
from faultlake.storage.scratch import snapshot


def unpivot_finite_metrics(readings: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot readings into ``metric`` and ``value`` rows, keeping only finite values."""
    return readings.unpivot(list(id_cols), list(METRICS), "metric", "value").filter(
        is_finite("value")
    )


def compute_sensor_profiles(readings: DataFrame) -> DataFrame:
    """Compute the min, max, mean and standard deviation of finite readings by sensor and level."""
    all_finite = is_finite(*METRICS)
    agg_funcs = {"min": F.min, "max": F.max, "avg": F.avg, "sd": sample_deviation}
    return readings.groupBy("sensor_id", "type_msg").agg(
        F.count("*").alias("reading_count"),
        F.count_if(all_finite).alias("finite_count"),
        *(
            agg_func(F.when(all_finite, F.col(metric))).alias(f"{name}_{metric}")
            for metric in METRICS
            for name, agg_func in agg_funcs.items()
        ),
    )


def compute_failure_percentiles(
    bronze: Bronze, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of failure readings per equipment.

    Spark's ``percentile`` holds all of a group's values in one task's memory. To avoid that, this
    assigns row numbers in value order and selects only the rows adjacent to each percentile.
    """
    key_cols = ["equipment_id", "metric"]
    # The tie-breaker allows a long run of equal values to be split across tasks.
    failures = bronze.failures().withColumn("tie_break", F.hash("sensor_id", "ts_utc"))
    values = snapshot(unpivot_finite_metrics(failures, ["equipment_id", "tie_break"]))
    series = Series.of(values, key_cols, ["value", "tie_break"])
    numbered = series.running_sum("number", F.lit(1), total="value_count").frame()

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("number") == position + 1, F.col("value"))).cast(
            "double"
        )

    def interpolate_percentile(percent: int) -> Column:
        position = (F.col("value_count") - 1) * percent / 100
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return (lower + (upper - lower) * (position - F.floor(position))).alias(
            f"p{percent}"
        )

    return numbered.groupBy(*key_cols, "value_count").agg(
        *map(interpolate_percentile, percents)
    )


def detect_vibration_anomalies(
    readings: DataFrame, baseline_rows: int = 20, z_threshold: float = 4.0
) -> DataFrame:
    """Return vibration readings whose absolute rolling z-score exceeds ``z_threshold``.

    The baseline is the sensor's previous ``baseline_rows`` finite readings.
    """
    finite_readings = readings.filter(is_finite("vibration")).select(
        "id", "sensor_id", "ts_utc", "vibration"
    )
    series = Series.of(
        finite_readings, ["sensor_id"], ["ts_utc", "id"], lookback=baseline_rows
    )
    baseline_window = series.window.rowsBetween(-baseline_rows, -1)
    with_baseline = series.look_back(
        {
            "oldest": F.lag("vibration", baseline_rows).over(series.window),
            "baseline_mean": F.avg("vibration").over(baseline_window),
            "baseline_sd": F.stddev_samp("vibration").over(baseline_window),
        }
    )
    z_score = F.try_divide(F.col("vibration") - F.col("baseline_mean"), "baseline_sd")
    scored = with_baseline.frame().withColumn("z_score", z_score)
    return scored.filter(
        F.col("oldest").isNotNull() & (F.abs("z_score") > z_threshold)
    ).drop("oldest")
