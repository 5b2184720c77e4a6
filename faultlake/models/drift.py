"""Per-sensor vibration trends, which indicate wear or calibration drift."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.functions.clock import DAY, elapsed, timestamp_ntz_lit
from faultlake.functions.messages import is_finite
from faultlake.functions.statistics import is_constant
from faultlake.sources.bronze import Bronze

MIN_READINGS = 10
# A slope within this many standard errors of zero is treated as noise.
_MIN_T_STATISTIC = 3


def fit_vibration_trends(bronze: Bronze, report_date: date) -> DataFrame:
    """Fit a least-squares line to each sensor's vibration and evaluate it at ``report_date``.

    ``first_day`` is the time of the sensor's first reading, in days from the report date.
    """
    vibration, day = F.col("vibration"), F.col("day")
    is_flat = is_constant(vibration)
    return (
        bronze.as_of(report_date)
        .readings.filter(is_finite("vibration"))
        .withColumn("day", elapsed(timestamp_ntz_lit(report_date), "ts_utc", DAY))
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.when(is_flat, 0.0)
            .otherwise(F.regr_slope(vibration, day))
            .alias("slope_per_day"),
            F.regr_intercept(vibration, day).alias("fitted_vibration"),
            F.when(~is_flat, F.regr_r2(vibration, day)).alias("r_squared"),
            F.min(day).alias("first_day"),
            is_constant("ts_utc").alias("at_one_time"),
        )
        .filter((F.col("reading_count") >= MIN_READINGS) & ~F.col("at_one_time"))
        .drop("at_one_time")
    )


def shrink_slope(slope: Column, r_squared: Column, count: Column) -> Column:
    """Shrink a fitted slope towards 0 as its t-statistic falls; return 0 if not significant."""
    noise_to_signal = F.try_divide(
        _MIN_T_STATISTIC**2 * (1 - r_squared), r_squared * (count - 2)
    )
    is_significant = (count >= MIN_READINGS) & (r_squared > 0) & (noise_to_signal < 1)
    return F.when(
        is_significant, F.zeroifnull(slope) * (1 - noise_to_signal)
    ).otherwise(0.0)
