"""Per-sensor baseline statistics and the deviation of readings from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.functions.messages import METRICS, is_error
from faultlake.functions.statistics import clamp, sample_deviation
from faultlake.storage.scratch import snapshot

# Deviations are clamped to these limits so that an outlier cannot dominate a fit.
_MAX_Z_SCORE = 4.0
_MAX_RELATIVE_DEVIATION = 0.4


def sensor_baselines(finite_readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each sensor's message and error counts, and metric means and standard deviations."""
    return snapshot(
        finite_readings.groupBy("sensor_id").agg(
            F.count("*").alias("messages"),
            F.count_if(is_error()).alias("errors"),
            *(F.avg(metric).alias(f"avg_{metric}") for metric in METRICS),
            *(sample_deviation(metric).alias(f"sd_{metric}") for metric in METRICS),
            *extra_aggs,
        )
    )


def temperature_z_score() -> Column:
    """Return the clamped per-sensor temperature z-score, or 0 without a baseline."""
    return _scaled_deviation("temperature", F.col("sd_temperature"), _MAX_Z_SCORE)


def vibration_relative_deviation() -> Column:
    """Return vibration's clamped relative deviation from the sensor mean; 0 without a baseline."""
    return _scaled_deviation("vibration", vibration_scale(), _MAX_RELATIVE_DEVIATION)


def vibration_scale() -> Column:
    """Return the denominator of :func:`vibration_relative_deviation`.

    The absolute mean is used because vibration varies in proportion to its mean.
    """
    return F.abs("avg_vibration")


def _scaled_deviation(metric: str, scale: Column, limit: float) -> Column:
    deviation = F.try_divide(F.col(metric) - F.col(f"avg_{metric}"), scale)
    return clamp(F.nanvl(F.coalesce(deviation, F.lit(0.0)), F.lit(0.0)), -limit, limit)
