"""Vibration imputation for log lines that report ``err``, so their failures can be kept."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.clock import DAY, elapsed, timestamp_ntz_lit
from faultlake.functions.messages import METRICS, has_known_level, is_error, is_finite
from faultlake.functions.statistics import clamp
from faultlake.models.baselines import (
    sensor_baselines,
    temperature_z_score,
    vibration_relative_deviation,
    vibration_scale,
)
from faultlake.models.drift import shrink_slope
from faultlake.models.regression import fit_linear_regression
from faultlake.operators.joins import lookup
from faultlake.sources.bronze import FIRST_PLAUSIBLE_DAY
from faultlake.sources.logs import VIBRATION_ERR, is_readable, parse_lines


def predict_vibrations(lines: DataFrame, readings: DataFrame) -> DataFrame:
    """Train on ``readings`` and return ``predicted_vibration`` for lines with a finite temperature.

    The estimate is the sensor's mean, plus its drift, plus fleet-wide effects of temperature and
    error status. Valid lines are also scored so that accuracy can be evaluated.
    """
    day = elapsed(timestamp_ntz_lit(FIRST_PLAUSIBLE_DAY), "ts_utc", DAY)
    day = F.when(day >= 0, day)
    vibration = F.col("vibration")
    training = readings.filter(is_finite(*METRICS)).withColumn("day", day)
    slope = F.regr_slope(vibration, "day")
    r_squared = F.regr_r2(vibration, "day")
    baselines = sensor_baselines(
        training,
        shrink_slope(slope, r_squared, F.count("day")).alias("drift"),
        F.avg("day").alias("middle_day"),
        (F.max("day") - F.min("day")).alias("days_seen"),
    )
    fleet_mean = F.sum(F.col("avg_vibration") * F.col("messages")) / F.sum("messages")
    fleet_mean = baselines.agg(fleet_mean).first()[0] or 0.0

    centred_error_flag = is_error().cast("int") - F.col("errors") / F.col("messages")
    features = [
        temperature_z_score(),
        F.when(has_known_level(), centred_error_flag).otherwise(0.0),
    ]
    predicted_deviation = fit_linear_regression(
        lookup(training, baselines, ["sensor_id"]),
        features,
        vibration_relative_deviation(),
    )

    # Limit extrapolation to the length of the observed period to guard against bad timestamps.
    day_offset = clamp(
        day - F.col("middle_day"), -F.col("days_seen"), F.col("days_seen")
    )
    trend_level = F.col("avg_vibration") + F.zeroifnull(F.col("drift") * day_offset)
    estimate = F.coalesce(
        trend_level + vibration_scale() * predicted_deviation, F.lit(fleet_mean)
    )

    lines_to_score = parse_lines(lines).filter(
        (is_readable() | (F.col("reason") == VIBRATION_ERR)) & is_finite("temperature")
    )
    return lookup(lines_to_score, baselines, ["sensor_id"], "left").select(
        "id", "sensor_id", "type_msg", *METRICS, estimate.alias("predicted_vibration")
    )
