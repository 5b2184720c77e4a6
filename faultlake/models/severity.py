"""Classify readings as errors or warnings to detect messages whose log level may be wrong."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.functions.clock import timestamp_ntz_lit
from faultlake.functions.messages import METRICS, has_known_level, is_error, is_finite
from faultlake.models.baselines import (
    sensor_baselines,
    temperature_z_score,
    vibration_relative_deviation,
)
from faultlake.models.regression import fit_logistic_regression
from faultlake.operators.joins import lookup

# Pseudocounts that smooth each sensor's error odds.
_PRIOR_ERRORS, _PRIOR_WARNINGS = 2, 5


def predict_error_probabilities(readings: DataFrame, train_before: date) -> DataFrame:
    """Train on finite readings before ``train_before`` and predict ``p_error`` for those from then on."""
    valid_df = readings.filter(has_known_level() & is_finite(*METRICS))
    is_train = F.col("ts_utc") < timestamp_ntz_lit(train_before)
    baselines = sensor_baselines(valid_df.filter(is_train))

    def with_features(df: DataFrame, sensor_log_odds: Column) -> DataFrame:
        return lookup(df, baselines, ["sensor_id"], "left").withColumns(
            {
                "heat": temperature_z_score(),
                "shake": vibration_relative_deviation(),
                "habit": sensor_log_odds,
            }
        )

    # Leave each training row's own label out of its sensor's odds to avoid target leakage.
    label = is_error().cast("int")
    train_df = with_features(valid_df.filter(is_train), _log_odds(label, 1 - label))
    temp_z, vibration_dev, log_odds = map(F.col, ("heat", "shake", "habit"))
    p_error = fit_logistic_regression(
        train_df,
        [temp_z, vibration_dev, log_odds],
        is_error(),
        untrained=temp_z + log_odds,
    )
    scoring_df = with_features(
        valid_df.filter(~is_train), _log_odds(F.lit(0), F.lit(0))
    )
    return scoring_df.select(
        "id", "sensor_id", is_error().alias("is_error"), p_error.alias("p_error")
    )


def _log_odds(excluded_errors: Column, excluded_warnings: Column) -> Column:
    errors = F.zeroifnull("errors") - excluded_errors
    warnings = F.zeroifnull(F.col("messages") - F.col("errors")) - excluded_warnings
    return F.log((errors + _PRIOR_ERRORS) / (warnings + _PRIOR_WARNINGS))
