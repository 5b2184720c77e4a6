"""Per-sensor multivariate anomaly detection on temperature and vibration."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.clock import timestamp_ntz_lit
from faultlake.functions.messages import METRICS, is_finite
from faultlake.models.baselines import sensor_baselines
from faultlake.operators.joins import lookup

MIN_TRAINING_ROWS = 20
MAX_CORRELATION = 0.999
# 99.9th percentile of chi-squared with two degrees of freedom: a 0.1% false positive rate.
ANOMALY_THRESHOLD = 13.8


def mahalanobis_scores(readings: DataFrame, train_before: date) -> DataFrame:
    """Score held-out readings by squared Mahalanobis distance from their sensor's training data.

    The score is null if the training readings are too few, constant, or so highly correlated that
    their covariance matrix is near-singular.
    """
    finite_readings = readings.filter(is_finite(*METRICS))
    is_training = F.col("ts_utc") < timestamp_ntz_lit(train_before)
    correlation = F.try_divide(
        "covariance", F.col("sd_temperature") * F.col("sd_vibration")
    )
    models = sensor_baselines(
        finite_readings.filter(is_training), F.covar_samp(*METRICS).alias("covariance")
    )
    models = models.withColumn("correlation", correlation).filter(
        (F.col("messages") >= MIN_TRAINING_ROWS)
        & (F.abs("correlation") < MAX_CORRELATION)
    )

    temp_z, vib_z = (
        (F.col(name) - F.col(f"avg_{name}")) / F.col(f"sd_{name}") for name in METRICS
    )
    rho = F.col("correlation")
    # The sum-of-squares form guarantees a non-negative score.
    score = temp_z**2 + (vib_z - rho * temp_z) ** 2 / (1 - rho**2)
    return (
        lookup(finite_readings.filter(~is_training), models, ["sensor_id"], "left")
        .select("id", "sensor_id", "ts_utc", score.alias("score"))
        .withColumn("is_anomaly", F.col("score") > ANOMALY_THRESHOLD)
    )
