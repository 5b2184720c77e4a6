"""Clustering of sensors with similar behaviour, so that they can share alarm settings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.messages import METRICS, is_finite
from faultlake.models.baselines import sensor_baselines
from faultlake.operators.kmeans import k_means, standardise_features

MIN_READINGS = 10
FEATURE_COLUMNS = ("avg_temperature", "avg_vibration", "error_share")


def cluster_sensors(readings: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster sensors with k-means on their mean readings and error rate."""
    profiles = (
        sensor_baselines(readings.filter(is_finite(*METRICS)))
        .filter(F.col("messages") >= MIN_READINGS)
        .withColumn("error_share", F.col("errors") / F.col("messages"))
        .select("sensor_id", *FEATURE_COLUMNS)
    )
    points, features = standardise_features(profiles, FEATURE_COLUMNS)
    return k_means(
        points, features, num_clusters, ["avg_temperature", "sensor_id"]
    ).drop(*features)
