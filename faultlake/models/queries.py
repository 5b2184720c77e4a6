"""Queries that fit and apply each model on a data directory.

The last quarter of the stored readings is held out so predictions can be compared with outcomes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faultlake.models import (
    anomalies,
    condition,
    drift,
    failure_modes,
    families,
    forecast,
    imputation,
    lifetimes,
    severity,
)
from faultlake.sources.bronze import Bronze
from faultlake.sources.dataset import REPORT_DATE, read_table

TRAIN_BEFORE = date(2024, 10, 1)
FIRST_PLANNED_WEEK = date(2024, 10, 7)
PLANNED_WEEKS = 12


def severity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out reading is an error from its values alone."""
    return severity.predict_error_probabilities(
        read_table(spark, data_dir, "bronze_readings"), TRAIN_BEFORE
    )


def joint_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a joint temperature and vibration anomaly score for each held-out reading."""
    readings = read_table(spark, data_dir, "bronze_readings")
    return anomalies.mahalanobis_scores(readings, TRAIN_BEFORE)


def vibration_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vibration for each log line, including those where the sensor reported ``err``."""
    lines = read_table(spark, data_dir, "log_lines")
    return imputation.predict_vibrations(
        lines, read_table(spark, data_dir, "bronze_readings")
    )


def vibration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each sensor's vibration trend up to the report date."""
    return drift.fit_vibration_trends(Bronze.open(spark, data_dir), REPORT_DATE).drop(
        "first_day"
    )


def sensor_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into five clusters by their mean readings and error rate."""
    return families.cluster_sensors(read_table(spark, data_dir, "bronze_readings"))


def next_week_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each equipment's failure probability for each week of the planning horizon."""
    return condition.failure_risks(
        Bronze.open(spark, data_dir), FIRST_PLANNED_WEEK, PLANNED_WEEKS
    )


def weekly_failure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's forecast and actual failures for each week of the planning horizon."""
    bronze = Bronze.open(spark, data_dir)
    return forecast.weekly_forecasts(bronze, FIRST_PLANNED_WEEK, PLANNED_WEEKS)


def remaining_useful_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days until each piece of equipment needs an overhaul."""
    overhauls = read_table(spark, data_dir, "overhauls")
    return condition.estimate_remaining_life(
        Bronze.open(spark, data_dir), overhauls, REPORT_DATE
    )


def group_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's survival probability by days since the last breakdown."""
    return lifetimes.fit_survival_curves(Bronze.open(spark, data_dir), REPORT_DATE)


def group_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to each group's times between breakdowns."""
    return lifetimes.fit_weibull(Bronze.open(spark, data_dir), REPORT_DATE)


def equipment_breakdown_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each equipment's breakdown rate as worsening, improving or steady."""
    return lifetimes.breakdown_trends(Bronze.open(spark, data_dir), REPORT_DATE)


def failure_mode_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recurring failure modes, each with a description and summary statistics."""
    return failure_modes.describe_modes(
        failure_modes.cluster_episodes(Bronze.open(spark, data_dir))
    )
