"""Reliability queries over the bronze tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from faultlake.analytics import (
    alarm_limits,
    cofailure,
    daily_series,
    episodes,
    precursors,
    propagation,
    readings,
    sketches,
    totals,
)
from faultlake.sources.bronze import Bronze
from faultlake.sources.dataset import REPORT_DATE, read_table
from faultlake.warehouse import Warehouse


def failure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure totals for drilling down from fleet to group, equipment and month."""
    return totals.compute_failure_rollup(Bronze.open(spark, data_dir))


def daily_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily failures per group, with a 7-day moving average and running total."""
    return totals.compute_daily_trend(Bronze.open(spark, data_dir), REPORT_DATE)


def group_average_all_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's average failures per asset, with and without healthy equipment."""
    return totals.compute_group_averages(Bronze.open(spark, data_dir))


def equipment_failure_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank equipment by failure count and flag the top assets that account for 80% of failures."""
    return totals.compute_failure_pareto(Bronze.open(spark, data_dir))


def monthly_equipment_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank equipment within each group and month, including the previous month's rank."""
    return totals.compute_monthly_ranks(Bronze.open(spark, data_dir))


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise error bursts into episodes so that each breakdown counts once."""
    return episodes.compute_episode_details(Bronze.open(spark, data_dir))


def equipment_mtbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean time between failures (MTBF) per equipment, measured between episodes."""
    return episodes.compute_time_between_failures(
        Bronze.open(spark, data_dir), REPORT_DATE
    )


def equipment_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly downtime minutes and availability per equipment."""
    return episodes.compute_monthly_availability(
        Bronze.open(spark, data_dir), REPORT_DATE
    )


def warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each error with the lead time from its sensor's previous warning."""
    return precursors.compute_lead_times(read_table(spark, data_dir, "bronze_readings"))


def warning_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often an error follows a sensor's warning within a day, to find nuisance alarms."""
    return precursors.compute_warning_precision(
        read_table(spark, data_dir, "bronze_readings")
    )


def pre_failure_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the warnings in the 24 hours before each failure episode."""
    return precursors.summarize_pre_episode_warnings(Bronze.open(spark, data_dir))


def sensor_reading_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature and vibration statistics by sensor and message level."""
    return readings.compute_sensor_profiles(
        read_table(spark, data_dir, "bronze_readings")
    )


def sensor_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's daily mean temperature and vibration, with gaps interpolated."""
    return daily_series.build_daily_series(Bronze.open(spark, data_dir), REPORT_DATE)


def equipment_failure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of temperature and vibration at failure per equipment."""
    return readings.compute_failure_percentiles(Bronze.open(spark, data_dir))


def rolling_vibration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vibration readings that deviate sharply from their sensor's rolling baseline."""
    return readings.detect_vibration_anomalies(
        read_table(spark, data_dir, "bronze_readings")
    )


def sensor_clipped_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's vibration alarm limit, sigma clipped so outliers do not inflate it."""
    return alarm_limits.compute_sigma_clipped_limits(
        read_table(spark, data_dir, "bronze_readings")
    )


def approx_failing_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct failing sensors at four grains from stored monthly sketches."""
    failures = Bronze.open(spark, data_dir).failures()
    stored_sketches = sketches.store_sensor_sketches(
        failures, Warehouse.temporary(spark)
    )
    return sketches.estimate_failing_sensors(stored_sketches)


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reading quantiles by group and message level, as a basis for alarm limits."""
    return sketches.estimate_reading_quantiles(Bronze.open(spark, data_dir))


def approx_noisiest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's heavy-hitter sensors with their estimated message counts."""
    return sketches.find_noisiest_sensors(
        read_table(spark, data_dir, "bronze_readings")
    )


def sensor_cofailure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor pairs on the same equipment that repeatedly fail together."""
    return cofailure.find_cofailing_sensor_pairs(Bronze.open(spark, data_dir))


def cofailure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster equipment that fails together, for planning joint inspections."""
    return cofailure.cluster_cofailing_equipment(Bronze.open(spark, data_dir))


def frequent_failure_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two to four sensors that fail in the same hour."""
    return cofailure.mine_frequent_sensor_sets(Bronze.open(spark, data_dir))


def failure_propagation_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find equipment pairs where one's failure episodes repeatedly follow the other's."""
    return propagation.links(Bronze.open(spark, data_dir))


def failure_origin_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score equipment in the propagation graph as failure origins using PageRank."""
    return propagation.compute_origin_scores(Bronze.open(spark, data_dir))


def failure_cascade_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equipment reachable from each group's worst asset in the propagation graph."""
    return propagation.trace_failure_cascades(Bronze.open(spark, data_dir))
