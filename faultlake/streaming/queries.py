"""Run each streaming job over a data directory until all available input is processed.

Every function writes to a temporary warehouse and returns the job's target table.
"""

from pyspark.sql import DataFrame, SparkSession

from faultlake.settings import Settings
from faultlake.streaming.jobs import STREAMS, StreamSpec


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated bronze readings ingested from incoming log lines."""
    return _run_stream_and_read_target(spark, data_dir, STREAMS["log_ingest"])


def stream_silver_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table built from incoming readings."""
    return _run_stream_and_read_target(spark, data_dir, STREAMS["silver_failures"])


def stream_gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table, updated incrementally from incoming readings."""
    return _run_stream_and_read_target(spark, data_dir, STREAMS["gold_summary"])


def stream_hourly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of errors, warnings, other levels and late lines in the live log."""
    return _run_stream_and_read_target(spark, data_dir, STREAMS["hourly_levels"]).drop(
        "last_batch"
    )


def stream_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest message and running counts."""
    return _run_stream_and_read_target(spark, data_dir, STREAMS["sensor_status"])


def stream_alarm_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-minute windows in which a piece of equipment sent more than 10 messages."""
    return _run_stream_and_read_target(spark, data_dir, STREAMS["alarm_floods"])


def stream_chattering_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bursts in which a sensor sent messages in quick succession."""
    return _run_stream_and_read_target(spark, data_dir, STREAMS["chattering_sensors"])


def stream_warning_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warning with its sensor's next error within an hour, if any."""
    return _run_stream_and_read_target(spark, data_dir, STREAMS["warning_escalation"])


def _run_stream_and_read_target(
    spark: SparkSession, data_dir: str, stream: StreamSpec
) -> DataFrame:
    job = stream.job(spark, Settings.temporary(spark, data_dir))
    job.catch_up()
    return job.warehouse.table(stream.target).read()
