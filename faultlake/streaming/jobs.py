"""Registry of streaming jobs by name, with their sources and target tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from faultlake.settings import Settings
from faultlake.storage.catalog import GOLD, READINGS, SILVER
from faultlake.storage.definition import Definition
from faultlake.streaming import alarms, layers, monitors
from faultlake.streaming.runner import StreamJob
from faultlake.warehouse import Warehouse


@dataclass(frozen=True)
class StreamSpec:
    """A streaming job's ``source``, ``build`` function and ``target`` table."""

    source: Callable[[Settings, SparkSession], DataFrame]
    build: Callable[[DataFrame, Warehouse], StreamJob]
    target: Definition

    def job(self, spark: SparkSession, settings: Settings) -> StreamJob:
        """Build the job for the input and warehouse configured in ``settings``."""
        return self.build(self.source(settings, spark), settings.warehouse(spark))


_LINES = Settings.arriving_lines
_BRONZE = Settings.arriving_readings

STREAMS = {
    "log_ingest": StreamSpec(_LINES, layers.log_ingest, READINGS),
    "hourly_levels": StreamSpec(_LINES, monitors.hourly_levels, monitors.HOURLY_LEVELS),
    "silver_failures": StreamSpec(_BRONZE, layers.silver_failures, SILVER),
    "gold_summary": StreamSpec(_BRONZE, layers.gold_summary, GOLD),
    "sensor_status": StreamSpec(
        _BRONZE, monitors.sensor_status, monitors.SENSOR_STATUS
    ),
    "alarm_floods": StreamSpec(_BRONZE, alarms.alarm_floods, alarms.FLOODS),
    "chattering_sensors": StreamSpec(
        _BRONZE, alarms.chattering_sensors, alarms.SENSOR_BURSTS
    ),
    "warning_escalation": StreamSpec(
        _BRONZE, alarms.warning_escalations, alarms.ESCALATIONS
    ),
}
