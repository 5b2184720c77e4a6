"""Queries for inspecting the deliveries in a data directory before they are loaded."""

from pyspark.sql import DataFrame, SparkSession

from faultlake.sources.deliveries import EQUIPMENT_LIST, SENSOR_MAP, Deliveries
from faultlake.sources.logs import readable_lines
from faultlake.storage.catalog import READINGS


def input_file_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each folder has exactly one equipment list, one sensor map and one log."""
    return Deliveries.open(spark, data_dir).inventory()


def equipment_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every equipment list, flagging invalid records and files."""
    return Deliveries.open(spark, data_dir).all_records(EQUIPMENT_LIST)


def sensor_map_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every sensor map, flagging invalid records and files."""
    return Deliveries.open(spark, data_dir).all_records(SENSOR_MAP)


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parsable log line as a typed message."""
    messages = readable_lines(Deliveries.open(spark, data_dir).lines)
    return messages.select("file_id", *READINGS.columns)
