"""Readers for the six read-only Parquet input tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faultlake.storage.arrivals import build_file_stream_reader
from faultlake.storage.catalog import EQUIPMENT, READINGS, SENSORS
from faultlake.storage.folders import Folder

SCHEMAS = {
    "landing_files": "file_id bigint, folder string, file_name string, landed_at timestamp_ntz,"
    " file_text string",
    "log_lines": "file_id bigint, received_at timestamp_ntz, raw_line string",
    "bronze_readings": READINGS.ddl,
    "bronze_sensors": SENSORS.ddl,
    "bronze_equipment": EQUIPMENT.ddl,
    "overhauls": "overhaul_id bigint, equipment_id bigint, started_at timestamp_ntz,"
    " ended_at timestamp_ntz, cause string",
}
# Not every fleet has maintenance records.
_OPTIONAL_TABLES = {"overhauls"}

# The stored readings are complete up to this date. Jobs that need a cutoff take it as an argument.
REPORT_DATE = date(2025, 1, 1)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = table_path(data_dir, name)
    paths = (
        [] if name in _OPTIONAL_TABLES and not Folder(spark, path).exists() else [path]
    )
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema."""
    # The file stream source only accepts a single file through a glob, hence the braces.
    return (
        build_file_stream_reader(spark)
        .schema(SCHEMAS[name])
        .parquet(table_path(data_dir, f"{{{name}}}"))
    )
