"""Configuration of a run's input and output locations."""

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from faultlake.errors import SettingsError
from faultlake.sources.dataset import stream_table
from faultlake.sources.deliveries import Deliveries, read_log_lines
from faultlake.storage.arrivals import build_file_stream_reader
from faultlake.storage.database import Database
from faultlake.storage.scratch import scratch_path
from faultlake.warehouse import Warehouse


@dataclass(frozen=True)
class Settings:
    """Input and output locations for a run.

    Attributes:
        data_dir: Directory with landed deliveries and the bronze rows of earlier loads.
        landing_dir: Directory of raw delivery files, read instead of those in ``data_dir``.
        warehouse_dir: Directory where tables are written.
        database: Optional database that stores the five bronze, silver and gold tables.
    """

    data_dir: str | None = None
    landing_dir: str | None = None
    warehouse_dir: str | None = None
    database: Database | None = None

    @classmethod
    def from_environment(cls, environ: Mapping[str, str] = os.environ) -> "Settings":
        """Read settings from the ``FAULTLAKE_*`` environment variables."""
        return cls(
            data_dir=environ.get("FAULTLAKE_DATA_DIR"),
            landing_dir=environ.get("FAULTLAKE_LANDING_DIR"),
            warehouse_dir=environ.get("FAULTLAKE_WAREHOUSE_DIR"),
            database=Database.from_environment(environ),
        )

    @classmethod
    def temporary(cls, spark: SparkSession, data_dir: str) -> "Settings":
        """Create settings for ``data_dir`` with a warehouse that is deleted on application exit."""
        return cls(data_dir=data_dir, warehouse_dir=scratch_path(spark, "warehouse"))

    def require(self, name: str) -> str:
        """Return the named directory setting, or raise :class:`SettingsError` if it is unset."""
        path = getattr(self, name)
        if not path:
            raise SettingsError(
                f"give --{name.replace('_', '-')} or FAULTLAKE_{name.upper()}"
            )
        return path

    def deliveries(self, spark: SparkSession) -> Deliveries:
        """Return the deliveries to load."""
        if self.data_dir and not self.landing_dir:
            return Deliveries.open(spark, self.data_dir)
        return Deliveries.from_files(spark, self.require("landing_dir"))

    def arriving_lines(self, spark: SparkSession) -> DataFrame:
        """Read the delivered log lines as a stream. A log file must be complete when it appears."""
        if self.data_dir and not self.landing_dir:
            return stream_table(spark, self.data_dir, "log_lines")
        return read_log_lines(
            build_file_stream_reader(spark), self.require("landing_dir")
        )

    def arriving_readings(self, spark: SparkSession) -> DataFrame:
        """Read the warehouse's readings as a stream."""
        return self.warehouse(spark).arriving_readings()

    def warehouse(self, spark: SparkSession) -> Warehouse:
        """Return the configured warehouse."""
        archive_dir = None if self.database else self.data_dir
        return Warehouse(
            spark, self.require("warehouse_dir"), archive_dir, self.database
        )
