"""Access to all warehouse tables written by the jobs, under one root directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from faultlake.errors import SettingsError
from faultlake.session import run_concurrently
from faultlake.sources.bronze import Bronze
from faultlake.sources.dataset import stream_table, table_path
from faultlake.storage.catalog import EQUIPMENT, GOLD, READINGS, SENSORS, SILVER
from faultlake.storage.database import Database, DatabaseTable
from faultlake.storage.definition import Definition
from faultlake.storage.folders import Folder
from faultlake.storage.parquet import ArchivedTable, Journal, ParquetTable
from faultlake.storage.scratch import scratch_path

Table = ParquetTable | DatabaseTable


class Warehouse:
    """The bronze, silver and gold tables, plus storage for quarantines, reports and stream state.

    With ``archive_dir``, the bronze tables extend the archived tables in that directory. With
    ``database``, the five layer tables are stored there and all other tables under ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        archive_dir: str | None = None,
        database: Database | None = None,
    ):
        if archive_dir and database:
            raise SettingsError(
                "tables in a database cannot continue a Parquet archive"
            )
        self.spark = spark
        self.root = root
        self.archive_dir = archive_dir
        self.database = database

        def build_layer_table(
            definition: Definition, archive_name: str | None = None
        ) -> Table:
            if database:
                return DatabaseTable(spark, database, definition)
            if archive_dir and archive_name:
                archive_path = table_path(archive_dir, archive_name)
                return ArchivedTable(
                    spark, root, definition, archive_path, definition is EQUIPMENT
                )
            return self.table(definition)

        self.equipment = build_layer_table(EQUIPMENT, "bronze_equipment")
        self.sensors = build_layer_table(SENSORS, "bronze_sensors")
        self.readings = build_layer_table(READINGS, "bronze_readings")
        self.silver = build_layer_table(SILVER)
        self.gold = build_layer_table(GOLD)

    @classmethod
    def temporary(
        cls,
        spark: SparkSession,
        archive_dir: str | None = None,
        database: Database | None = None,
    ) -> "Warehouse":
        """Create a warehouse in the shared scratch directory, deleted on application exit."""
        return cls(spark, scratch_path(spark, "warehouse"), archive_dir, database)

    @property
    def layers(self) -> list[Table]:
        """The five layer tables, in load order."""
        return [self.equipment, self.sensors, self.readings, self.silver, self.gold]

    @property
    def checkpoints(self) -> str:
        """The directory for streaming checkpoints, stored alongside the tables they track."""
        return f"{self.root}/checkpoints"

    def create_layers(self) -> None:
        """Create any missing layer tables."""
        if self.database:
            # Run sequentially, because creating a table also creates its shared database schema.
            for table in self.layers:
                table.create()
        else:
            run_concurrently(self.spark, *(table.create for table in self.layers))

    def compact(self, updated_tables: Iterable[Definition] = ()) -> None:
        """Compact readings and silver, and merge pending changes into gold and ``updated_tables``.

        Readings are skipped once a stream has run, as it would treat compacted files as new input.
        """
        for definition in (GOLD, *updated_tables):
            self.table(definition).settle()
        self.table(SILVER).compact()
        if not self.is_streamed():
            self.table(READINGS).compact()

    def is_streamed(self) -> bool:
        """Return whether any stream has run on this warehouse."""
        return Folder(self.spark, self.checkpoints).has_data()

    def table(self, definition: Definition) -> ParquetTable:
        """Return a Parquet table under the warehouse root."""
        return ParquetTable(self.spark, self.root, definition)

    def journal(self, definition: Definition) -> Journal:
        """Return a per-batch table under the warehouse root."""
        return Journal(self.spark, self.root, definition)

    def bronze(self) -> Bronze:
        """Read the current contents of the bronze tables."""
        return Bronze(self.readings.read(), self.sensors.read(), self.equipment.read())

    def arriving_readings(self) -> DataFrame:
        """Return a streaming DataFrame of existing readings and any appended later."""
        if self.database:
            raise SettingsError("readings in a database cannot be followed as a stream")
        readings_df = self.readings.stream()
        if not self.archive_dir:
            return readings_df
        return stream_table(self.spark, self.archive_dir, "bronze_readings").union(
            readings_df
        )

    def register_views(self) -> None:
        """Register the layer tables as temporary views, such as ``bronze_equipment``."""
        for table in self.layers:
            table.read().createOrReplaceTempView(
                table.definition.name.replace(".", "_")
            )
