"""The bronze readings, sensors and equipment, and the failures derived from them."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlake.functions.clock import timestamp_ntz_lit
from faultlake.functions.messages import is_error
from faultlake.operators.joins import lookup
from faultlake.operators.sizing import fits_broadcast
from faultlake.sources.dataset import read_table
from faultlake.storage.catalog import SILVER

UNKNOWN_SENSOR = "unknown_sensor"
UNKNOWN_EQUIPMENT = "unknown_equipment"

# Earlier timestamps come from sensor clocks that were reset.
FIRST_PLAUSIBLE_DAY = date(2000, 1, 1)


@dataclass(frozen=True)
class Bronze:
    """The three bronze tables. A failure is an ERROR whose sensor maps to known equipment."""

    readings: DataFrame
    sensors: DataFrame
    equipment: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Bronze":
        """Read the bronze tables from a data directory."""
        return cls(
            readings=read_table(spark, data_dir, "bronze_readings"),
            sensors=read_table(spark, data_dir, "bronze_sensors"),
            equipment=read_table(spark, data_dir, "bronze_equipment"),
        )

    def with_readings(self, readings: DataFrame) -> "Bronze":
        """Return a copy with the given readings and the same sensors and equipment."""
        return replace(self, readings=readings)

    def since(self, start: date) -> "Bronze":
        """Filter to readings on or after ``start``."""
        return self.with_readings(
            self.readings.filter(F.col("ts_utc") >= timestamp_ntz_lit(start))
        )

    def before(self, end: date) -> "Bronze":
        """Filter to readings before ``end``."""
        return self.with_readings(
            self.readings.filter(F.col("ts_utc") < timestamp_ntz_lit(end))
        )

    def as_of(self, report_date: date) -> "Bronze":
        """Filter to readings with a plausible timestamp before ``report_date``."""
        return self.since(FIRST_PLAUSIBLE_DAY).before(report_date)

    def placements(self, how: str = "inner") -> DataFrame:
        """Return each sensor with its equipment's id, name and group."""
        return lookup(self.sensors, self.equipment, ["equipment_id"], how)

    def locate(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add equipment id, name and group to rows with a ``sensor_id``, in at most one shuffle."""
        if fits_broadcast(self.sensors):
            with_equipment_id = df.join(self.sensors, "sensor_id", how)
            return lookup(with_equipment_id, self.equipment, ["equipment_id"], how)
        return lookup(df, self.placements(how), ["sensor_id"], how)

    def errors(self) -> DataFrame:
        """Return all ERROR readings, including those from unknown sensors."""
        return self.readings.filter(is_error())

    def failures(self) -> DataFrame:
        """Return the failures in the silver schema."""
        return self.locate(self.errors()).select(*SILVER.columns)

    def judged_errors(self) -> DataFrame:
        """Left-join errors to their equipment and add an orphan ``reason``, null for failures."""
        reason = F.when(F.isnull("equipment_id"), UNKNOWN_SENSOR)
        reason = reason.when(F.isnull("group_name"), UNKNOWN_EQUIPMENT)
        return self.locate(self.errors(), "left").withColumn("reason", reason)

    def sensor_failures(self) -> DataFrame:
        """Count ``sensor_failures`` per failing sensor, then join the equipment details."""
        counts = (
            self.errors()
            .groupBy("sensor_id")
            .agg(F.count("*").alias("sensor_failures"))
        )
        return counts.join(self.placements(), "sensor_id")

    def equipment_failures(self) -> DataFrame:
        """Return the id, name, group and ``total_failures`` of all equipment with failures."""
        by_equipment = self.sensor_failures().groupBy(
            "equipment_id", "name", "group_name"
        )
        return by_equipment.agg(F.sum("sensor_failures").alias("total_failures"))
