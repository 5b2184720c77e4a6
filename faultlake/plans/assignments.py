"""Sensor-to-equipment assignment history (SCD Type 2), which the insert-only sensor table lacks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.operators.asof import asof_join
from faultlake.operators.series import Series
from faultlake.sources.deliveries import SENSOR_MAP, Deliveries
from faultlake.sources.records import is_ok
from faultlake.storage.definition import Definition
from faultlake.storage.scratch import snapshot
from faultlake.warehouse import Warehouse

HISTORY = Definition(
    "silver.sensor_assignments",
    "sensor_id bigint, version_no int, equipment_id bigint, valid_from timestamp_ntz,"
    " valid_to timestamp_ntz",
    key=("sensor_id", "version_no"),
    optional=("valid_from", "valid_to"),
)


def build_assignment_versions(
    deliveries: Deliveries, stored_sensors: DataFrame
) -> DataFrame:
    """Build one row per sensor assignment period; a null bound means the period is open-ended.

    The stored map is applied first, then the delivered maps in landing order. If maps with the
    same landing time conflict, the lowest equipment id is used.
    """
    delivered = (
        deliveries.selected_records(SENSOR_MAP)
        .filter(is_ok())
        .groupBy("sensor_id", F.col("landed_at").alias("valid_from"))
        .agg(F.min("equipment_id").alias("equipment_id"))
    )
    mappings = snapshot(delivered.unionByName(stored_sensors, allowMissingColumns=True))
    series = Series.of(
        mappings, ["sensor_id"], [F.asc_nulls_first("valid_from")], lookback=1
    )
    equipment_changed = ~F.col("equipment_id").eqNullSafe(
        F.lag("equipment_id").over(series.window)
    )
    versioned = series.look_back({"moved": equipment_changed}).running_sum(
        "version", F.col("moved").cast("int")
    )
    version_starts = versioned.frame().filter("moved")
    version_ends = version_starts.selectExpr(
        "sensor_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    versions = version_starts.join(version_ends, ["sensor_id", "version"], "left")
    return HISTORY.conform(versions.withColumnRenamed("version", "version_no"))


def rebuild_history(deliveries: Deliveries, warehouse: Warehouse) -> DataFrame:
    """Rebuild the history table from the stored sensors and all deliveries, and return its rows."""
    history = warehouse.table(HISTORY)
    history.replace(build_assignment_versions(deliveries, warehouse.sensors.read()))
    return history.read()


def attribute_errors(errors: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each error to its equipment and version; both are null before the first version."""
    versions = history.select("sensor_id", "valid_from", "equipment_id", "version_no")
    events = errors.select("id", "sensor_id", "ts_utc")
    return asof_join(events, versions, ["sensor_id"], "ts_utc", "valid_from").drop(
        "valid_from"
    )
