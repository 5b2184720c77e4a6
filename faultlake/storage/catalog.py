"""Definitions of the five bronze, silver and gold tables and their quarantine tables."""

from faultlake.functions.messages import LEVELS
from faultlake.storage.definition import Definition, by_hash, by_id_month, by_month

EQUIPMENT = Definition(
    "bronze.equipment",
    "equipment_id bigint, name string, group_name string",
    key=("equipment_id",),
    layout=by_hash("equipment_id"),
)
SENSORS = Definition(
    "bronze.equipment_sensors",
    "sensor_id bigint, equipment_id bigint",
    key=("sensor_id",),
)
READINGS = Definition(
    "bronze.equipment_failure_sensors",
    "id string, type_msg string, sensor_id bigint, temperature float, vibration float,"
    " ts_utc timestamp_ntz",
    key=("id",),
    domains={"type_msg": LEVELS},
    layout=by_id_month(split_by=("type_msg",)),
)
SILVER = Definition(
    "silver.equipment_failure_sensors",
    "id string, equipment_id bigint, sensor_id bigint, name string, group_name string,"
    " type_msg string, temperature float, vibration float, ts_utc timestamp_ntz",
    key=("id",),
    domains={"type_msg": LEVELS},
    layout=by_month("ts_utc"),
)
GOLD = Definition(
    "gold.equipment_failures_summary",
    "equipment_id bigint, name string, group_name string, total_failures bigint,"
    " avg_failures_per_asset double, sensor_id bigint, sensor_failures bigint,"
    " sensor_rank_by_equipment bigint, sensor_rank_by_equipment_group bigint",
    key=("group_name", "name", "equipment_id", "sensor_id"),
    optional=(
        "total_failures",
        "avg_failures_per_asset",
        "sensor_failures",
        "sensor_rank_by_equipment",
        "sensor_rank_by_equipment_group",
    ),
    layout=by_hash("group_name"),
)
LAYERS = (EQUIPMENT, SENSORS, READINGS, SILVER, GOLD)

# Logs that loads skip: those whose landed version is already loaded, and those withdrawn as wrong.
LOADED_LOGS = Definition(
    "bronze.loaded_logs", "file_id bigint, landed_at timestamp_ntz"
)
WITHDRAWN_LOGS = Definition("quarantine.withdrawn_logs", LOADED_LOGS.ddl)

REJECTED_EQUIPMENT = Definition(
    "quarantine.equipment", f"file_id bigint, {EQUIPMENT.ddl}, reason string"
)
REJECTED_SENSORS = Definition(
    "quarantine.sensors", f"file_id bigint, {SENSORS.ddl}, reason string"
)
REJECTED_LINES = Definition(
    "quarantine.log_lines", "file_id bigint, raw_line string, reason string"
)
REJECTED_READINGS = Definition("quarantine.readings", f"{READINGS.ddl}, reason string")
ORPHANS = Definition(
    "quarantine.orphan_failures",
    f"{READINGS.ddl}, equipment_id bigint, reason string",
    key=("id",),
    optional=("equipment_id",),
    layout=by_month("ts_utc"),
)


def skipped_folders(input_kind: str) -> Definition:
    """Define a load's skipped-folders table. Each has its own so loads can run concurrently."""
    return Definition(
        f"quarantine.{input_kind}_folders",
        "folder string, match_count bigint, status string",
    )
