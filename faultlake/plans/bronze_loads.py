"""Load deliveries into bronze. Existing keys never change, and rejected records are quarantined.

With ``strict``, a load fails before appending on any problem that the delivery preflight counts:
a skipped folder, an invalid record, a duplicate key in a file, an invalid timestamp or log level.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.clock import MICROSECOND, slot_index
from faultlake.functions.statistics import count_by_value
from faultlake.operators.joins import lookup
from faultlake.operators.ranking import first_per_key
from faultlake.plans.loading import (
    INSERTED,
    UPDATED,
    LoadResult,
    RejectedInputError,
    prepare_validated_load,
    commit_insert,
    new_rows,
    prepare_insert,
)
from faultlake.session import run_concurrently
from faultlake.sources.deliveries import EQUIPMENT_LIST, LOG, SENSOR_MAP, Deliveries
from faultlake.sources.logs import (
    BAD_CALENDAR,
    REJECT_REASONS,
    UNKNOWN_LEVEL,
    screen_lines,
)
from faultlake.sources.records import count_faults_per_file, is_ok
from faultlake.storage.catalog import (
    EQUIPMENT,
    LOADED_LOGS,
    READINGS,
    REJECTED_EQUIPMENT,
    REJECTED_LINES,
    REJECTED_SENSORS,
    WITHDRAWN_LOGS,
    skipped_folders,
)
from faultlake.storage.scratch import (
    snapshot_with_count,
    measured_snapshot,
    scratch_scope,
    snapshot,
)
from faultlake.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

LOSING_CONFLICT = "losing_conflict"

_QUARANTINE_TABLES = {EQUIPMENT_LIST: REJECTED_EQUIPMENT, SENSOR_MAP: REJECTED_SENSORS}
# When deduplicating lines by id, prefer ERROR over WARNING so that a warning in the same second
# cannot hide a failure. Remaining ties are broken by the lowest readings.
LINE_DEDUP_ORDER = ("type_msg", "temperature", "vibration")


def load_equipment(
    deliveries: Deliveries, warehouse: Warehouse, strict: bool = False
) -> LoadResult:
    """Insert delivered equipment that is not stored yet, keeping the earliest delivery per id."""
    return _load_records(
        deliveries, warehouse, EQUIPMENT_LIST, warehouse.equipment, strict
    )


def load_sensor_maps(
    deliveries: Deliveries, warehouse: Warehouse, strict: bool = False
) -> LoadResult:
    """Insert delivered sensors that are not stored yet, keeping the earliest delivery per id."""
    return _load_records(deliveries, warehouse, SENSOR_MAP, warehouse.sensors, strict)


def load_logs(
    deliveries: Deliveries, warehouse: Warehouse, strict: bool = False
) -> LoadResult:
    """Deduplicate the messages in the selected logs and insert those not stored yet.

    Logs that were already loaded or withdrawn are skipped unless they are redelivered.
    """
    quarantine = warehouse.table(REJECTED_LINES).append_unseen
    loaded_logs = warehouse.table(LOADED_LOGS)
    logs, tracking_tables = LOADED_LOGS.conform(
        deliveries.selected_files(LOG)
    ), _get_log_tracking_tables(warehouse)
    for tracking_table in tracking_tables:
        logs = logs.join(tracking_table.read(), LOADED_LOGS.columns, "left_anti")
    lines = (
        deliveries.lines_of(logs) if tracking_tables else deliveries.selected_lines()
    )
    skipped_count, (new_logs, log_count), (load, rejected_counts) = run_concurrently(
        warehouse.spark,
        lambda: _report_skipped_folders(deliveries, warehouse, LOG),
        lambda: snapshot_with_count(logs),
        lambda: prepare_lines(lines, warehouse.readings, quarantine),
    )
    if strict:
        _raise_on_invalid_input(
            LOG,
            skipped_count,
            rejected_counts[BAD_CALENDAR] + rejected_counts[UNKNOWN_LEVEL],
        )
    load = commit_insert(replace(load, skipped_folders=skipped_count))
    # Mark the logs as loaded last, so that a retry after a partial load reads them again.
    if log_count:
        loaded_logs.append(new_logs)
    return load


def prepare_lines(
    lines: DataFrame, readings: Table, quarantine: Callable[[DataFrame], object]
) -> tuple[LoadResult, dict[str, int]]:
    """Parse log lines once, ``quarantine`` the rejected ones, and prepare the rest for insert.

    Also returns the number of rejected lines by reason.
    """
    with scratch_scope(readings.spark) as materialize:
        parsed, rejected_counts, partitions, min_id, max_id = measured_snapshot(
            screen_lines(lines.select("file_id", "raw_line")),
            count_by_value("reason", REJECT_REASONS),
            READINGS.partitions(),
            F.min("id"),
            F.max("id"),
        )
        stored = readings.read(partitions).filter(F.col("id").between(min_id, max_id))
        valid = READINGS.conform(parsed.filter("reason IS NULL"))
        load, _ = run_concurrently(
            readings.spark,
            lambda: prepare_validated_load(
                readings,
                new_rows(READINGS, stored, valid, LINE_DEDUP_ORDER),
                materialize,
            ),
            lambda: quarantine(parsed.filter("reason IS NOT NULL")),
        )
    return replace(load, quarantined=sum(rejected_counts.values())), rejected_counts


@dataclass(frozen=True)
class MergeResult:
    """The rows written by a merge, each with its ``change_type``, and the insert and update counts."""

    changes: DataFrame
    inserted: int
    updated: int


def merge_equipment(deliveries: Deliveries, warehouse: Warehouse) -> MergeResult:
    """Upsert the latest delivered record per equipment id, applying name and group changes."""
    records = snapshot(deliveries.selected_records(EQUIPMENT_LIST))
    latest_first = [-slot_index("landed_at", MICROSECOND), F.bitwise_not("file_id")]
    latest = first_per_key(
        records.filter(is_ok()), EQUIPMENT.key, [*latest_first, "name", "group_name"]
    )
    attributes = F.struct("name", "group_name")
    stored = warehouse.equipment.read().select(
        "equipment_id", attributes.alias("stored")
    )
    change_type = F.when(F.isnull("stored"), INSERTED).otherwise(UPDATED)
    changes, counts = measured_snapshot(
        latest.join(stored, "equipment_id", "left")
        .filter(~attributes.eqNullSafe(F.col("stored")))
        .select(*EQUIPMENT.columns, change_type.alias("change_type")),
        count_by_value("change_type", [INSERTED, UPDATED]),
    )
    run_concurrently(
        warehouse.spark,
        lambda: _report_skipped_folders(deliveries, warehouse, EQUIPMENT_LIST),
        lambda: warehouse.table(REJECTED_EQUIPMENT).append_unseen(
            _get_invalid_records(records)
        ),
        lambda: warehouse.equipment.upsert(changes),
    )
    log.info("%s: %s", EQUIPMENT.name, counts)
    return MergeResult(changes, counts[INSERTED], counts[UPDATED])


def _load_records(
    deliveries: Deliveries, warehouse: Warehouse, kind: str, table: Table, strict: bool
) -> LoadResult:
    skipped_count, records = run_concurrently(
        warehouse.spark,
        lambda: _report_skipped_folders(deliveries, warehouse, kind),
        lambda: snapshot(deliveries.selected_records(kind)),
    )
    load, rejected = _prepare_records(records, table)
    quarantined_count = warehouse.table(_QUARANTINE_TABLES[kind]).append_unseen(
        rejected
    )
    if strict:
        faults_per_file = count_faults_per_file(records, *table.definition.key)
        _raise_on_invalid_input(
            kind, skipped_count, faults_per_file.agg(F.sum("faults")).first()[0] or 0
        )
    return commit_insert(
        replace(load, quarantined=quarantined_count, skipped_folders=skipped_count)
    )


def _prepare_records(records: DataFrame, table: Table) -> tuple[LoadResult, DataFrame]:
    """Return the prepared insert of new keys and the records that are invalid or conflict with it."""
    key = table.definition.key
    columns = table.definition.columns
    valid = records.filter(is_ok()).drop("status")
    load = prepare_insert(table, valid, ["landed_at", "file_id", *columns])
    rows_to_insert = load.rows.select(*key, F.struct(*columns).alias("winner"))
    has_conflict = is_ok() & (F.struct(*columns) != F.col("winner"))
    status = F.when(has_conflict, LOSING_CONFLICT).otherwise(F.col("status"))
    classified = lookup(records, rows_to_insert, key, "left").withColumn(
        "status", status
    )
    return load, _get_invalid_records(classified.drop("winner"))


def _get_log_tracking_tables(warehouse: Warehouse) -> list[Table]:
    """Return the tables that list logs to skip. If readings is empty, loaded logs are reloaded."""
    definitions = (
        [LOADED_LOGS, WITHDRAWN_LOGS]
        if warehouse.readings.has_data()
        else [WITHDRAWN_LOGS]
    )
    return [table for table in map(warehouse.table, definitions) if table.has_data()]


def _get_invalid_records(records: DataFrame) -> DataFrame:
    return records.filter(~is_ok()).withColumnRenamed("status", "reason")


def _report_skipped_folders(
    deliveries: Deliveries, warehouse: Warehouse, kind: str
) -> int:
    return warehouse.table(skipped_folders(kind)).append_unseen(
        deliveries.skipped_folders(kind)
    )


def _raise_on_invalid_input(kind: str, skipped_count: int, invalid_count: int) -> None:
    if skipped_count or invalid_count:
        raise RejectedInputError(
            f"{kind}: {skipped_count} folder(s) without exactly one file, {invalid_count} bad record(s)"
        )
