"""Roll back invalid log files, as if they had been delivered empty."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.errors import SettingsError
from faultlake.functions.statistics import count_by_value
from faultlake.operators.ranking import first_per_key
from faultlake.plans.bronze_loads import LINE_DEDUP_ORDER
from faultlake.plans.gold import rebuild_gold
from faultlake.sources.deliveries import LOG, Deliveries
from faultlake.sources.logs import month_prefilter, screen_lines
from faultlake.storage.catalog import ORPHANS, READINGS, SILVER, WITHDRAWN_LOGS
from faultlake.storage.scratch import measured_snapshot, snapshot
from faultlake.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

REMOVED, REPLACED = "removed", "replaced"


@dataclass(frozen=True)
class RollbackResult:
    """The changed readings, and the counts of removed and replaced rows per table.

    ``changes`` has the ``id``, the ``old`` and the ``new`` reading, the ``change_type``, and
    a ``left_silver`` flag for messages removed from silver.
    """

    changes: DataFrame
    counts: dict[str, dict[str, int]]


def roll_back_logs(
    deliveries: Deliveries, warehouse: Warehouse, logs: DataFrame
) -> RollbackResult:
    """Remove the messages of the given ``logs`` from bronze, silver and gold.

    A message that also appears in other logs is replaced by their top-ranked line, and archived
    readings are never removed. Later loads skip these logs. Bronze is written last, so an
    interrupted rollback can be completed by rerunning it.
    """
    if warehouse.is_streamed():
        raise SettingsError(
            "streams have counted these readings, and cannot take any back"
        )
    readings = warehouse.readings if warehouse.database else warehouse.table(READINGS)
    withdrawn_logs = warehouse.table(WITHDRAWN_LOGS)
    logs = snapshot(WITHDRAWN_LOGS.conform(logs))
    withdrawn_logs.append_unseen(logs)
    active_logs = deliveries.selected_files(LOG).join(
        withdrawn_logs.read(), WITHDRAWN_LOGS.columns, "left_anti"
    )

    withdrawn_ids, months = measured_snapshot(
        _parse_messages(deliveries.lines_of(logs)).select("id"), READINGS.partitions()
    )
    affected, months = measured_snapshot(
        _find_stored_rows(readings, withdrawn_ids, months), READINGS.partitions()
    )
    # An id starts with its month, so lines from other months need not be parsed.
    active_messages = _parse_messages(
        deliveries.lines_of(active_logs).filter(month_prefilter(months))
    )
    candidates = active_messages.join(affected.select("id"), "id", "left_semi")
    old = affected.select("id", F.struct("*").alias("old"))
    new = first_per_key(candidates, ["id"], LINE_DEDUP_ORDER).select(
        "id", F.struct("*").alias("new")
    )
    changes, counts, silver_months, orphan_months = measured_snapshot(
        old.join(new, "id", "left")
        .filter("NOT old <=> new")
        .withColumn("change_type", F.when(F.isnull("new"), REMOVED).otherwise(REPLACED))
        .withColumn("ts_utc", F.col("old.ts_utc")),
        count_by_value("change_type", [REMOVED, REPLACED]),
        SILVER.partitions(),
        ORPHANS.partitions(),
    )
    changes = changes.drop("ts_utc")
    old_rows = changes.select("old.*")
    replacements = changes.filter("new IS NOT NULL").select("new.*")

    classified = snapshot(
        warehouse.bronze().with_readings(replacements).judged_errors()
    )
    failures = classified.filter("reason IS NULL")
    orphans = classified.filter("reason IS NOT NULL")
    replaced_ids = failures.select("id", F.lit(REPLACED).alias("fate"))
    stale_silver = snapshot(
        _find_stored_rows(warehouse.silver, old_rows, silver_months)
    )
    silver_changes, silver_counts = measured_snapshot(
        stale_silver.join(replaced_ids, "id", "left").fillna({"fate": REMOVED}),
        count_by_value("fate", [REMOVED, REPLACED]),
    )
    if any(counts.values()):
        quarantine = warehouse.table(ORPHANS)
        quarantine.upsert(
            orphans, snapshot(_find_stored_rows(quarantine, old_rows, orphan_months))
        )
        warehouse.silver.upsert(failures, silver_changes)
        rebuild_gold(warehouse)
        readings.upsert(replacements, old_rows)

    counts_by_table = {READINGS.name: counts, SILVER.name: silver_counts}
    log.info("withdrawn: %s", counts_by_table)
    removal_flags = silver_changes.select(
        "id", (F.col("fate") == REMOVED).alias("left_silver")
    )
    return RollbackResult(
        changes.join(removal_flags, "id", "left").fillna({"left_silver": False}),
        counts_by_table,
    )


def _parse_messages(lines: DataFrame) -> DataFrame:
    return READINGS.conform(
        screen_lines(lines.select("raw_line")).filter("reason IS NULL")
    )


def _find_stored_rows(table: Table, messages: DataFrame, months: list) -> DataFrame:
    """Return the table rows that match ``messages`` by id; ``months`` lists their partitions."""
    return table.read_near(messages, months).join(
        messages.select("id"), "id", "left_semi"
    )
