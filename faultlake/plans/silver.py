"""The silver table: failures enriched with their equipment and group, partitioned by month."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.messages import is_error
from faultlake.operators.joins import prune_stored_keys, lookup
from faultlake.plans.bronze_loads import load_logs
from faultlake.plans.gold import rebuild_gold
from faultlake.plans.loading import LoadResult, RejectedInputError, commit_insert
from faultlake.session import run_concurrently
from faultlake.sources.bronze import Bronze
from faultlake.sources.deliveries import Deliveries
from faultlake.storage.catalog import ORPHANS, READINGS, SILVER
from faultlake.storage.scratch import snapshot_with_count, measured_snapshot, snapshot
from faultlake.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def load_silver(warehouse: Warehouse, strict: bool = False) -> LoadResult:
    """Append the bronze failures that are missing from silver, regardless of age.

    The quarantine is overwritten with the orphans (errors from unknown sensors or equipment).
    With ``strict``, any orphan also fails the load.
    """
    bronze = warehouse.bronze()
    silver = warehouse.silver
    quarantine = warehouse.table(ORPHANS)
    # Unlike isEmpty, this stops at the first row instead of starting a task on every split.
    if not bronze.readings.select("id").take(1):
        log.info("%s: skipped, bronze is empty", SILVER.name)
        return LoadResult(silver, bronze.failures(), 0)
    if silver.has_data():
        bronze = bronze.with_readings(
            _find_missing_errors(bronze.errors(), silver, quarantine.read())
        )
    load = _prepare_silver_load(silver, bronze, quarantine.replace)
    if strict and load.quarantined:
        raise RejectedInputError(
            f"{load.quarantined} error(s) of unknown sensors or equipment"
        )
    return commit_insert(load)


def extend_silver(warehouse: Warehouse, readings: DataFrame) -> LoadResult:
    """Append the failures and orphans in ``readings``, touching only their month partitions."""
    bronze = _filter_new_errors(warehouse, readings)
    return commit_insert(
        _prepare_silver_load(
            warehouse.silver, bronze, warehouse.table(ORPHANS).append_unseen
        )
    )


def backfill_silver(
    deliveries: Deliveries, warehouse: Warehouse, closed_before: date
) -> LoadResult:
    """Load the delivered logs and backfill late-arriving failures into closed months.

    All errors missing from silver in those months are processed, not only the new ones, so a
    backfill interrupted between its two writes is completed by the next run.
    """
    load_logs(deliveries, warehouse)
    errors = warehouse.bronze().errors()
    orphans = warehouse.table(ORPHANS).read()
    missing = warehouse.bronze().with_readings(
        _find_missing_errors(errors, warehouse.silver, orphans)
    )
    return extend_silver(warehouse, missing.before(closed_before).readings)


def quarantine_orphans(warehouse: Warehouse) -> DataFrame:
    """Overwrite the quarantine with the orphaned bronze errors and return its rows."""
    quarantine = warehouse.table(ORPHANS)
    quarantine.replace(warehouse.bronze().judged_errors().filter("reason IS NOT NULL"))
    return quarantine.read()


def replay_orphans(warehouse: Warehouse) -> LoadResult:
    """Move quarantined errors that now resolve into silver, without rescanning bronze readings.

    Silver is written first, so an interruption can leave a row in both tables but never loses it.
    """
    quarantine = warehouse.table(ORPHANS)
    pending = _filter_new_errors(warehouse, READINGS.conform(quarantine.read()))
    failures, orphans, orphan_count = _split_failures_and_orphans(pending)
    load = commit_insert(
        LoadResult(warehouse.silver, failures, SILVER.check(failures), orphan_count)
    )
    quarantine.replace(orphans)
    return load


def restate_silver(warehouse: Warehouse) -> LoadResult:
    """Update silver rows with their equipment's current name and group, then rebuild gold.

    The result rows also include ``old_name`` and ``old_group_name``.
    """
    column_renames = {"name": "old_name", "group_name": "old_group_name"}
    join_keys = ["equipment_id", *column_renames.values()]
    silver_rows = warehouse.silver.read().withColumnsRenamed(column_renames)
    # Find the few stale labels first to avoid joining silver to the full equipment table.
    labels = (
        silver_rows.select(*join_keys)
        .distinct()
        .join(warehouse.equipment.read(), "equipment_id")
    )
    stale_labels = snapshot(
        labels.filter("name != old_name OR group_name != old_group_name")
    )
    changed, row_count = snapshot_with_count(
        lookup(silver_rows, stale_labels, join_keys)
    )
    if row_count:
        warehouse.silver.upsert(changed)
    rebuild_gold(warehouse)
    log.info("%s: %d row(s) restated", SILVER.name, row_count)
    return LoadResult(warehouse.silver, changed, row_count)


def find_mismatched_months(errors: DataFrame, processed: DataFrame) -> list[int]:
    """Return the months in which two DataFrames have different ids, by row count and checksum.

    This scans both DataFrames but shuffles only one row per month and task.
    """
    month = F.expr(SILVER.layout.expression).alias("month")
    expected, actual = (
        df.select(month, F.lit(sign).alias("sign"), F.xxhash64("id").alias("hash"))
        for df, sign in ((errors, 1), (processed, -1))
    )
    differs = (F.sum("sign") != 0) | (F.bit_xor("hash") != 0)
    months = expected.union(actual).groupBy("month").agg(differs.alias("differs"))
    return sorted(row["month"] for row in months.filter("differs").collect())


def _find_missing_errors(
    errors: DataFrame, silver: Table, orphans: DataFrame
) -> DataFrame:
    """Return the errors missing from ``silver``, without joining the full history on every run.

    If silver plus ``orphans`` exactly match a month's errors, only the orphans are missing.
    """
    orphans = READINGS.conform(orphans)
    months = find_mismatched_months(
        errors, READINGS.conform(silver.read()).union(orphans)
    )
    in_mismatched_month = F.expr(SILVER.layout.expression).isin(months)
    missing = errors.filter(in_mismatched_month).join(
        silver.read(months), "id", "left_anti"
    )
    return snapshot(missing.unionByName(orphans.filter(~in_mismatched_month)))


def _filter_new_errors(warehouse: Warehouse, readings: DataFrame) -> Bronze:
    """Return bronze with only the errors in ``readings`` that are not yet in silver."""
    errors = readings.filter(is_error())
    if warehouse.silver.has_data():
        stored_keys = prune_stored_keys(
            warehouse.silver.read_near(errors), errors, SILVER.key
        )
        errors = snapshot(errors.join(stored_keys, "id", "left_anti"))
    return warehouse.bronze().with_readings(errors)


def _prepare_silver_load(
    silver: Table, bronze: Bronze, write_orphans: Callable[[DataFrame], object]
) -> LoadResult:
    """Validate the failures for insertion while concurrently quarantining the orphans."""
    failures, orphans, orphan_count = _split_failures_and_orphans(bronze)
    row_count, _ = run_concurrently(
        silver.spark, lambda: SILVER.check(failures), lambda: write_orphans(orphans)
    )
    return LoadResult(silver, failures, row_count, orphan_count)


def _split_failures_and_orphans(bronze: Bronze) -> tuple[DataFrame, DataFrame, int]:
    """Return the failures, the orphans and the orphan count in one pass over the errors."""
    classified, orphan_count = measured_snapshot(
        bronze.judged_errors(), F.count("reason")
    )
    failures = SILVER.conform(classified.filter("reason IS NULL"))
    return failures, classified.filter("reason IS NOT NULL"), orphan_count
