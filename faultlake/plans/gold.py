"""The gold summary: failures per sensor and equipment, group averages and sensor ranks."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlake.operators.joins import lookup
from faultlake.operators.ranking import rank_distinct_scores
from faultlake.plans.loading import INSERTED, UPDATED, LoadResult
from faultlake.storage.catalog import GOLD
from faultlake.storage.definition import Definition
from faultlake.storage.scratch import snapshot_with_cleanup, snapshot
from faultlake.warehouse import Warehouse

log = logging.getLogger(__name__)

GOLD_CHANGES = Definition(
    "gold.changes",
    f"{GOLD.ddl}, new_failures bigint, previous_group_rank bigint, change_type string,"
    " batch_id bigint",
)
MERGED_BATCHES = Definition(
    "gold.merged_batches", "changed_rows bigint, batch_id bigint"
)

_COUNT_COLUMN = "sensor_failures"


def count_failures(silver: DataFrame) -> DataFrame:
    """Aggregate failures to one row per sensor, with its equipment, group and ``sensor_failures``."""
    return silver.groupBy(*GOLD.key).agg(F.count("*").alias(_COUNT_COLUMN))


def summarise(counts: DataFrame) -> DataFrame:
    """Build gold rows from per-sensor failure counts, which must cover complete groups.

    Totals, averages and ranks depend only on how many sensors have each count. They are computed
    per distinct count and joined back, which avoids shuffling all of a group's sensors to one task.
    """
    counts = snapshot(counts)
    equipment_key = ["group_name", "equipment_id"]
    failure_sum = F.sum(F.col("members") * F.col(_COUNT_COLUMN))
    equipment_ranks = rank_distinct_scores(
        counts, equipment_key, _COUNT_COLUMN
    ).withColumn("total_failures", failure_sum.over(Window.partitionBy(*equipment_key)))
    # Each piece of equipment has exactly one row with rank 1, so those rows give the asset count.
    asset_count = F.count_if(F.col("rank") == 1).alias("assets")
    group_window = Window.partitionBy("group_name")
    group_ranks = rank_distinct_scores(
        equipment_ranks, ["group_name"], _COUNT_COLUMN, asset_count, weight="members"
    )
    group_ranks = group_ranks.select(
        "group_name",
        _COUNT_COLUMN,
        F.col("rank").alias("sensor_rank_by_equipment_group"),
        (failure_sum.over(group_window) / F.sum("assets").over(group_window)).alias(
            "avg_failures_per_asset"
        ),
    )
    equipment_ranks = equipment_ranks.withColumnRenamed(
        "rank", "sensor_rank_by_equipment"
    )
    # Left joins preserve rows with null keys, so that validation can reject them before the write.
    ranked = lookup(counts, equipment_ranks, [*equipment_key, _COUNT_COLUMN], "left")
    return lookup(ranked, group_ranks, ["group_name", _COUNT_COLUMN], "left").select(
        *GOLD.columns
    )


def rebuild_gold(warehouse: Warehouse, counts: DataFrame | None = None) -> LoadResult:
    """Overwrite gold with the summary of per-sensor ``counts``, computed from silver by default.

    The new rows are materialised and validated before the existing rows are replaced.
    """
    counts = count_failures(warehouse.silver.read()) if counts is None else counts
    summary = snapshot_with_cleanup(warehouse.spark, lambda: summarise(counts))
    GOLD.check(summary)
    # Finish any interrupted refresh now, so that it cannot overwrite the newer rows later.
    _merge_logged_changes(warehouse)
    load = LoadResult(warehouse.gold, summary, warehouse.gold.replace(summary))
    log.info("%s", load)
    return load


def compute_changes(
    warehouse: Warehouse, counts: DataFrame, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Return the gold rows that applying per-sensor ``counts`` would insert or update.

    ``agg_func`` combines a sensor's stored and incoming counts: sum for increments, max for
    running totals. Only the groups present in ``counts`` are read and re-ranked.
    """
    groups = counts.select("group_name").distinct()
    stored = lookup(
        warehouse.gold.read_near(groups), groups, ["group_name"], "left_semi"
    )
    combined_counts = stored.select(*GOLD.key, _COUNT_COLUMN).unionByName(counts)
    recomputed = summarise(
        combined_counts.groupBy(*GOLD.key).agg(
            agg_func(_COUNT_COLUMN).alias(_COUNT_COLUMN)
        )
    )
    row_struct = F.struct(*GOLD.columns)
    joined = recomputed.join(
        stored.select(*GOLD.key, row_struct.alias("old")), list(GOLD.key), "left"
    )
    return joined.filter(~row_struct.eqNullSafe(F.col("old"))).select(
        *GOLD.columns,
        (F.col(_COUNT_COLUMN) - F.coalesce(f"old.{_COUNT_COLUMN}", F.lit(0))).alias(
            "new_failures"
        ),
        F.col("old.sensor_rank_by_equipment_group").alias("previous_group_rank"),
        F.when(F.isnull("old"), INSERTED).otherwise(UPDATED).alias("change_type"),
    )


def refresh_gold(warehouse: Warehouse, counts: DataFrame, batch_id: int) -> DataFrame:
    """Add a batch's per-sensor ``counts`` to the gold table and return the changed rows.

    Changes are logged before they are merged, and the merge is idempotent. Each batch is therefore
    counted exactly once, regardless of how often it is retried or where an attempt failed.
    """
    change_log = warehouse.journal(GOLD_CHANGES)
    _merge_logged_changes(warehouse)
    if not change_log.has_batch(batch_id):
        change_log.record(batch_id, compute_changes(warehouse, snapshot(counts), F.sum))
        _merge_logged_changes(warehouse)
    return change_log.batch(batch_id)


def _merge_logged_changes(warehouse: Warehouse) -> None:
    change_log = warehouse.journal(GOLD_CHANGES)
    merged_batches = warehouse.journal(MERGED_BATCHES)
    for batch_id in sorted(change_log.batch_ids() - merged_batches.batch_ids()):
        changes = change_log.batch(batch_id)
        warehouse.gold.amend(changes)
        merged_batches.record(batch_id, changes.agg(F.count("*").alias("changed_rows")))
