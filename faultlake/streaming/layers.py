"""Streaming updates to bronze, silver and gold, using the same rules as the batch loads."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.messages import is_error
from faultlake.plans.bronze_loads import prepare_lines
from faultlake.plans.gold import compute_changes
from faultlake.plans.loading import commit_insert
from faultlake.plans.silver import extend_silver
from faultlake.storage.catalog import REJECTED_LINES
from faultlake.storage.definition import Definition
from faultlake.storage.scratch import snapshot
from faultlake.streaming.runner import StreamJob
from faultlake.warehouse import Warehouse

log = logging.getLogger(__name__)

INGESTED_BATCHES = Definition(
    "live.ingested_batches", "inserted bigint, rejected bigint, batch_id bigint"
)
REJECTED_LIVE_LINES = Definition(
    "quarantine.live_lines", f"{REJECTED_LINES.ddl}, batch_id bigint"
)


def log_ingest(lines: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Append new messages to bronze, quarantine rejected lines, and record per-batch counts.

    Messages are deduplicated by ID against the target table, so duplicates are caught however
    late they arrive and the stream stays stateless.
    """
    batch_log, quarantine = map(
        warehouse.journal, (INGESTED_BATCHES, REJECTED_LIVE_LINES)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_rejected = partial(quarantine.record, batch_id)
        load, rejected_counts = prepare_lines(
            batch_df, warehouse.readings, write_rejected
        )
        log.info("batch %d: refused lines by reason: %s", batch_id, rejected_counts)
        # Record the counts once, before the append, because a replay would find fewer new rows.
        if not batch_log.has_batch(batch_id):
            counts = {
                "inserted": F.lit(load.row_count),
                "rejected": F.lit(load.quarantined),
            }
            batch_log.record(
                batch_id, warehouse.spark.range(0, 1, 1, 1).withColumns(counts)
            )
        commit_insert(load)

    return StreamJob("log_ingest", warehouse, lines, process_batch)


def silver_failures(readings: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Append incoming failures to silver and quarantine orphan records."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.info("batch %d: %s", batch_id, extend_silver(warehouse, batch_df))

    return StreamJob(
        "silver_failures", warehouse, readings.filter(is_error()), process_batch
    )


def gold_summary(readings: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Keep the gold summary in sync with the stream, re-ranking only the groups that changed.

    Spark's state store holds each sensor's running count. A replayed batch produces the same
    totals, so the update is idempotent.
    """
    errors_by_sensor = readings.filter(is_error()).groupBy("sensor_id")
    totals_df = errors_by_sensor.agg(F.count("*").alias("sensor_failures"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        counts_df = warehouse.bronze().locate(snapshot(batch_df, warehouse.spark))
        warehouse.gold.amend(compute_changes(warehouse, counts_df, F.max))

    return StreamJob("gold_summary", warehouse, totals_df, process_batch, "update")
