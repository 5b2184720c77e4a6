"""Entry points that run loads, maintenance jobs and reports against a data directory.

Every function treats the directory as read-only and writes to its own temporary warehouse.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlake.functions.clock import month_of
from faultlake.operators.joins import lookup
from faultlake.operators.search import search
from faultlake.plans import assignments, bronze_loads, gold, reports, rollback, silver
from faultlake.plans.loading import UNCHANGED, LoadResult
from faultlake.plans.medallion import run_stages
from faultlake.session import run_concurrently
from faultlake.settings import Settings
from faultlake.sources.bronze import Bronze
from faultlake.sources.dataset import REPORT_DATE
from faultlake.sources.deliveries import LOG, Deliveries
from faultlake.storage.catalog import GOLD, ORPHANS
from faultlake.storage.database import READ_PARTITIONS, Database
from faultlake.storage.scratch import snapshot
from faultlake.warehouse import Warehouse

# Queries that demonstrate an update first build an earlier state. These are the cutoff dates for
# the first database export and the last full gold build.
FIRST_EXPORT_BEFORE = date(2024, 7, 1)
LAST_GOLD_BUILD = date(2024, 12, 25)

# Search patterns for the sensor ranking, keyed by column.
SAVED_SEARCH = {
    "name": "pump|compressor",
    "group_name": "^(util|gas|water)",
    "sensor_id": "[1-7]$",
    "sensor_failures": "",
}
# Search patterns keyed by column label, applied to every dashboard table that has the label.
SAVED_LABEL_SEARCH = {
    "Grupo": "^(util|gas|injeção)",
    "Nome do Equipamento": "pump|compressor|válvula",
    "Média de Falhas por Ativo": "^[1-8]",
    "Rank no Equipamento": "[1-5]$",
}
# Landing month of the logs to roll back.
WITHDRAWN_MONTH = date(2025, 2, 1)


def equipment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered equipment lists and return the equipment table with new rows flagged."""
    return _with_inserted_flag(
        bronze_loads.load_equipment(*_open_deliveries_and_warehouse(spark, data_dir))
    )


def sensor_map_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered sensor maps and return the sensor table with new rows flagged."""
    return _with_inserted_flag(
        bronze_loads.load_sensor_maps(*_open_deliveries_and_warehouse(spark, data_dir))
    )


def failure_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered logs and return the inserted readings."""
    return bronze_loads.load_logs(*_open_deliveries_and_warehouse(spark, data_dir)).rows


def silver_failures_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver table from the stored readings and return it."""
    warehouse = Warehouse.temporary(spark, data_dir)
    silver.load_silver(warehouse)
    return warehouse.silver.read()


def gold_failures_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold table from the stored failures and return it."""
    warehouse = Warehouse.temporary(spark, data_dir)
    gold.rebuild_gold(warehouse, Bronze.open(spark, data_dir).sensor_failures())
    return warehouse.gold.read()


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five stages and return the gold table."""
    deliveries, warehouse = _open_deliveries_and_warehouse(spark, data_dir)
    run_stages(deliveries, warehouse)
    return warehouse.gold.read()


def delivery_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back one month's logs after a full run and return the changed readings."""
    deliveries, warehouse = _open_deliveries_and_warehouse(spark, data_dir)
    run_stages(deliveries, warehouse)
    withdrawn_logs = deliveries.selected_files(LOG).filter(
        month_of("landed_at") == WITHDRAWN_MONTH
    )
    changes = rollback.roll_back_logs(
        deliveries, warehouse, withdrawn_logs
    ).changes.select(
        "id",
        "old.sensor_id",
        "change_type",
        F.col("old.type_msg").alias("old_type_msg"),
        *(f"new.{name}" for name in ("type_msg", "temperature", "vibration")),
        "left_silver",
    )
    failure_counts = warehouse.gold.read().select("sensor_id", "sensor_failures")
    return lookup(changes, failure_counts, ["sensor_id"], "left").select(
        *changes.columns, F.zeroifnull("sensor_failures").alias("sensor_failures")
    )


def database_gold_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an earlier gold table to a database, overwrite it with current data, and return it."""
    bronze = Bronze.open(spark, data_dir)
    warehouse = _create_database_warehouse(spark)
    warehouse.gold.create()
    for bronze_state in (bronze.before(FIRST_EXPORT_BEFORE), bronze):
        gold.rebuild_gold(warehouse, bronze_state.sensor_failures())
    return warehouse.gold.read()


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five reports from freshly built silver and gold, and return their row counts."""
    warehouse = Warehouse.temporary(spark, data_dir)
    silver.load_silver(warehouse)
    gold.rebuild_gold(warehouse)
    return reports.publish_dashboard(warehouse)


def dashboard_labelled_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the three labelled dashboard tables by the saved search and return one row per cell."""
    summary = snapshot(_build_gold_view(spark, data_dir))

    def filter_and_unpivot(name: str) -> DataFrame:
        patterns = {
            label: SAVED_LABEL_SEARCH.get(label, "")
            for label in reports.LABELS[name].values()
        }
        return reports.unpivot_report(name, reports.labelled(name, summary, patterns))

    return reduce(DataFrame.union, map(filter_and_unpivot, reports.LABELS))


def report_total_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of failures across all equipment."""
    counts = Bronze.open(spark, data_dir).sensor_failures()
    return counts.agg(
        F.coalesce(F.sum("sensor_failures"), F.lit(0)).alias("total_failures")
    )


def report_equipment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equipment failure totals in descending order, one row per failing sensor."""
    return reports.equipment_totals(_build_gold_view(spark, data_dir))


def report_equipment_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure totals for a bar chart in descending order, one row per piece of equipment."""
    return reports.equipment_chart(Bronze.open(spark, data_dir).equipment_failures())


def report_top_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equipment with the most failures."""
    return reports.top_equipment(Bronze.open(spark, data_dir).equipment_failures())


def report_top_equipment_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equipment with the most failures in each group."""
    return reports.top_equipment_per_group(
        Bronze.open(spark, data_dir).equipment_failures()
    )


def report_group_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failing equipment with its group's average failure count, in ascending order."""
    return reports.group_average(_build_gold_view(spark, data_dir))


def report_sensor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensors ranked by failures within their equipment and their group."""
    return reports.sensor_ranking(_build_gold_view(spark, data_dir))


def report_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor ranking, filtered by the saved search for pumps and compressors."""
    return search(report_sensor_ranking(spark, data_dir), SAVED_SEARCH)


def orphan_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined errors whose sensor or equipment is unknown."""
    orphans = silver.quarantine_orphans(Warehouse.temporary(spark, data_dir))
    return orphans.select("id", "sensor_id", "equipment_id", "ts_utc", "reason")


def equipment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered lists and return the equipment table with each row's ``change_type``."""
    deliveries, warehouse = _open_deliveries_and_warehouse(spark, data_dir)
    changes = bronze_loads.merge_equipment(deliveries, warehouse).changes
    merged = warehouse.equipment.read().join(
        changes.select("equipment_id", "change_type"), "equipment_id", "left"
    )
    return merged.fillna({"change_type": UNCHANGED})


def sensor_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versioned history of each sensor's equipment assignments."""
    return assignments.rebuild_history(*_open_deliveries_and_warehouse(spark, data_dir))


def failures_by_assignment_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute every stored or delivered error to its sensor's equipment as of the event time."""
    deliveries, warehouse = _open_deliveries_and_warehouse(spark, data_dir)
    history, _ = run_concurrently(
        spark,
        lambda: assignments.rebuild_history(deliveries, warehouse),
        lambda: bronze_loads.load_logs(deliveries, warehouse),
    )
    return assignments.attribute_errors(warehouse.bronze().errors(), history)


def orphan_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orphans, flagging those replayed into silver after loading equipment and sensors."""
    deliveries, warehouse = _open_deliveries_and_warehouse(spark, data_dir)
    silver.load_silver(warehouse)
    run_concurrently(
        spark,
        lambda: bronze_loads.load_equipment(deliveries, warehouse),
        lambda: bronze_loads.load_sensor_maps(deliveries, warehouse),
    )
    released = silver.replay_orphans(warehouse).rows
    unresolved = warehouse.table(ORPHANS).read()
    event_columns = ["id", "sensor_id", "ts_utc"]
    return released.select(
        *event_columns,
        F.lit(True).alias("released"),
        "equipment_id",
        "name",
        "group_name",
    ).unionByName(
        unresolved.select(*event_columns, F.lit(False).alias("released")),
        allowMissingColumns=True,
    )


def silver_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delivered equipment name and group changes and return the updated silver rows."""
    deliveries, warehouse = _open_deliveries_and_warehouse(spark, data_dir)
    silver.load_silver(warehouse)
    bronze_loads.merge_equipment(deliveries, warehouse)
    changed = silver.restate_silver(warehouse).rows
    return changed.select(
        "id", "equipment_id", "old_name", "name", "old_group_name", "group_name"
    )


def late_log_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly silver row counts before and after backfilling late-arriving log lines."""
    deliveries, warehouse = _open_deliveries_and_warehouse(spark, data_dir)
    initial_rows = silver.load_silver(warehouse).rows
    backfilled_rows = silver.backfill_silver(deliveries, warehouse, REPORT_DATE).rows

    def count_by_month(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy(month_of("ts_utc").alias("month_start")).agg(
            F.count("*").alias(count_column)
        )

    return (
        count_by_month(warehouse.silver.read(), "rows_after")
        .join(count_by_month(initial_rows, "rows_before"), "month_start", "left")
        .join(count_by_month(backfilled_rows, "rows_added"), "month_start", "left")
        .select("month_start", "rows_before", "rows_added", "rows_after")
        .fillna(0)
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh gold with the failures since its last build and return it with per-row change details."""
    bronze = Bronze.open(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    gold.rebuild_gold(warehouse, bronze.before(LAST_GOLD_BUILD).sensor_failures())
    new_failures = bronze.since(LAST_GOLD_BUILD).sensor_failures()
    changes = gold.refresh_gold(warehouse, new_failures, batch_id=1)
    change_details = F.struct("new_failures", "previous_group_rank", "change_type")
    unchanged_defaults = F.struct(
        F.lit(0).alias("new_failures"),
        F.col("sensor_rank_by_equipment_group").alias("previous_group_rank"),
        F.lit(UNCHANGED).alias("change_type"),
    )
    return (
        warehouse.gold.read()
        .join(
            changes.select(*GOLD.key, change_details.alias("effect")),
            list(GOLD.key),
            "left",
        )
        .withColumn("effect", F.coalesce("effect", unchanged_defaults))
        .select(*GOLD.columns, "effect.*")
    )


def _open_deliveries_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Deliveries, Warehouse]:
    settings = Settings.temporary(spark, data_dir)
    return settings.deliveries(spark), settings.warehouse(spark)


def _create_database_warehouse(spark: SparkSession) -> Warehouse:
    database = Database.from_environment() or Database.embedded(spark)
    return Warehouse.temporary(spark, database=database)


def _build_gold_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.summarise(Bronze.open(spark, data_dir).sensor_failures())


def _with_inserted_flag(load: LoadResult) -> DataFrame:
    key = list(load.table.definition.key)
    inserted = load.rows.select(*key, F.lit(True).alias("inserted"))
    return load.table.read().join(inserted, key, "left").fillna({"inserted": False})
