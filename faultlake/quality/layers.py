"""Reconciliation checks for lost or duplicated readings across bronze, silver and gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.errors import DataError
from faultlake.functions.clock import day_of
from faultlake.functions.messages import is_error
from faultlake.sources.bronze import UNKNOWN_EQUIPMENT, UNKNOWN_SENSOR
from faultlake.storage.scratch import snapshot
from faultlake.warehouse import Warehouse


class ReconciliationError(DataError):
    """Raised when the counts of two layers do not match."""


def daily_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return daily counts of bronze rows, rows excluded from silver by reason, and silver rows."""
    bronze = warehouse.bronze()
    day = day_of("ts_utc").alias("reading_date")
    bronze_counts = bronze.readings.groupBy(day).agg(
        F.count("*").alias("bronze_rows"), F.count_if(~is_error()).alias("non_errors")
    )
    reasons = (UNKNOWN_SENSOR, UNKNOWN_EQUIPMENT)
    orphan_counts = (
        bronze.judged_errors()
        .groupBy(day)
        .agg(
            *(F.count_if(F.col("reason") == reason).alias(reason) for reason in reasons)
        )
    )
    silver_counts = (
        warehouse.silver.read().groupBy(day).agg(F.count("*").alias("silver_rows"))
    )
    daily_counts = bronze_counts.join(orphan_counts, "reading_date", "left").join(
        silver_counts, "reading_date", "full"
    )
    return daily_counts.fillna(0)


def check_gold(warehouse: Warehouse) -> None:
    """Raise :class:`ReconciliationError` unless gold's failure total equals silver's row count."""
    silver_count = warehouse.silver.read().count()
    gold_total = warehouse.gold.read().agg(F.sum("sensor_failures")).first()[0] or 0
    if gold_total != silver_count:
        raise ReconciliationError(
            f"silver has {silver_count} failures but gold has {gold_total}"
        )


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Return the daily row counts, or raise :class:`ReconciliationError` on a layer mismatch."""
    daily_counts = snapshot(daily_row_counts(warehouse))
    mismatches = daily_counts.filter(
        "bronze_rows != non_errors + unknown_sensor + unknown_equipment + silver_rows"
    )
    days, first_day = mismatches.agg(F.count("*"), F.min("reading_date")).first()
    if days:
        raise ReconciliationError(
            f"bronze and silver disagree on {days} day(s) from {first_day}"
        )
    check_gold(warehouse)
    return daily_counts
