"""Dashboard reports. Each takes silver, gold, or any DataFrame with the required columns.

Every sort ends with a key, which makes it deterministic and avoids partition skew when many rows tie.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.errors import DataError
from faultlake.operators.ranking import first_per_key
from faultlake.operators.search import search
from faultlake.session import run_concurrently
from faultlake.storage.folders import Folder
from faultlake.storage.scratch import measured_snapshot
from faultlake.warehouse import Warehouse


class StaleGoldError(DataError):
    """Raised when gold is out of sync with the current silver table."""


def total_failures(silver: DataFrame) -> DataFrame:
    """Return a single row with the total number of failures."""
    return silver.agg(F.count("*").alias("total_failures"))


def equipment_totals(gold: DataFrame) -> DataFrame:
    """Return equipment failure totals in descending order, one row per failing sensor."""
    ordered = gold.orderBy(F.desc("total_failures"), "equipment_id", "sensor_id")
    return ordered.select("equipment_id", "name", "total_failures")


def equipment_chart(gold: DataFrame) -> DataFrame:
    """Return failure totals in descending order, one row per piece of equipment."""
    totals = gold.select("equipment_id", "name", "total_failures")
    return totals.distinct().orderBy(F.desc("total_failures"), "equipment_id")


def top_equipment(gold: DataFrame) -> DataFrame:
    """Return the equipment with the most failures, breaking ties by ascending name, then id."""
    totals = gold.select("equipment_id", "name", "total_failures")
    return totals.orderBy(F.desc("total_failures"), "name", "equipment_id").limit(1)


def worst_in_group(gold: DataFrame) -> DataFrame:
    """Return each group's equipment with the most failures; ties break as in :func:`top_equipment`."""
    totals = gold.select("group_name", "equipment_id", "name", "total_failures")
    return first_per_key(
        totals, ["group_name"], [-F.col("total_failures"), "name", "equipment_id"]
    )


def top_equipment_per_group(gold: DataFrame) -> DataFrame:
    """Return the name and failure total of each group's top failing equipment, in descending order."""
    top_per_group = worst_in_group(gold).drop("equipment_id")
    return top_per_group.orderBy(F.desc("total_failures"), "group_name")


def group_average(gold: DataFrame) -> DataFrame:
    """Return failing equipment with its group's average failures per failing asset, ascending."""
    averages = gold.select(
        "equipment_id", "name", "group_name", "avg_failures_per_asset"
    )
    return averages.distinct().orderBy("avg_failures_per_asset", "equipment_id")


def sensor_ranking(gold: DataFrame) -> DataFrame:
    """Return each failing sensor with its rank within its equipment and within its group."""
    ranking = gold.drop("total_failures", "avg_failures_per_asset")
    return ranking.orderBy("equipment_id", "sensor_rank_by_equipment", "sensor_id")


# Report builders by name. Each takes the silver and gold DataFrames.
REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "total_failures": lambda silver, gold: total_failures(silver),
    "equipment_totals": lambda silver, gold: equipment_totals(gold),
    "equipment_chart": lambda silver, gold: equipment_chart(gold),
    "top_equipment": lambda silver, gold: top_equipment(gold),
    "top_equipment_per_group": lambda silver, gold: top_equipment_per_group(gold),
    "group_average": lambda silver, gold: group_average(gold),
    "sensor_ranking": lambda silver, gold: sensor_ranking(gold),
}

# Column labels for the dashboard's three tables. The dashboard is in Portuguese.
_EQUIPMENT_LABELS = {
    "equipment_id": "ID Equipamento",
    "name": "Nome do Equipamento",
    "group_name": "Grupo",
}
LABELS = {
    "top_equipment_per_group": {
        "group_name": "Grupo",
        "name": "Equipamento",
        "total_failures": "Total de Falhas",
    },
    "group_average": {
        **_EQUIPMENT_LABELS,
        "avg_failures_per_asset": "Média de Falhas por Ativo",
    },
    "sensor_ranking": {
        **_EQUIPMENT_LABELS,
        "sensor_id": "ID Sensor",
        "sensor_failures": "Total Falhas",
        "sensor_rank_by_equipment": "Rank no Equipamento",
        "sensor_rank_by_equipment_group": "Rank no Grupo",
    },
}
_ROW_KEYS = {
    "top_equipment_per_group": "group_name",
    "group_average": "equipment_id",
    "sensor_ranking": "sensor_id",
}
_VALUE_COLUMNS = {
    "string": "text_value",
    "bigint": "integer_value",
    "double": "average_value",
}


def build_dashboard_reports(silver: DataFrame, gold: DataFrame) -> dict[str, DataFrame]:
    """Build the five published reports by name, from silver and gold snapshots whose totals must match."""
    (total_report, silver_total), (gold, gold_total) = run_concurrently(
        silver.sparkSession,
        partial(measured_snapshot, total_failures(silver), F.sum("total_failures")),
        partial(measured_snapshot, gold, F.sum("sensor_failures")),
    )
    if silver_total != (gold_total or 0):
        raise StaleGoldError(
            f"silver has {silver_total} failures but gold has {gold_total or 0}"
        )
    return {
        "report_total_failures": total_report,
        "report_equipment_totals": equipment_totals(gold),
        "report_top_equipment_per_group": top_equipment_per_group(gold),
        "report_group_average": group_average(gold),
        "report_sensor_ranking": sensor_ranking(gold),
    }


def labelled(
    name: str,
    gold: DataFrame,
    patterns: Mapping[str, str] | None = None,
    literal: bool = False,
) -> DataFrame:
    """Rename a report's columns to their ``LABELS`` and filter it by label with :func:`search`."""
    report = REPORTS[name](None, gold)
    labelled_report = report.select(
        *(report[column].alias(label) for column, label in LABELS[name].items())
    )
    return search(labelled_report, patterns or {}, literal)


def unpivot_report(name: str, table: DataFrame) -> DataFrame:
    """Unpivot a :func:`labelled` report to one row per cell, with one value column per data type."""
    cells = (
        F.struct(
            F.lit(column_no).alias("column_no"),
            F.lit(label).alias("label"),
            *(
                (
                    table[label]
                    if value_type == source_type
                    else F.lit(None).cast(value_type)
                ).alias(value_column)
                for value_type, value_column in _VALUE_COLUMNS.items()
            ),
        )
        for column_no, (label, source_type) in enumerate(table.dtypes, 1)
    )
    row_key = table[LABELS[name][_ROW_KEYS[name]]].cast("string").alias("row_key")
    return table.select(
        F.lit(f"report_{name}").alias("report"), row_key, F.inline(F.array(*cells))
    )


def publish_dashboard(warehouse: Warehouse) -> DataFrame:
    """Publish all five reports atomically and return the row count of each ``report``.

    Reports are written to the inactive one of two folders. A single release marker activates that
    folder only after all writes succeed, so a failed refresh leaves the previous reports intact.
    """
    release = _get_latest_release(warehouse) + 1
    reports = build_dashboard_reports(warehouse.silver.read(), warehouse.gold.read())
    writes = (
        partial(
            report.write.parquet, _report_path(warehouse, release, name), "overwrite"
        )
        for name, report in reports.items()
    )
    run_concurrently(warehouse.spark, *writes)
    Folder(
        warehouse.spark, f"{warehouse.root}/dashboard/releases/release={release}"
    ).make()
    counts = (
        read_published_report(warehouse, name).agg(
            F.lit(name).alias("report"), F.count("*").alias("row_count")
        )
        for name in reports
    )
    return reduce(DataFrame.union, counts)


def read_published_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Read one of the five reports from the latest published release."""
    return warehouse.spark.read.parquet(
        _report_path(warehouse, _get_latest_release(warehouse), name)
    )


def _get_latest_release(warehouse: Warehouse) -> int:
    releases = Folder(warehouse.spark, f"{warehouse.root}/dashboard/releases")
    return max(map(int, releases.partition_values("release")), default=0)


def _report_path(warehouse: Warehouse, release: int, name: str) -> str:
    return f"{warehouse.root}/dashboard/{'odd' if release % 2 else 'even'}/{name}"
