"""Constraint checks for tables stored without a database to enforce them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.sources.bronze import UNKNOWN_EQUIPMENT, UNKNOWN_SENSOR, Bronze
from faultlake.storage.catalog import EQUIPMENT, READINGS, SENSORS
from faultlake.storage.definition import Definition


def audit_bronze(bronze: Bronze) -> DataFrame:
    """Return one row per bronze table and ``rule``, with the number of ``violations``."""
    results = [
        audit_table(EQUIPMENT, bronze.equipment),
        audit_table(SENSORS, bronze.sensors),
        audit_table(READINGS, bronze.readings),
        _audit_foreign_key(
            SENSORS, UNKNOWN_EQUIPMENT, bronze.sensors, bronze.equipment, "equipment_id"
        ),
        _audit_foreign_key(
            READINGS, UNKNOWN_SENSOR, bronze.readings, bronze.sensors, "sensor_id"
        ),
    ]
    return reduce(DataFrame.union, results)


def audit_table(definition: Definition, df: DataFrame) -> DataFrame:
    """Count violations of each rule of a keyed table. A key with n rows has n - 1 duplicates."""
    rules = definition.rules
    per_key = df.groupBy(*definition.key).agg(
        (F.count("*") - 1).alias("repeated_key"),
        *(
            F.expr(f"count_if({predicate}) AS {rule}")
            for rule, predicate in rules.items()
        ),
    )
    return _count_violations(
        definition, per_key, {rule: F.sum(rule) for rule in [*rules, "repeated_key"]}
    )


def _audit_foreign_key(
    definition: Definition,
    rule: str,
    child: DataFrame,
    parent: DataFrame,
    join_key: str,
) -> DataFrame:
    unmatched_keys = child.groupBy(join_key).count().join(parent, join_key, "left_anti")
    return _count_violations(definition, unmatched_keys, {rule: F.sum("count")})


def _count_violations(
    definition: Definition, df: DataFrame, totals: Mapping[str, Column]
) -> DataFrame:
    counts = df.agg(
        *(F.zeroifnull(total).alias(rule) for rule, total in totals.items())
    )
    table_name = F.lit(definition.name).alias("table_name")
    return counts.unpivot([table_name], list(totals), "rule", "violations")
