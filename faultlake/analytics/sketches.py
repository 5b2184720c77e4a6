"""Approximate aggregations using single-pass, mergeable sketches of a fixed size per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.analytics.readings import unpivot_finite_metrics
from faultlake.functions.clock import month_of
from faultlake.sources.bronze import Bronze
from faultlake.storage.definition import Definition
from faultlake.warehouse import Warehouse

SENSOR_SKETCHES = Definition(
    "gold.failing_sensor_sketches",
    "group_name string, month_start date, failures bigint, sensors binary",
    key=("group_name", "month_start"),
)

# 2^13 HyperLogLog registers: 8 kB at most, and a standard error of 1.2%.
_HLL_LG_CONFIG_K = 13
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 4000
# With this many counters, the count error is less than 0.03% of all rows.
_MAX_TRACKED_SENSORS = 10_000
# Pre-aggregate each month's sketches in this many salt buckets so no single task merges them all.
_NUM_SALT_BUCKETS = 512


def store_sensor_sketches(failures: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write an HLL sketch of failing sensors per group and month, and return the stored table."""
    table = warehouse.table(SENSOR_SKETCHES)
    table.replace(
        failures.groupBy("group_name", month_of("ts_utc").alias("month_start")).agg(
            F.count("*").alias("failures"),
            F.hll_sketch_agg("sensor_id", _HLL_LG_CONFIG_K).alias("sensors"),
        )
    )
    return table.read()


def estimate_failing_sensors(sketches: DataFrame) -> DataFrame:
    """Sum failures and estimate distinct failing sensors over a cube of group and month."""
    all_groups = F.isnull("group_name")
    all_months = F.isnull("month_start")
    grain = (
        F.when(all_groups & all_months, "fleet")
        .when(all_groups, "month")
        .when(all_months, "group")
    )
    merged = sketches.cube("group_name", "month_start").agg(
        F.sum("failures").alias("failures"),
        F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("failing_sensors"),
    )
    return merged.filter("failures > 0").select(
        grain.otherwise("group_month").alias("grain"), "*"
    )


def estimate_reading_quantiles(
    bronze: Bronze, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of finite readings by group, message level and metric."""
    key_cols = ["group_name", "type_msg", "metric"]
    probabilities = [percent / 100 for percent in percents]
    summaries = (
        unpivot_finite_metrics(
            bronze.locate(bronze.readings), ["group_name", "type_msg"]
        )
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    estimates_by_percent = F.map_from_arrays(F.lit(list(percents)), "estimates")
    exploded = summaries.select(
        "*", F.explode(estimates_by_percent).alias("pct", "estimate")
    )
    return exploded.select(*key_cols, "pct", "value_count", "estimate")


def find_noisiest_sensors(readings: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find sensors whose estimated share of a month's messages exceeds ``min_share``."""
    top_k = int(1 / min_share) + 1
    sketch_sql = f"approx_top_k_accumulate(sensor_id, {max(top_k, _MAX_TRACKED_SENSORS)}) AS sketch"
    salted_groups = readings.groupBy(
        month_of("ts_utc").alias("month_start"),
        F.spark_partition_id() % _NUM_SALT_BUCKETS,
    )
    monthly_top_k = (
        salted_groups.agg(F.count("*").alias("size"), F.expr(sketch_sql))
        .groupBy("month_start")
        .agg(
            F.sum("size").alias("month_total"),
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch), {top_k}) AS top"
            ),
        )
    )
    exploded = monthly_top_k.select(
        "month_start",
        F.inline("top").alias("sensor_id", "estimated_count"),
        "month_total",
    )
    return exploded.filter(F.col("estimated_count") > min_share * F.col("month_total"))
