"""Failure co-occurrence analysis for sensors and equipment."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlake.functions.clock import HOUR, slot_index
from faultlake.operators.graph import connected_components
from faultlake.operators.joins import lookup
from faultlake.operators.overlap import find_frequent_cooccurrences, find_frequent_pairs
from faultlake.sources.bronze import Bronze
from faultlake.storage.scratch import snapshot

SLOT_WIDTH = timedelta(minutes=10)
MIN_SHARED_SLOTS = 3


def find_cofailing_sensor_pairs(
    bronze: Bronze, min_shared: int = MIN_SHARED_SLOTS
) -> DataFrame:
    """Find sensor pairs on the same equipment that co-fail in at least ``min_shared`` slots."""
    failure_slots = _get_failure_slots(bronze, "equipment_id", "sensor_id", SLOT_WIDTH)
    pairs = find_frequent_pairs(
        failure_slots, ["equipment_id"], "sensor_id", min_shared
    )
    pairs = pairs.toDF("equipment_id", "sensor_a", "sensor_b", "shared_slots")
    slot_counts = failure_slots.groupBy("sensor_id").count()
    return (
        pairs.join(slot_counts.toDF("sensor_a", "slots_a"), "sensor_a")
        .join(slot_counts.toDF("sensor_b", "slots_b"), "sensor_b")
        .select(*pairs.columns, "slots_a", "slots_b")
        .withColumn(
            "jaccard", F.expr("shared_slots / (slots_a + slots_b - shared_slots)")
        )
    )


def cluster_cofailing_equipment(
    bronze: Bronze, min_shared: int = MIN_SHARED_SLOTS
) -> DataFrame:
    """Cluster each group's equipment by the connected components of its co-failure graph."""
    failure_slots = _get_failure_slots(bronze, "group_name", "equipment_id", SLOT_WIDTH)
    edges = find_frequent_pairs(
        failure_slots, ["group_name"], "equipment_id", min_shared, spanning=True
    )
    components = connected_components(edges.selectExpr("a AS source", "b AS target"))
    components = components.toDF("equipment_id", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    clustered = lookup(components, cluster_sizes, ["cluster_id"])
    return bronze.equipment.join(clustered, "equipment_id", "left").select(
        "equipment_id",
        "group_name",
        F.coalesce("cluster_id", "equipment_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def mine_frequent_sensor_sets(
    bronze: Bronze, min_baskets: int = MIN_SHARED_SLOTS, max_size: int = 4
) -> DataFrame:
    """Mine frequent itemsets of sensors that fail on the same equipment in the same clock hour.

    Itemsets are extended as in Eclat: two frequent itemsets with the same prefix are merged if
    they share enough baskets. Sensors are ordered by ascending frequency, so a sensor that
    co-occurs with all others ends up as the last item rather than in the prefix.
    """
    failure_slots = _get_failure_slots(bronze, "equipment_id", "sensor_id", HOUR)
    support_count = F.count("*").over(Window.partitionBy("sensor_id")).alias("baskets")
    occurrences = failure_slots.select(
        "equipment_id",
        "slot",
        F.array().cast("array<bigint>").alias("stem"),
        F.struct(support_count, "sensor_id").alias("last"),
    )
    levels = []
    for _ in range(2, max_size + 1):
        extended = find_frequent_cooccurrences(
            occurrences, ["equipment_id", "stem"], "last", min_baskets
        )
        prefix = F.array_append("stem", F.col("a.sensor_id")).alias("stem")
        occurrences = snapshot(
            extended.select(
                "equipment_id", "slot", prefix, F.col("b").alias("last"), "meetings"
            )
        )
        levels.append(occurrences)

    sensor_ids = F.sort_array(F.array_append("stem", F.col("last.sensor_id")))
    itemsets = reduce(DataFrame.union, levels).select(
        "equipment_id",
        F.array_join(sensor_ids.cast("array<string>"), ",").alias("sensor_ids"),
        F.size(sensor_ids).alias("set_size"),
        F.col("meetings").alias("baskets"),
    )
    basket_totals = failure_slots.groupBy("equipment_id").agg(
        F.count_distinct("slot").alias("filled")
    )
    with_totals = lookup(itemsets.distinct(), basket_totals, ["equipment_id"])
    return with_totals.withColumn("support", F.col("baskets") / F.col("filled")).drop(
        "filled"
    )


def _get_failure_slots(
    bronze: Bronze, group_col: str, item_col: str, width: timedelta
) -> DataFrame:
    slots = bronze.failures().select(
        group_col, item_col, slot_index("ts_utc", width).alias("slot")
    )
    return snapshot(slots.distinct())
