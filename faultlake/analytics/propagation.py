"""Failure propagation between equipment in the same group."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.analytics.episodes import compute_episode_spans
from faultlake.functions.clock import elapsed, slot_index
from faultlake.operators.graph import page_rank, find_reachable_nodes
from faultlake.operators.overlap import cooccurrence_join
from faultlake.plans.reports import worst_in_group
from faultlake.sources.bronze import Bronze
from faultlake.storage.scratch import snapshot

# Less than half the episode gap, so two adjacent slots hold at most one start per equipment.
PROPAGATION_WINDOW = timedelta(minutes=10)


def links(bronze: Bronze, min_occurrences: int = 2) -> DataFrame:
    """Find directed equipment pairs in a group where one's episodes repeatedly follow the other's."""
    episode_starts = snapshot(compute_episode_spans(bronze).drop("ended_at"))
    slot = slot_index("started_at", PROPAGATION_WINDOW)
    sources = episode_starts.select(
        "group_name",
        F.explode(F.array(slot, slot + 1)).alias("slot"),
        F.col("equipment_id").alias("a"),
        F.col("started_at").alias("led_at"),
    )
    targets = episode_starts.select(
        "group_name", slot.alias("slot"), F.col("equipment_id").alias("b"), "started_at"
    )
    delay = elapsed("led_at", "started_at")
    is_within_window = (delay > 0) & (delay <= PROPAGATION_WINDOW.total_seconds())
    return (
        cooccurrence_join(
            sources, targets, ["group_name"], min_occurrences, is_within_window
        )
        .withColumnsRenamed({"a": "from_equipment_id", "b": "to_equipment_id"})
        .groupBy("from_equipment_id", "to_equipment_id", "group_name")
        .agg(
            F.count("*").alias("followed_episodes"),
            F.avg(delay).alias("avg_delay_seconds"),
        )
        .filter(F.col("followed_episodes") >= min_occurrences)
    )


def compute_origin_scores(
    bronze: Bronze, num_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the reversed propagation graph; high scores mark likely failure origins."""
    reversed_edges = links(bronze).selectExpr(
        "to_equipment_id AS source",
        "from_equipment_id AS target",
        "followed_episodes AS weight",
    )
    scores = page_rank(reversed_edges, num_iterations, damping).toDF(
        "equipment_id", "origin_score"
    )
    return bronze.equipment.drop("name").join(scores, "equipment_id")


def trace_failure_cascades(bronze: Bronze) -> DataFrame:
    """Return the equipment reachable from each group's worst asset, with hop counts."""
    origins = worst_in_group(bronze.equipment_failures()).selectExpr(
        "equipment_id AS origin"
    )
    edges = links(bronze).selectExpr(
        "from_equipment_id AS source", "to_equipment_id AS target"
    )
    reachable = find_reachable_nodes(origins, edges).toDF(
        "origin_id", "equipment_id", "hops"
    )
    return reachable.join(bronze.equipment, "equipment_id").select(
        "group_name", *reachable.columns
    )
