"""Find pairs of members within a scope that co-occur in several time slots.

Joining on the slot is quadratic in its member count. That is cheap for a cold slot but costly for
a hot one, such as a plant-wide trip or any slot of a very large group, so only cold slots are
joined directly. Members with identical sets of hot slots are deduplicated to one representative,
and representatives are joined on a blocking key: a pair of hot slots, or a single hot slot for a
high-degree representative. Blocks use a tiled join, and only the recurring pairs are expanded to
one row per slot. Blocking never misses a frequent pair.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.operators.joins import lookup, tiled_join
from faultlake.operators.series import add_row_index
from faultlake.storage.scratch import snapshot

HOT_SLOT_SIZE_SETTING = "spark.faultlake.crowdSize"
DEFAULT_HOT_SLOT_SIZE = 32

# A member is high-degree if its hot slot count exceeds this multiple of the hot slot size.
# Enumerating its slot pairs would cost more than joining it to every member of those slots.
_HIGH_DEGREE_FACTOR = 8
_BLOCKING_KEY = ["_first", "_second"]
# Sentinels for the second slot of the blocking key, for high-degree representatives of sides a and b.
_HIGH_DEGREE_BLOCKS = (-1, -2)


def cooccurrence_join(
    left: DataFrame,
    right: DataFrame,
    scope: Sequence[str],
    min_count: int,
    condition: Column,
    spanning: bool = False,
) -> DataFrame:
    """Join on scope and ``slot``, keeping all rows of pairs with at least ``min_count`` matches.

    ``left`` has one row per scope, slot and member ``a``; ``right`` likewise for member ``b``. Only
    rows satisfying ``condition`` count, and ``min_count`` must be at least 2. The result may include
    less frequent pairs, so callers must count and filter. Both inputs are read several times.

    With ``spanning``, the inputs must be the same, and the result has only enough pairs to
    preserve the connected components.
    """
    slot_key = [*scope, "slot"]
    hot_slot_size = int(
        left.sparkSession.conf.get(HOT_SLOT_SIZE_SETTING, str(DEFAULT_HOT_SLOT_SIZE))
    )
    by_slot = left.select(*slot_key).union(right.select(*slot_key)).groupBy(*slot_key)
    hot_slots = by_slot.agg(F.count("*").alias("_size")).filter(
        F.col("_size") > 2 * hot_slot_size
    )
    if hot_slots.isEmpty():
        return left.join(right, slot_key).filter(condition)

    hot_slots = add_row_index(hot_slots, ["_size", *slot_key], "_crowd")[0].drop(
        "_size"
    )
    left, right = (
        snapshot(lookup(side, hot_slots, slot_key, "left")) for side in (left, right)
    )
    is_cold = F.isnull("_crowd")
    cold_matches = (
        left.filter(is_cold).join(right.filter(is_cold), slot_key).filter(condition)
    )
    cold_matches = snapshot(cold_matches.drop("_crowd"))
    left_index, right_index = (
        _HotSlotIndex.of(
            side.filter(~is_cold),
            scope,
            member_col,
            min_count,
            hot_slot_size * _HIGH_DEGREE_FACTOR,
        )
        for side, member_col in ((left, "a"), (right, "b"))
    )
    hot_pairs = (
        _find_spanning_pairs(left_index, right_index)
        if spanning
        else _find_all_pairs(left_index, right_index)
    )
    pairs = snapshot(cold_matches.select(*scope, "a", "b").union(hot_pairs).distinct())
    return cold_matches.unionByName(
        _join_pairs_in_hot_slots(left_index, right_index, pairs).filter(condition)
    )


def find_frequent_pairs(
    occurrences: DataFrame,
    scope: Sequence[str],
    member_col: str,
    min_count: int,
    spanning: bool = False,
) -> DataFrame:
    """Return pairs ``a`` < ``b`` whose co-occurrence count (``meetings``) is at least ``min_count``.

    ``occurrences`` must be distinct. With ``spanning``, return only enough pairs to preserve the
    connected components.
    """
    return _count_frequent_pairs(
        _cooccurrence_self_join(occurrences, scope, member_col, min_count, spanning),
        scope,
        min_count,
    )


def find_frequent_cooccurrences(
    occurrences: DataFrame, scope: Sequence[str], member_col: str, min_count: int
) -> DataFrame:
    """Return the rows of :func:`find_frequent_pairs`, once per ``slot`` in which the pair co-occurs."""
    matches = snapshot(
        _cooccurrence_self_join(
            occurrences, scope, member_col, min_count, spanning=False
        )
    )
    return matches.join(
        _count_frequent_pairs(matches, scope, min_count), [*scope, "a", "b"]
    )


def _cooccurrence_self_join(
    occurrences: DataFrame,
    scope: Sequence[str],
    member_col: str,
    min_count: int,
    spanning: bool,
) -> DataFrame:
    left, right = (
        occurrences.select(*scope, "slot", F.col(member_col).alias(side))
        for side in "ab"
    )
    return cooccurrence_join(
        left, right, scope, min_count, F.col("a") < F.col("b"), spanning
    )


def _count_frequent_pairs(
    matches: DataFrame, scope: Sequence[str], min_count: int
) -> DataFrame:
    pairs = matches.groupBy(*scope, "a", "b").agg(F.count("*").alias("meetings"))
    return pairs.filter(F.col("meetings") >= min_count)


@dataclass(frozen=True)
class _HotSlotIndex:
    """Index of one join side's ``rows`` in hot slots, whose IDs (``_crowd``) ascend by slot size.

    ``profiles`` holds each member's sorted hot slot IDs, an array bounded by the time range.
    ``delegates`` holds one representative, the highest member, for each distinct profile with at
    least ``minimum`` hot slots.
    """

    scope: Sequence[str]
    member: str
    minimum: int
    busy_above: int
    rows: DataFrame
    profiles: DataFrame
    delegates: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        scope: Sequence[str],
        member_col: str,
        min_count: int,
        degree_threshold: int,
    ):
        slots_col = f"_crowds_{member_col}"
        sorted_slots = F.sort_array(F.collect_list("_crowd")).alias(slots_col)
        profiles = snapshot(df.groupBy(*scope, member_col).agg(sorted_slots))
        by_profile = profiles.filter(F.size(slots_col) >= min_count).groupBy(
            *scope, slots_col
        )
        representatives = snapshot(by_profile.agg(F.max(member_col).alias(member_col)))
        return cls(
            scope,
            member_col,
            min_count,
            degree_threshold,
            df,
            profiles,
            representatives,
        )

    @property
    def crowds(self) -> str:
        return f"_crowds_{self.member}"

    def seats(self) -> DataFrame:
        """Return one row per representative and blocking key.

        A low-degree representative gets every pair of hot slots that could be the two smallest of
        ``minimum`` shared slots. Within each hot slot, high-degree representatives of side a match
        all of side b, and those of side b match the rest of side a.
        """
        block_a, block_b = _HIGH_DEGREE_BLOCKS
        high_blocks, low_blocks = (
            ([block_a], [block_b])
            if self.member == "a"
            else ([block_a, block_b], [block_a])
        )
        prefix = F.slice(self.crowds, 1, F.size(self.crowds) - (self.minimum - 2))
        later_slots = F.filter(prefix, lambda slot_id: slot_id > F.col("_first"))

        def explode_keys(predicate: Column, second_slots: Column) -> DataFrame:
            with_first = self.delegates.filter(predicate).withColumn(
                "_first", F.explode(self.crowds)
            )
            keyed = with_first.withColumn("_second", F.explode(second_slots))
            return keyed.select(*self.scope, self.member, *_BLOCKING_KEY)

        is_high_degree = F.size(self.crowds) > self.busy_above
        low_degree_keys = explode_keys(
            ~is_high_degree, F.concat(F.lit(low_blocks), later_slots)
        )
        return low_degree_keys.union(explode_keys(is_high_degree, F.lit(high_blocks)))

    def in_person(self, pairs: DataFrame) -> DataFrame:
        """Expand this side's representative in ``pairs`` to every member it represents."""
        representatives = self.delegates.withColumnRenamed(self.member, "_delegate")
        members = lookup(
            self.profiles, representatives, [*self.scope, self.crowds]
        ).drop(self.crowds)
        pairs = pairs.withColumnRenamed(self.member, "_delegate")
        expanded = lookup(
            snapshot(members), snapshot(pairs), [*self.scope, "_delegate"]
        )
        return expanded.select(*self.scope, "a", "b")


def _find_all_pairs(left: _HotSlotIndex, right: _HotSlotIndex) -> DataFrame:
    """Return all member pairs that share at least ``left.minimum`` hot slots."""
    candidates = tiled_join(left.seats(), right.seats(), [*left.scope, *_BLOCKING_KEY])
    return left.in_person(
        right.in_person(_verify_candidate_pairs(left, right, candidates))
    )


def _find_spanning_pairs(left: _HotSlotIndex, right: _HotSlotIndex) -> DataFrame:
    """Return a subset of :func:`_find_all_pairs` with the same connected components.

    Representatives that share a hub are already connected, so the largest hub group in a block is
    joined only to the other groups. A block with a single group generates no candidates.
    """
    scope = left.scope
    block_key = [*left.scope, *_BLOCKING_KEY]
    hubs = _assign_hubs(left)
    block_members = snapshot(left.seats().join(hubs, [*scope, "a"]))
    hub_counts = block_members.groupBy(*block_key, "_hub").count().groupBy(*block_key)
    largest_hubs = snapshot(hub_counts.agg(F.max_by("_hub", "count").alias("_host")))
    is_other_hub = F.col("_hub") != F.col("_host")
    left_df = lookup(block_members, largest_hubs, block_key).select(
        *block_key, "a", is_other_hub.alias("_meets_all")
    )
    right_df = right.seats().join(hubs.withColumnRenamed("a", "b"), [*scope, "b"])
    match_flag = F.explode(
        F.when(is_other_hub, F.lit([True, False])).otherwise(F.lit([True]))
    )
    right_df = lookup(snapshot(right_df), largest_hubs, block_key).select(
        *block_key, "b", match_flag.alias("_meets_all")
    )
    candidates = tiled_join(
        snapshot(left_df), snapshot(right_df), [*block_key, "_meets_all"]
    )
    same_profile_pairs = left.in_person(
        left.delegates.select(*scope, "a", F.col("a").alias("b"))
    )
    edges = (
        _verify_candidate_pairs(left, right, candidates)
        .union(hubs)
        .union(same_profile_pairs)
    )
    return edges.select(
        *scope, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )


def _assign_hubs(index: _HotSlotIndex) -> DataFrame:
    """Assign each representative ``a`` a ``_hub`` sharing enough hot slots, defaulting to itself.

    The candidates are the highest-degree representative in each of its hot slots.
    """
    member_key = [*index.scope, "a"]
    degree_order = F.struct(F.size(index.crowds), "a").alias("_busyness")
    slot_members = index.delegates.select(
        *member_key, degree_order, F.explode(index.crowds).alias("_crowd")
    )
    slot_hubs = snapshot(
        slot_members.groupBy("_crowd").agg(F.max("_busyness")["a"].alias("_hub"))
    )
    shared_counts = (
        lookup(slot_members, slot_hubs, ["_crowd"]).groupBy(*member_key, "_hub").count()
    )
    hub = F.when(
        F.max("count") >= index.minimum, F.max_by("_hub", F.struct("count", "_hub"))
    )
    return snapshot(
        shared_counts.groupBy(*member_key).agg(F.coalesce(hub, "a").alias("_hub"))
    )


def _verify_candidate_pairs(
    left: _HotSlotIndex, right: _HotSlotIndex, candidates: DataFrame
) -> DataFrame:
    """Keep the candidate representative pairs that share at least ``left.minimum`` hot slots."""
    scope = left.scope
    passes_prefilter = (F.count("*") >= left.minimum) | (F.max("_second") >= 0)
    return (
        candidates.groupBy(*scope, "a", "b")
        .agg(passes_prefilter.alias("_promising"))
        .filter("_promising")
        .join(left.delegates, [*scope, "a"])
        .join(right.delegates, [*scope, "b"])
        .filter(F.size(F.array_intersect(left.crowds, right.crowds)) >= left.minimum)
        .select(*scope, "a", "b")
    )


def _join_pairs_in_hot_slots(
    left: _HotSlotIndex, right: _HotSlotIndex, pairs: DataFrame
) -> DataFrame:
    """Return the joined rows for ``pairs`` in each hot slot they share."""
    scope = left.scope
    shared_slot = F.explode(F.array_intersect(left.crowds, right.crowds)).alias(
        "_crowd"
    )
    for side in (left, right):
        pairs = lookup(pairs, side.profiles, [*scope, side.member])
    matches = snapshot(pairs.select(*scope, "a", "b", shared_slot))
    matches = lookup(matches, left.rows, [*scope, "a", "_crowd"])
    return lookup(matches, right.rows.drop("slot"), [*scope, "b", "_crowd"]).drop(
        "_crowd"
    )
