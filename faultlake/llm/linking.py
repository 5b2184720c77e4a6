"""Build connected components from hash buckets without comparing all pairs in each bucket.

Each member is first compared with one pivot from its bucket, which links a cluster of near
duplicates in linear time. Members of the same group need no comparison, so a bucket is resolved
once it contains a single group. Pivot rounds continue while they resolve enough pairs. The
remaining pairs are filtered in tiles of bounded size, so no link is missed and no large bucket is
processed by a single task.
"""

from itertools import count
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlake.llm.corpus import disable_broadcast, stored, store_with_metrics
from faultlake.operators.graph import connected_components
from faultlake.operators.joins import HOT_KEY_FRACTION, has_hot_key, salted_join
from faultlake.operators.sizing import get_shuffle_partitions, limit_partitions

# Up to this many unresolved pairs per member, filtering them is cheaper than another pivot round.
_PAIR_COUNT_THRESHOLD = 16
# A pivot round is worthwhile if it resolves this fraction of the pairs, or this many per member.
_PAYING_SHARE, _PAYING_PAIRS = 0.3, 2048
_TILE_SIDE = 512
_SAMPLED_SHARE = 0.01
_MAX_HOT_KEYS = int(1 / HOT_KEY_FRACTION)


class Similarity(Protocol):
    """Interface for comparing items that share a bucket."""

    def alike(self, pairs: DataFrame) -> DataFrame:
        """Return ``source`` and ``target`` for pairs whose ``one`` and ``other`` are similar."""

    def traits(self, values: DataFrame) -> DataFrame:
        """Return a compact ``trait`` per ``item``. Items with no possible match may be omitted."""

    def plausible(self, left: Column, right: Column, bucket: Column) -> Column:
        """Prefilter a pair by its traits. A similar pair must pass in at least one shared bucket."""


def filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Return the ``bucket`` and ``item`` rows, with nearly all singleton buckets removed."""
    return stored(
        compute_bucket_sizes(members, F.col("bucket")).select("bucket", "item")
    )


def compute_bucket_sizes(items: DataFrame, bucket: Column) -> DataFrame:
    """Return the rows of :func:`filter_shared_buckets`, unmaterialised, with the bucket ``size``.

    Most buckets are singletons, so map-side aggregation would save nothing. Hot buckets are
    detected from a sample; they are salted, keep all their rows and have a null size. Rows are
    partitioned by ``share``, the salted bucket key. ``bucket`` may be a generator expression that
    yields several buckets per item.
    """
    member_cols = bucket.alias("bucket"), "item"
    is_hot = has_hot_key(
        items.sample(_SAMPLED_SHARE, seed=0).select(*member_cols), ["bucket"]
    )
    # A small salt would make a hot bucket's key collide with a neighbouring key.
    salt = F.when(
        is_hot, F.xxhash64(F.pmod(F.hash("item"), get_shuffle_partitions(items)))
    ).otherwise(0)
    members = items.select(*member_cols).withColumn(
        "share", F.col("bucket").bitwiseXOR(salt)
    )
    counted = members.withColumn("size", F.count("*").over(Window.partitionBy("share")))
    shared = counted.filter(is_hot | (F.col("size") > 1))
    return shared.withColumn("size", F.when(~is_hot, F.col("size")))


def linked_groups(
    members: DataFrame, values: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each linked ``item`` with its ``group``, the smallest item in its connected component.

    Two items are linked if they share a ``bucket`` in ``members`` and their values are similar.
    ``values`` holds the ``item`` and ``value`` of each member.
    """
    members = members.withColumn("group", F.col("item"))
    groups = members.select("item", "group").limit(0)
    n_members, prev_pairs = members.count(), None
    for iteration in count():
        buckets, n_members, unresolved_pairs = _find_unresolved_buckets(
            members, n_members, iteration
        )
        if not n_members:
            return groups
        members = stored(_join_bucket_stats(members, buckets, n_members))
        if iteration:
            values = stored(
                values.join(
                    disable_broadcast(members.select("item")), "item", "left_semi"
                )
            )
            min_progress = min(_PAYING_SHARE * prev_pairs, _PAYING_PAIRS * n_members)
            if (
                unresolved_pairs <= _PAIR_COUNT_THRESHOLD * n_members
                or prev_pairs - unresolved_pairs < min_progress
            ):
                break
        prev_pairs = unresolved_pairs
        pivot_pairs = members.filter("`group` != pivot.group").select(
            "item", "pivot.item"
        )
        pairs = limit_partitions(
            pivot_pairs.toDF("source", "target").distinct(), n_members
        )
        groups = _merge_linked_groups(
            groups, similarity.alike(join_pair_values(stored(pairs), values))
        )
        # Drop the pivots: each has been compared with every bucket member outside its own group.
        remaining = members.filter("item != pivot.item").select("bucket", "item")
        regrouped = remaining.join(disable_broadcast(groups), "item", "left")
        members = regrouped.withColumn("group", F.coalesce("group", "item"))

    traits = disable_broadcast(similarity.traits(values))
    members = stored(members.select("bucket", "item", "group").join(traits, "item"))
    buckets, n_members, _ = _find_unresolved_buckets(members, n_members)
    if not n_members:
        return groups
    pairs = stored(
        _generate_candidate_pairs(
            _join_bucket_stats(members, buckets, n_members), similarity
        )
    )
    return _merge_linked_groups(
        groups, similarity.alike(join_pair_values(pairs, values))
    )


def _find_unresolved_buckets(
    members: DataFrame, size: int, iteration: int = 0
) -> tuple[DataFrame, int, float]:
    """Return the multi-group buckets, their member count and their estimated unresolved pair count.

    Each bucket has its ``size``, its ``largest`` group, the number of members outside that group
    (``outsiders``) and a ``pivot``.
    """
    group_stats = members.groupBy("bucket", "group").agg(
        F.count("*").alias("part"), F.min("item").alias("item")
    )
    buckets = group_stats.groupBy("bucket").agg(
        F.sum("part").alias("size"),
        F.max_by("group", "part").alias("largest"),
        (F.sum("part") - F.max("part")).alias("outsiders"),
        F.min_by(
            F.struct("item", "group"), F.xxhash64("group", F.lit(iteration))
        ).alias("pivot"),
    )
    return store_with_metrics(
        limit_partitions(buckets.filter(F.col("outsiders") > 0), size),
        F.sum("size"),
        F.sum(F.col("size").cast("double") * F.col("outsiders")),
    )


def _join_bucket_stats(members: DataFrame, buckets: DataFrame, total: int) -> DataFrame:
    """Join members to their bucket statistics.

    Hot buckets are salted. The largest is always salted, so the query plan is the same for any data.
    """
    largest = (
        buckets.select("bucket", "size").orderBy(F.desc("size")).take(_MAX_HOT_KEYS)
    )
    hot_buckets = [
        row
        for row in largest
        if row["size"] > max(HOT_KEY_FRACTION * total, _TILE_SIDE)
    ]
    hot_keys_sql = ", ".join(str(row["bucket"]) for row in hot_buckets or largest[:1])
    is_hot = F.expr(f"bucket IN ({hot_keys_sql})" if hot_keys_sql else "false")
    # There are far fewer buckets than members, so use a shuffle hash join to avoid sorting members.
    return salted_join(members, buckets.hint("shuffle_hash"), ["bucket"], is_hot)


def _generate_candidate_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return cross-group candidate pairs without self-joining a bucket's largest group."""
    in_largest_group = F.col("group") == F.col("largest")
    member = F.struct("item", "group", "trait", in_largest_group.alias("inside"))
    n_rows, n_columns = (
        F.ceil(F.col(count_col) / _TILE_SIDE) for count_col in ("outsiders", "size")
    )
    left = members.filter(~in_largest_group).select(
        "bucket",
        F.pmod(F.xxhash64("item"), n_rows).alias("row"),
        F.explode(F.sequence(F.lit(0), n_columns - 1)).alias("column"),
        member.alias("one"),
    )
    right = members.select(
        "bucket",
        F.explode(F.sequence(F.lit(0), n_rows - 1)).alias("row"),
        F.pmod(F.xxhash64("item"), n_columns).alias("column"),
        member.alias("other"),
    )
    # Tiles are already the right size, so adaptive execution should not coalesce or split them.
    tile_keys = ["bucket", "row", "column"]
    n_partitions = get_shuffle_partitions(members)
    left, right = (side.repartition(n_partitions, *tile_keys) for side in (left, right))
    candidates = left.join(disable_broadcast(right), tile_keys).filter(
        (F.col("other.inside") | (F.col("one.group") < F.col("other.group")))
        & similarity.plausible(
            F.col("one.trait"), F.col("other.trait"), F.col("bucket")
        )
    )
    return (
        candidates.select("one.item", "other.item").toDF("source", "target").distinct()
    )


def join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join both values onto each pair, salting hot items in proportion to their pair count."""
    joined = pairs
    for join_key, other_key, value_col in (
        ("source", "target", "one"),
        ("target", "source", "other"),
    ):
        hot_keys = pairs.groupBy(join_key).count().filter(F.col("count") > _TILE_SIDE)
        hot_keys = hot_keys.orderBy(F.desc("count"), join_key).take(_MAX_HOT_KEYS)
        cases = "".join(
            f"WHEN {item} THEN {-(-n // _TILE_SIDE)} " for item, n in hot_keys
        )
        n_salts = F.expr(f"CASE {join_key} {cases} ELSE 1 END" if cases else "1")
        salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        replicated = values.toDF(join_key, value_col).withColumn("salt", salts)
        salted = joined.withColumn("salt", F.pmod(F.hash(other_key), n_salts))
        joined = salted.join(disable_broadcast(replicated), [join_key, "salt"]).drop(
            "salt"
        )
    return joined


def _merge_linked_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    return connected_components(edges.union(groups)).toDF("item", "group")
