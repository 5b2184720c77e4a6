"""Test that bucket linking finds every match and scales linearly on near-duplicate clusters."""

import random
from dataclasses import dataclass

from pyspark.sql import functions as F

from faultlake.llm import linking
from tests.llm.support import brute_force_components
from tests.support import make_df


@dataclass
class ProximityMatcher:
    """Match items whose values differ by at most ``within``, counting the pairs compared."""

    within: int
    asked: int = 0

    def alike(self, pairs_df):
        self.asked += pairs_df.count()
        return pairs_df.filter(f"abs(one - other) <= {self.within}").select(
            "source", "target"
        )

    def traits(self, values_df):
        return values_df.toDF("item", "trait")

    def plausible(self, left, right, bucket):
        return F.abs(left - right) <= 20 * self.within


def get_item_values(members_df):
    return members_df.selectExpr("item", "item AS value").distinct()


def test_preserves_links_across_tiles(crowded_spark, monkeypatch):
    monkeypatch.setattr(linking, "_TILE_SIDE", 7)
    rng = random.Random(2)
    buckets = {item: {rng.randrange(3), rng.randrange(9)} for item in range(0, 400, 2)}
    rows = [(bucket, item) for item, keys in buckets.items() for bucket in keys] + [
        (99, 401)
    ]
    members_df = linking.filter_shared_buckets(
        make_df(crowded_spark, rows, "bucket bigint, item bigint")
    )
    actual = dict(
        linking.linked_groups(
            members_df, get_item_values(members_df), ProximityMatcher(2)
        ).collect()
    )
    expected = brute_force_components(
        list(buckets), lambda a, b: b - a <= 2 and buckets[a] & buckets[b]
    )
    assert {item: actual.get(item, item) for item in buckets} == expected


def test_comparison_count_is_linear_for_two_large_clusters_in_one_bucket(spark):
    members_df = spark.range(6000).selectExpr(
        "1L AS bucket", "id + 1000000 * (id % 2) AS item"
    )
    matcher = ProximityMatcher(10_000)
    group_sizes_df = (
        linking.linked_groups(members_df, get_item_values(members_df), matcher)
        .groupBy("group")
        .count()
    )
    assert dict(group_sizes_df.collect()) == {0: 3000, 1_000_001: 3000}
    assert matcher.asked < 5 * 6000
