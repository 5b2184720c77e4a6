"""Test the generic operators against brute-force references, on both small and skewed keys."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultlake.errors import SettingsError
from faultlake.operators.asof import asof_join
from faultlake.operators.graph import (
    connected_components,
    page_rank,
    find_reachable_nodes,
)
from faultlake.operators.joins import (
    find_hot_values,
    prune_stored_keys,
    lookup,
    tiled_join,
)
from faultlake.operators.overlap import cooccurrence_join, find_frequent_pairs
from faultlake.operators.search import search
from faultlake.operators.series import (
    Series,
    get_max_block_rows,
    add_row_index,
    split_skewed_keys,
)
from faultlake.operators.sessions import sessionise, merge_spans, aggregate_slot_spans
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

EDGES_DDL = "source bigint, target bigint"


@pytest.fixture
def random():
    return Random(3)


def generate_skewed_key(random):
    return 0 if random.random() < 0.4 else random.randint(1, 30)


def reference_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    return [(node, min(members)) for node, members in components.items()]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(crowded_spark, how):
    fact_df = crowded_spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 5, nullif(id, 1)) AS key"
    )
    dim_df = crowded_spark.range(5, 2000).selectExpr("id AS key", "-id AS label")
    salted_df = lookup(fact_df, dim_df, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        fact_df.join(dim_df, "key", how)
    )


def test_lookup_rejects_collated_join_key(spark):
    df = spark.sql("SELECT 'Gas' COLLATE UNICODE_CI AS name")
    with pytest.raises(ValueError, match="collated"):
        lookup(df, df, ["name"])


def test_find_hot_values_returns_high_frequency_keys(spark):
    df = spark.range(0, 300_000, 1, 6)
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 = 1 THEN -2 ELSE id END"
    assert sorted(find_hot_values(df, key_expr)) == [-2, -1]
    assert find_hot_values(df.filter("id < 0"), key_expr) == []


def test_lookup_spreads_hot_key_across_partitions(crowded_spark):
    session = crowded_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    fact_df = session.range(0, 48_000, 1, 32).selectExpr("if(id % 3 = 0, 0, id) AS key")
    joined_df = lookup(fact_df, session.range(48_000).toDF("key"), ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 48_000 and max(partition_sizes) < 48_000 / 6


def test_prune_stored_keys_avoids_shuffle_for_small_batch(spark):
    stored_df = spark.range(3_000_000)
    batch_df = spark.range(2_999_998, 3_000_002)
    pruned_df = prune_stored_keys(stored_df, batch_df, ["id"])
    assert "hashpartitioning" not in get_physical_plan(pruned_df)
    assert collect_sorted_rows(pruned_df) == [(2_999_998,), (2_999_999,)]


def test_prune_stored_keys_does_not_broadcast_small_file_with_many_rows(
    spark, tmp_path
):
    spark.range(500_000).selectExpr("id % 2 AS id").write.parquet(
        str(tmp_path / "batch")
    )
    batch_df = spark.read.parquet(str(tmp_path / "batch"))
    assert "Broadcast" not in get_physical_plan(
        prune_stored_keys(spark.range(3_000_000), batch_df, ["id"])
    )


def test_row_index_is_consecutive_across_partitions(spark):
    indexed_df, row_count = add_row_index(spark.range(600_000), [F.desc("id")], "place")
    assert len(indexed_df.inputFiles()) > 1
    assert row_count == indexed_df.filter("place = 599999 - id").count() == 600_000


@pytest.mark.parametrize("heavy_keys", [1, 3000])
def test_split_skewed_keys_isolates_all_rows_of_skewed_keys(crowded_spark, heavy_keys):
    df = crowded_spark.range(-50, 8 * heavy_keys).selectExpr(
        "id", "least(id, id div 8) AS key"
    )
    unskewed_df, skewed_df = split_skewed_keys(df, ["key"])
    assert unskewed_df.columns == skewed_df.columns == df.columns
    assert (unskewed_df.count(), skewed_df.count()) == (50, 8 * heavy_keys)


def test_series_windows_span_block_boundaries(either_spark, random):
    rows = [
        (time, generate_skewed_key(random), random.randint(-9, 9))
        for time in range(300)
    ]
    df = make_df(either_spark, rows, "time bigint, key bigint, value bigint")
    series = Series.of(df, ["key"], ["time"], lookback=30)
    value_col = F.col("value")
    result = (
        series.look_back({"earlier": F.lag(value_col, 30).over(series.window)})
        .running_sum("so_far", value_col, total="overall")
        .running_last("last_peak", F.when(value_col == 9, F.col("time")))
    )
    expected = []
    for row in rows:
        partition = [other for other in rows if other[1] == row[1]]
        prefix = partition[: partition.index(row) + 1]
        sums = (
            sum(other[2] for other in window_rows)
            for window_rows in (prefix, partition)
        )
        last_peak = max((time for time, _, value in prefix if value == 9), default=None)
        expected.append(
            (*row, prefix[-31][2] if len(prefix) > 30 else None, *sums, last_peak)
        )
    assert_same_rows(result.frame().collect(), expected)


def test_series_window_partition_is_capped_at_max_block_rows(crowded_spark):
    df = crowded_spark.range(49).withColumn("key", F.lit(1))
    series = Series.of(df, ["key"], ["id"])
    numbered_df = series.look_back({"held": F.row_number().over(series.window)}).frame()
    assert numbered_df.agg(F.max("held")).first()[0] == get_max_block_rows(df)


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_finds_nearest_row(either_spark, random, forward, strict):
    left = [
        (row_id, generate_skewed_key(random), random.randint(0, 40))
        for row_id in range(150)
    ]
    right = [
        (row_id, generate_skewed_key(random), random.randint(5, 35))
        for row_id in range(100)
    ]
    joined_df = asof_join(
        make_df(either_spark, left, "id bigint, key bigint, asked bigint"),
        make_df(either_spark, right, "offer bigint, key bigint, offered bigint"),
        ["key"],
        "asked",
        "offered",
        forward=forward,
        strict=strict,
    )

    def find_nearest(key, left_time):
        sign = 1 if forward else -1
        candidates = [
            ((time - left_time) * sign, row_id, time)
            for row_id, right_key, time in right
            if right_key == key
        ]
        return min(
            (candidate for candidate in candidates if candidate[0] >= strict),
            default=[None] * 3,
        )[1:]

    assert_same_rows(
        joined_df.collect(), [(*row, *find_nearest(*row[1:])) for row in left]
    )


def test_session_continues_when_gap_equals_limit(either_spark, random):
    gap = timedelta(minutes=1)
    times = [
        make_timestamp("1969-12-31 23:00", seconds=20 * random.randint(0, 400))
        for _ in range(500)
    ]
    events = [(generate_skewed_key(random), time) for time in times]
    df = make_df(either_spark, events, "key bigint, time timestamp_ntz")
    sessionised_df = sessionise(
        aggregate_slot_spans(df, ["key"], "time", gap), ["key"], gap
    )
    expected = []
    for key, time in sorted(events):
        if expected and expected[-1][0] == key and time - expected[-1][2] <= gap:
            expected[-1][2] = time
        else:
            expected.append([key, time, time])
    assert_same_rows(
        merge_spans(sessionised_df, ["key", "session"]).drop("session").collect(),
        expected,
    )


@pytest.fixture
def attendance(random):
    """Generate sparse and dense slots, members with identical slot sets, and one hot member."""
    random_rows = {
        (random.randrange(2), random.randrange(60), random.randint(1, 25))
        for _ in range(330)
    }
    shared_slot_rows = {
        (0, slot, member) for slot in (70, 71, 72) for member in range(30, 36)
    }
    return sorted(random_rows | shared_slot_rows | {(0, slot, 0) for slot in range(50)})


def count_cooccurrences(occurrences, min_support):
    members_by_slot = defaultdict(list)
    for scope, slot, member in occurrences:
        members_by_slot[scope, slot].append(member)
    pair_counts = Counter(
        (key[0], *pair)
        for key in members_by_slot
        for pair in combinations(members_by_slot[key], 2)
    )
    return [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_support
    ]


@pytest.mark.parametrize("minimum", [2, 3])
def test_frequent_pairs_match_brute_force(either_spark, attendance, minimum):
    occurrences_df = make_df(
        either_spark, attendance, "scope bigint, slot bigint, member bigint"
    )
    pairs_df = find_frequent_pairs(occurrences_df, ["scope"], "member", minimum)
    assert_same_rows(pairs_df.collect(), count_cooccurrences(attendance, minimum))


def test_spanning_pairs_preserve_components_with_fewer_edges(crowded_spark, attendance):
    attendance = [row for row in attendance if row[0] == 0]
    occurrences_df = make_df(
        crowded_spark, attendance, "scope bigint, slot bigint, member bigint"
    )
    pairs_df = find_frequent_pairs(
        occurrences_df, ["scope"], "member", 3, spanning=True
    ).select("a", "b")
    spanning_pairs = set(collect_sorted_rows(pairs_df))
    all_pairs = [row[1:3] for row in count_cooccurrences(attendance, 3)]
    assert len(spanning_pairs) < len(all_pairs)
    assert_same_rows(
        reference_connected_components(spanning_pairs),
        reference_connected_components(all_pairs),
    )


def test_single_dense_slot_does_not_cause_pair_explosion(spark):
    dense_slot_df = spark.range(200_000).selectExpr(
        "0L AS scope", "0L AS slot", "id AS member"
    )
    recurring_df = make_df(
        spark, [(0, 1, 5), (0, 1, 9)], "scope bigint, slot bigint, member bigint"
    )
    pairs_df = find_frequent_pairs(
        dense_slot_df.union(recurring_df), ["scope"], "member", 2
    )
    assert collect_sorted_rows(pairs_df) == [(0, 5, 9, 2)]


@pytest.mark.parametrize(
    ("slots", "absent"), [(257, "false"), (2000, "pmod(hash(id), 10) = 0")]
)
def test_spanning_join_output_is_linear_for_dense_input(spark, slots, absent):
    occurrences_df = spark.range(200 * slots).filter(f"NOT {absent}")
    left_df, right_df = (
        occurrences_df.selectExpr(
            "0 AS scope", "id div 200 AS slot", f"id % 200 AS {side}"
        )
        for side in "ab"
    )
    joined_df = cooccurrence_join(
        left_df, right_df, ["scope"], 3, F.col("a") < F.col("b"), spanning=True
    )
    pairs = joined_df.groupBy("a", "b").count().collect()
    assert len(pairs) == 199 and sum(pair["count"] for pair in pairs) < 200 * slots
    assert_same_rows(
        reference_connected_components([pair[:2] for pair in pairs]),
        [(node, 0) for node in range(200)],
    )


def test_tiled_join_spreads_many_to_many_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(1000).selectExpr("id div 900 AS key", f"id AS {side}")
        for side in "ab"
    )
    by_partition = tiled_join(left_df, right_df, ["key"]).groupBy(
        F.spark_partition_id()
    )
    partition_sizes = [
        size for _, size in by_partition.agg(F.count_distinct("a", "b")).collect()
    ]
    assert sum(partition_sizes) == 900**2 + 100**2 and max(partition_sizes) < 900**2 / 2


def test_connected_components_of_long_chain_and_star(spark, random):
    chain = list(pairwise(random.sample(range(-100, 100), 200)))
    edges = chain + [(500, leaf) for leaf in range(400, 450)] + [(901, 900), (900, 901)]
    components_df = connected_components(make_df(spark, edges, EDGES_DDL))
    assert_same_rows(components_df.collect(), reference_connected_components(edges))


def test_find_reachable_nodes_returns_min_hops_and_terminates_on_cycles(spark):
    edges = [*pairwise(range(9)), (8, 0), (1, 3), (20, 0)]
    reachable_df = find_reachable_nodes(
        make_df(spark, [(0,), (30,)], "origin bigint"), make_df(spark, edges, EDGES_DDL)
    )
    hops = [0, 1, 2, 2, 3, 4, 5, 6, 7]
    assert_same_rows(
        reachable_df.collect(),
        [(30, 30, 0), *((0, *node_hops) for node_hops in enumerate(hops))],
    )


def test_page_rank_matches_power_iteration(spark, random):
    num_nodes, iterations, damping = 12, 7, 0.85
    pairs = {(node, random.randrange(num_nodes)) for node in range(8) for _ in range(2)}
    edges = [
        (*pair, random.randint(1, 5))
        for pair in pairs | {(0, n) for n in range(8, num_nodes)}
    ]
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        scores = (1 - damping) / num_nodes + damping * (
            scores / weights.sum(axis=1)
        ) @ weights
    ranks_df = page_rank(
        make_df(spark, edges, f"{EDGES_DDL}, weight bigint"), iterations, damping
    )
    assert_same_rows(ranks_df.collect(), enumerate(scores.tolist()))


@pytest.mark.parametrize(
    ("patterns", "literal", "expected"),
    [
        ({"name": "^p.mp"}, False, [1, 12]),
        ({"name": "pump", "id": "2$"}, False, [12]),
        ({"name": "\xc1GUA"}, False, [3]),
        ({"name": "agua"}, False, []),
        ({"name": r"(a\E"}, True, [12]),
        ({"name": ""}, False, [1, 3, 4, 12]),
        ({"name": ".*"}, False, [1, 3, 12]),
    ],
)
def test_search(spark, patterns, literal, expected):
    rows = [(1, "PUMP"), (12, r"Pump (A\E)"), (3, "\xe1gua"), (4, None)]
    matches_df = search(
        make_df(spark, rows, "id bigint, name string"), patterns, literal
    )
    assert sorted(row.id for row in matches_df.collect()) == expected


def test_search_rejects_unknown_column(spark):
    with pytest.raises(SettingsError, match="colour"):
        search(spark.range(1), {"colour": "red"})
