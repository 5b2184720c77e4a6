"""k-means from a fixed start, so that the same rows give the same clusters on any cluster."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from faultlake.functions.statistics import is_constant
from faultlake.operators.series import add_row_index

CONVERGENCE_FRACTION = 0.99


def standardise_features(
    rows: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """``rows`` with each feature at mean 0 and variance 1 as ``z_<name>``, and those names."""
    spreads = (F.when(~is_constant(name), F.stddev_pop(name)) for name in features)
    means, deviations = rows.agg(
        F.array(*map(F.avg, features)), F.array(*spreads)
    ).first()
    scores = {
        f"z_{name}": (F.col(name) - mean) / deviation if deviation else F.lit(0.0)
        for name, mean, deviation in zip(features, means, deviations, strict=True)
    }
    return rows.withColumns(scores), list(scores)


def k_means(
    rows: DataFrame,
    features: Sequence[str],
    clusters: int,
    start_order: Sequence[Column | str],
) -> DataFrame:
    """Add ``cluster_no`` by Lloyd's algorithm, starting from equal bands along ``start_order``.

    No step raises the summed squared distance, so the result is never worse than the bands. A
    step is one aggregation, of which only the cluster means are collected. The search ends when
    ``SETTLED_SHARE`` of the rows are nearest to the mean of their own cluster.
    """
    points, total = add_row_index(rows, start_order, "_place")
    # Declaring the features filled keeps the generated code small enough for the JVM to compile.
    points = points.fillna(0.0, list(features))
    assigned = _quantile_bucket(F.col("_place"), total, clusters)
    means = _compute_centroids(points, features, assigned, assigned)
    while means:
        nearest = _nearest_centroid(means, features)
        means = _compute_centroids(points, features, nearest, assigned)
        if sum(mean["stayed"] for mean in means) >= CONVERGENCE_FRACTION * total:
            break
        assigned = nearest
    return points.withColumn("cluster_no", assigned.cast("int")).drop("_place")


def merge_close_clusters(
    points: DataFrame, features: Sequence[str], distance: float
) -> DataFrame:
    """Join each cluster to a larger one whose mean is within ``distance``; renumber by size."""
    cluster = F.col("cluster_no")
    by_size = sorted(
        _compute_centroids(points, features, cluster, cluster),
        key=lambda mean: -mean["stayed"],
    )
    centres, numbers = [], {}
    for mean in by_size:
        centre = [mean[name] for name in features]
        near = [
            at
            for at, other in enumerate(centres)
            if math.dist(centre, other) <= distance
        ]
        numbers[mean["cluster"]] = near[0] if near else len(centres)
        centres += [] if near else [centre]
    return points.replace(numbers, subset=["cluster_no"]) if numbers else points


def _quantile_bucket(place: Column, total: int, bands: int) -> Column:
    """Bands as equal in size as possible, the larger ones first."""
    size, larger = divmod(total, bands)
    return F.greatest(
        F.floor(place / (size + 1)), F.floor((place - larger) / max(size, 1))
    )


def _compute_centroids(
    points: DataFrame, features: Sequence[str], now: Column, before: Column
) -> list[Row]:
    labelled = points.select(*features, now.alias("cluster"), before.alias("before"))
    stayed = F.count_if(F.col("cluster") == F.col("before")).alias("stayed")
    averages = (F.avg(name).alias(name) for name in features)
    return sorted(labelled.groupBy("cluster").agg(stayed, *averages).collect())


def _nearest_centroid(means: list[Row], features: Sequence[str]) -> Column:
    """Of |x - m|^2 = |x|^2 - 2 x.m + |m|^2, only the last two terms differ between means."""

    def cost(mean: Row) -> str:
        terms = (f"{-2 * mean[name]!r}D * {name}" for name in features)
        return " + ".join([f"{sum(mean[name] ** 2 for name in features)!r}D", *terms])

    costs = F.expr(f"array({', '.join(map(cost, means))})")
    clusters = F.lit([mean["cluster"] for mean in means])
    return F.element_at(
        clusters, F.array_position(costs, F.array_min(costs)).cast("int")
    )
