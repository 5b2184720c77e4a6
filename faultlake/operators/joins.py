"""Join strategies for skewed keys and for inputs of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.operators.sizing import (
    get_broadcast_threshold,
    fits_broadcast,
    get_shuffle_partitions,
)
from faultlake.storage.scratch import snapshot

# A key above this fraction of the rows is hot, so there are at most 1 / HOT_KEY_FRACTION hot keys.
HOT_KEY_FRACTION = 0.002
_SKETCH_MERGE_BUCKETS = 512
# Approximate size of one key in a broadcast.
_KEY_BYTES = 64
TILE_SIDE_SETTING = "spark.faultlake.tileSide"
_TILE_SIDE = 128


def lookup(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join that tolerates key skew in ``facts``.

    Spark broadcasts the dimension if it is small enough. Otherwise one pass over the join key
    columns finds the hot keys, and only those are salted. Hot keys are identified by their bytes,
    so collated keys, where different bytes can compare equal, are rejected.
    """
    if any(
        "collate" in dtype
        for name, dtype in facts.dtypes + dimension.dtypes
        if name in on
    ):
        raise ValueError(f"a lookup cannot be salted on the collated key {list(on)}")
    if fits_broadcast(dimension):
        return facts.join(dimension, list(on), how)
    return salted_join(facts, dimension, on, has_hot_key(facts, on), how)


def key_hash_sql(key_cols: Sequence[str]) -> str:
    """Return a SQL expression that hashes the key columns to a single integer."""
    return f"xxhash64({', '.join(key_cols)})"


def has_key_hash_in(key_cols: Sequence[str], hashes: Sequence[int]) -> Column:
    """Check whether a row's key hash is in ``hashes``. All rows of a key get the same result."""
    hashes_sql = ", ".join(map(str, hashes))
    return (
        F.expr(f"{key_hash_sql(key_cols)} IN ({hashes_sql})")
        if hashes_sql
        else F.lit(False)
    )


def has_hot_key(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Check whether a row's key is one of the hot keys in ``df``."""
    return has_key_hash_in(key_cols, find_hot_values(df, key_hash_sql(key_cols)))


def find_hot_values(df: DataFrame, expression: str) -> list:
    """Estimate which values of a SQL expression occur in over ``HOT_KEY_FRACTION`` of the rows.

    Per-task top-k sketches are merged in two stages, so no single task has to merge them all.
    """
    top_k = int(1 / HOT_KEY_FRACTION)
    sketch = F.expr(f"approx_top_k_accumulate({expression}, {4 * top_k}) AS sketch")
    partials = df.groupBy(F.spark_partition_id() % _SKETCH_MERGE_BUCKETS).agg(
        F.count("*").alias("size"), sketch
    )
    merge_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch), {top_k}) AS top"
    # Group by a constant so empty input yields no group; combining zero sketches would fail.
    merged = partials.groupBy(F.lit("all")).agg(
        F.sum("size").alias("size"), F.expr(merge_sql)
    )
    hot_values = merged.select("size", F.inline("top")).filter(
        f"count > {HOT_KEY_FRACTION} * size"
    )
    return [row["item"] for row in hot_values.collect()]


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    is_hot: Column,
    how: str = "inner",
) -> DataFrame:
    """Join with hot keys salted across all shuffle partitions and their dimension rows replicated.

    The salt is derived from the source partition ID, so it is stable across task retries.
    """
    num_salts = get_shuffle_partitions(facts)
    salted = facts.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    replicated = dimension.withColumn("_salt", F.explode(salts))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run an inner join on keys that have many rows on both sides.

    Each key's cross product is split into square tiles of bounded size, which are distributed
    across tasks. Both inputs are read several times.
    """
    tile_size = int(left.sparkSession.conf.get(TILE_SIDE_SETTING, str(_TILE_SIDE)))
    tile_count = F.ceil(F.count("*") / tile_size)
    left_tile_counts = left.groupBy(*on).agg(tile_count.alias("_rows"))
    grid_sizes = snapshot(
        left_tile_counts.join(
            right.groupBy(*on).agg(tile_count.alias("_columns")), list(on)
        )
    )

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        tiled = lookup(df, grid_sizes, on).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), f"{hash_axis}s").alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1)).alias(
                replica_axis
            ),
        )
        # Tiles are small but compute-heavy, so AQE must not coalesce their partitions.
        return tiled.repartition(get_shuffle_partitions(df), *tile_key)

    tile_key = [*on, "_row", "_column"]
    joined = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row"), tile_key
    )
    return joined.drop("_row", "_column")


def prune_stored_keys(
    stored: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the keys of ``stored`` needed to anti-join ``batch`` against it.

    An anti-join cannot broadcast its left side, so even a tiny batch would shuffle every stored
    key. If the batch can be broadcast, a semi-join filters the stored keys as they are read.
    """
    stored_keys = stored.select(*key_cols)
    batch_keys = batch.select(*key_cols)
    if fits_broadcast(stored_keys) or not fits_broadcast(batch_keys):
        return stored_keys
    # Keys compress so well that small files can still hold too many to broadcast.
    if batch_keys.count() * _KEY_BYTES > get_broadcast_threshold(batch):
        return stored_keys
    return stored_keys.join(batch_keys, list(key_cols), "left_semi")
