"""Ordered window functions for skewed data, where some series are too long for one task.

``Window.partitionBy(key)`` sends all rows of a key to one task. Short series still use that path,
with one shuffle. A long series is range-sorted, indexed and split into blocks; windows run per
block, and one summary row per block carries running values across block boundaries.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultlake.operators.joins import key_hash_sql, has_key_hash_in, lookup
from faultlake.storage.scratch import snapshot_with_count, snapshot

BLOCK_ROWS_SETTING = "spark.faultlake.blockRows"
DEFAULT_BLOCK_ROWS = 50_000

# Up to this many skewed keys are matched with an IN filter, which avoids a join.
_MAX_LISTED_KEYS = 2000

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def get_max_block_rows(df: DataFrame) -> int:
    """Return the maximum number of rows of one key to process in a single block."""
    return int(df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def split_skewed_keys(
    df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows of keys that fit in one block and rows of skewed keys, if any."""
    key_counts = df.groupBy(*key_cols).agg(F.count("*").alias("_size"))
    skewed, skewed_count = snapshot_with_count(
        key_counts.filter(F.col("_size") > get_max_block_rows(df)).drop("_size")
    )
    if not skewed_count:
        return df, None
    if skewed_count <= _MAX_LISTED_KEYS:
        key_hashes = skewed.selectExpr(
            f"collect_set({key_hash_sql(key_cols)})"
        ).first()[0]
        is_skewed = has_key_hash_in(key_cols, key_hashes)
        return df.filter(~is_skewed), df.filter(is_skewed)
    unskewed, skewed = (
        lookup(df, skewed, key_cols, how) for how in ("left_anti", "left_semi")
    )
    return unskewed.select(df.columns), skewed.select(df.columns)


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row index sorted by ``order_by``; return the DataFrame and its row count.

    Each task indexes one sorted range partition; only per-partition statistics are collected.
    """
    sorted_df = snapshot(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    offsets, row_count = {}, 0
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    for partition_id, first_serial, size in sorted(partition_stats):
        offsets[partition_id] = row_count - first_serial
        row_count += size
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    row_index = F.expr(f"_serial + array({offsets_sql})[_range]")
    return (
        sorted_df.withColumn(index_col, row_index).drop("_range", "_serial"),
        row_count,
    )


@dataclass(frozen=True)
class Series:
    """Rows sorted by ``order`` within each non-null ``key``, with chainable methods that add columns."""

    rows: DataFrame
    key: Sequence[str]
    order: Sequence[Column | str]
    has_blocks: bool = False

    @classmethod
    def short(
        cls, df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
    ) -> "Series":
        """Create series whose length is known to be bounded, e.g. by the time range."""
        no_block = F.lit(None).cast("bigint")
        metadata_cols = {
            "_position": no_block,
            "_block": no_block,
            "_borrowed": F.lit(False),
        }
        return cls(df.withColumns(metadata_cols), key_cols, order_by)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        order_by: Sequence[Column | str],
        lookback: int = 0,
    ) -> "Series":
        """Create series of any length. Each block gets a copy of the ``lookback`` preceding rows."""
        unskewed, skewed = split_skewed_keys(df, key_cols)
        series = cls.short(unskewed, key_cols, order_by)
        if skewed is None:
            return series
        skewed, row_count = add_row_index(skewed, [*key_cols, *order_by], "_position")
        # The square root keeps the block count from growing far beyond the block size.
        block_size = max(get_max_block_rows(df), math.isqrt(row_count))
        primary_block = F.expr(f"_position div {block_size}")
        blocks = F.sequence(
            primary_block, F.expr(f"(_position + {lookback}) div {block_size}")
        )
        skewed = skewed.withColumn("_block", F.explode(blocks))
        skewed = skewed.withColumn("_borrowed", F.col("_block") != primary_block)
        return cls(series.rows.unionByName(skewed), key_cols, order_by, has_blocks=True)

    @property
    def window(self) -> WindowSpec:
        """The window to use in :meth:`look_back`."""
        return self._whole_block().orderBy(*self.order)

    def look_back(self, columns: Mapping[str, Column]) -> "Series":
        """Add window columns that read at most ``lookback`` preceding rows. Call first, and only once."""
        return replace(
            self, rows=self.rows.withColumns(dict(columns)).filter(~F.col("_borrowed"))
        )

    def running_sum(
        self, name: str, value: Column, total: str | None = None
    ) -> "Series":
        """Add the running sum of ``value`` and, optionally, the whole series' sum as ``total``."""
        block_sums = {
            name: F.sum(value).over(self.window.rowsBetween(*_CUMULATIVE_FRAME))
        }
        combined = {name: F.col(name) + F.coalesce("_earlier", F.lit(0))}
        if total:
            block_sums[total] = F.sum(value).over(self._whole_block())
            combined[total] = F.coalesce("_overall", total)
        across_blocks = {
            "_earlier": F.sum("_summary").over(self._earlier_blocks()),
            "_overall": F.sum("_summary").over(Window.partitionBy(*self.key)),
        }
        return self._carry(block_sums, F.sum(value), across_blocks, combined)

    def running_last(self, name: str, value: Column) -> "Series":
        """Add the last non-null ``value`` up to each row (forward fill)."""
        return self._carry(
            {
                name: F.last(value, True).over(
                    self.window.rowsBetween(*_CUMULATIVE_FRAME)
                )
            },
            F.max_by(value, F.when(value.isNotNull(), F.col("_position"))),
            {"_earlier": F.last("_summary", True).over(self._earlier_blocks())},
            {name: F.coalesce(name, "_earlier")},
        )

    def frame(self) -> DataFrame:
        """Return the resulting DataFrame without the internal block columns."""
        return self.rows.drop("_position", "_block", "_borrowed")

    def _whole_block(self) -> WindowSpec:
        return Window.partitionBy(*self.key, *(["_block"] if self.has_blocks else []))

    def _earlier_blocks(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.key)
            .orderBy("_block")
            .rowsBetween(*_PRECEDING_FRAME)
        )

    def _carry(
        self,
        within_block: dict[str, Column],
        summary: Column,
        across_blocks: dict[str, Column],
        combined: dict[str, Column],
    ) -> "Series":
        """Compute columns per block, then adjust them using windows over the block summaries."""
        df = self.rows.withColumns(within_block)
        if self.has_blocks:
            block_key = [*self.key, "_block"]
            by_block = self.rows.filter(F.col("_block").isNotNull()).groupBy(*block_key)
            summaries = by_block.agg(summary.alias("_summary")).withColumns(
                across_blocks
            )
            df = (
                df.join(summaries, block_key, "left")
                .withColumns(combined)
                .select(*df.columns)
            )
        return replace(self, rows=df)
