"""Deduplication and ranking within groups, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted ascending by ``order_by``.

    Uses an aggregation, so each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    return (
        df.groupBy(*key_cols)
        .agg(first_row)
        .select(*key_cols, "_winner.*")
        .select(*df.columns)
    )


def rank_distinct_scores(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    *aggs: Column,
    weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct score, with its ``members`` count and ``rank``.

    The rank is 1 plus the number of members with a higher score; each row counts as ``weight``
    members. The window runs only over distinct scores: counts that sum to N have at most sqrt(2N)
    distinct values, regardless of group size.
    """
    member_count = F.sum(weight) if weight else F.count("*")
    score_counts = df.groupBy(*group_cols, score_col).agg(
        member_count.alias("members"), *aggs
    )
    window = Window.partitionBy(*group_cols).orderBy(F.desc(score_col))
    return score_counts.withColumn(
        "rank", F.sum("members").over(window) - F.col("members") + 1
    )
