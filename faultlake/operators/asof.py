"""As-of joins: match each row to the nearest earlier or later candidate with the same key.

Rows and candidates are scanned as one ordered series, which avoids join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.operators.series import Series


def match_nearest_candidates(
    events: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    is_candidate: Column,
    *,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Return each non-candidate event with its key's ``nearest`` candidate as a struct, or null.

    Matches the latest candidate at or before the event or, with ``forward``, the earliest at or
    after it. ``strict`` excludes equal timestamps. A candidate with a null timestamp matches only
    if no other does. Timestamp ties are broken by the remaining columns, lowest first.
    """
    value_cols = [name for name in events.columns if name not in [*key_cols, time_col]]
    time_order = (
        F.desc_nulls_first(time_col) if forward else F.asc_nulls_first(time_col)
    )
    tiebreaker = is_candidate if strict else ~is_candidate
    series = Series.of(
        events, key_cols, [time_order, tiebreaker, *map(F.desc, value_cols)]
    )
    candidate = F.when(is_candidate, F.struct(time_col, *value_cols))
    return series.running_last("nearest", candidate).frame().filter(~is_candidate)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    *,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Return each ``left`` row exactly once, with the columns of its nearest ``right`` row.

    The inputs may share only the join key columns. See :func:`match_nearest_candidates` for options.
    """
    left_events = left.withColumns(
        {"_time": F.col(left_time_col), "_is_offer": F.lit(False)}
    )
    right_events = right.withColumns(
        {"_time": F.col(right_time_col), "_is_offer": F.lit(True)}
    )
    events = left_events.unionByName(right_events, allowMissingColumns=True)
    matched = match_nearest_candidates(
        events, key_cols, "_time", F.col("_is_offer"), forward=forward, strict=strict
    )
    right_cols = (f"nearest.{name}" for name in right.columns if name not in key_cols)
    return matched.select(*left.columns, *right_cols)
