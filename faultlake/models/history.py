"""Detection of the first week of a fleet's history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.clock import WEEK
from faultlake.sources.bronze import FIRST_PLAUSIBLE_DAY

# Ignore the earliest messages so that one bad timestamp cannot prepend years of empty weeks.
_OUTLIER_FRACTION = 0.005


def find_first_week(weekly_counts: DataFrame, count_col: str, anchor: date) -> int:
    """Return the first ``week`` of history relative to ``anchor``, or -1 without earlier data.

    Messages from reset clocks and a few outliers have earlier timestamps. The models count them in
    this week so that none are dropped.
    """
    week = F.col("week")
    valid_weeks = weekly_counts.filter(
        week.between((FIRST_PLAUSIBLE_DAY - anchor) // WEEK, -1)
    )
    start_week = valid_weeks.agg(
        F.floor(F.percentile(week, _OUTLIER_FRACTION, F.col(count_col)))
    ).first()[0]
    return -1 if start_week is None else start_week
