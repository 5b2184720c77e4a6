"""Weekly failure forecasts per group, for planning crews and spare parts."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.functions.clock import WEEK, week_start, week_index
from faultlake.models.history import find_first_week
from faultlake.sources.bronze import Bronze
from faultlake.storage.scratch import snapshot

BACKTEST_WEEKS = 12
# Candidate half-lives in weeks, ordered from no decay to the fastest decay.
HALF_LIVES = (math.inf, 52, 26, 13)


def weekly_forecasts(bronze: Bronze, first_week: date, weeks: int) -> DataFrame:
    """Return ``forecast`` and ``actual_failures`` for each group that failed before ``first_week``.

    The forecast is the group's exponentially weighted mean over all historical weeks. One half-life
    is selected for the whole fleet by backtesting on the most recent weeks.
    """
    week = F.col("week")
    failures = bronze.before(first_week + weeks * WEEK).failures()
    weekly_counts = snapshot(
        failures.groupBy(
            "group_name", week_index(first_week, "ts_utc").alias("week")
        ).agg(F.count("*").alias("actual_failures"))
    )
    start_week = find_first_week(weekly_counts, "actual_failures", first_week)
    history = weekly_counts.filter(week < 0).withColumn(
        "week", F.greatest(week, F.lit(start_week))
    )
    levels = history.groupBy("group_name").agg(
        _weighted_mean(start_week, 0, _select_half_life(history, start_week)).alias(
            "forecast"
        )
    )
    forecasts = levels.withColumn(
        "week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
    )
    return forecasts.join(weekly_counts, ["group_name", "week"], "left").select(
        "group_name",
        week_start(first_week, week).alias("week_start"),
        F.zeroifnull("actual_failures").alias("actual_failures"),
        "forecast",
    )


def _weighted_mean(start: int, end: int, half_life: float) -> Column:
    """Return the weighted mean of failures in weeks ``[start, end)``; missing weeks count as 0."""
    week, growth = F.col("week"), 2 ** (1 / half_life)
    weighted = F.when(
        week.between(start, end - 1), F.col("actual_failures") * F.pow(growth, week)
    )
    return F.zeroifnull(F.sum(weighted)) / sum(
        growth**offset for offset in range(start, end)
    )


def _select_half_life(history: DataFrame, start_week: int) -> float:
    if start_week >= -BACKTEST_WEEKS:
        return math.inf
    observed = _weighted_mean(-BACKTEST_WEEKS, 0, math.inf)
    forecasts = (
        _weighted_mean(start_week, -BACKTEST_WEEKS, half_life)
        for half_life in HALF_LIVES
    )
    residuals = (forecast - observed for forecast in forecasts)
    per_group = history.groupBy("group_name").agg(F.array(*residuals).alias("misses"))
    sse_aggs = (
        F.zeroifnull(F.sum(F.col("misses")[i] ** 2)) for i in range(len(HALF_LIVES))
    )
    errors = list(per_group.agg(*sse_aggs).first())
    return HALF_LIVES[errors.index(min(errors))]
