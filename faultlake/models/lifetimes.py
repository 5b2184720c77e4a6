"""Survival analysis and trend tests for the time between equipment breakdowns."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlake.analytics.episodes import compute_episode_spans, compute_uptime_intervals
from faultlake.functions.clock import (
    DAY,
    HOUR,
    elapsed,
    timestamp_ntz_lit,
    elapsed_whole_units,
)
from faultlake.functions.statistics import array_sum, let_bind, is_constant
from faultlake.operators.joins import lookup
from faultlake.operators.sizing import get_shuffle_partitions
from faultlake.sources.bronze import Bronze
from faultlake.storage.scratch import snapshot

MIN_UNCENSORED_INTERVALS = 10
MIN_TREND_EPISODES = 5

# Two-sided critical value at the 5% level, under the null hypothesis of a constant breakdown rate.
_TREND_Z_THRESHOLD = 1.96

# Log ratios within 0.01% of each other are binned at their mean. This changes a fit by about one
# part in a billion, and double precision bounds the number of bins below 400,000.
_BIN_WIDTH = 1e-4
_BISECTION_ITERATIONS = 44


def fit_survival_curves(bronze: Bronze, report_date: date) -> DataFrame:
    """Compute each group's Kaplan-Meier curve at every uncensored uptime duration, in days."""
    survival_window = Window.partitionBy("group_name").orderBy("spell_days")
    at_risk_window = Window.partitionBy("group_name").orderBy(F.desc("spell_days"))
    days = (
        elapsed_whole_units("ended_at", "up_until", DAY).cast("int").alias("spell_days")
    )
    return (
        compute_uptime_intervals(bronze, report_date)
        .groupBy("group_name", days)
        .agg(F.count("*").alias("spells"), F.count_if("completed").alias("completed"))
        .withColumn("at_risk", F.sum("spells").over(at_risk_window))
        .filter(F.col("completed") > 0)
        .select("group_name", "spell_days", "at_risk", "completed")
        .withColumn(
            "survival",
            F.product(F.expr("1 - completed / at_risk")).over(survival_window),
        )
    )


def fit_weibull(bronze: Bronze, report_date: date) -> DataFrame:
    """Fit a Weibull distribution per group by maximum likelihood; ``beta`` above 1 means wear-out.

    The likelihood depends on an uptime interval only through its log ratio (``shortfall``), the
    log of the group's longest duration over its own. Intervals are binned by log ratio in one
    distributed pass, and ``beta`` is then solved for on each group's bounded list of bins.
    """
    hours = F.col("hours")
    log_ratio = F.col("shortfall")
    completed = F.col("completed")
    durations = snapshot(
        compute_uptime_intervals(bronze, report_date).select(
            "group_name",
            "completed",
            elapsed("ended_at", "up_until", HOUR).alias("hours"),
        )
    )
    can_fit = (F.count_if(completed) >= MIN_UNCENSORED_INTERVALS) & ~is_constant(
        F.when(completed, hours)
    )
    groups = durations.groupBy("group_name").agg(
        F.max(hours).alias("longest"), can_fit.alias("fits")
    )
    bins = (
        lookup(durations, groups.filter("fits"), ["group_name"])
        .withColumn("shortfall", F.log1p((F.col("longest") - hours) / hours))
        .groupBy("group_name", "longest", F.floor(F.log(log_ratio) / _BIN_WIDTH))
        .agg(
            F.count("*").alias("spells"),
            F.avg(log_ratio).alias("shortfall"),
            F.count_if(completed).alias("completed"),
            F.sum(F.when(completed, log_ratio)).alias("completed_shortfall"),
        )
    )
    # The solver is CPU-heavy on little data; an explicit partition count prevents AQE coalescing.
    bins = bins.repartition(get_shuffle_partitions(bins), "group_name")
    per_group = bins.groupBy("group_name", "longest").agg(
        F.sum(completed).alias("completed"),
        F.sum("spells").alias("spells"),
        (F.sum("completed_shortfall") / F.sum(completed)).alias("mean_shortfall"),
        F.collect_list(F.struct("shortfall", "spells")).alias("pools"),
    )
    beta = F.col("beta")
    exposure = array_sum("pools", lambda bin_stats: _bin_weight(bin_stats, beta))
    return per_group.withColumn("beta", _solve_shape()).select(
        "group_name",
        "completed",
        (F.col("spells") - completed).alias("censored"),
        "beta",
        (F.col("longest") * F.pow(exposure / completed, 1 / beta)).alias("eta_hours"),
    )


def breakdown_trends(bronze: Bronze, report_date: date) -> DataFrame:
    """Apply the Laplace trend test to each equipment's breakdown times.

    At a constant rate, later episodes are uniformly distributed between the first one and
    ``report_date``. ``trend_score`` is how many standard errors their mean time lies after the
    midpoint of that period.
    """
    age = elapsed("started_at", timestamp_ntz_lit(report_date), DAY)
    recurrences = F.count("*") - 1
    observed_days = F.max(age)
    mean_age = F.try_divide(F.sum(age) - observed_days, recurrences)
    score = F.col("trend_score")
    trend = F.when(score > _TREND_Z_THRESHOLD, "worsening").when(
        score < -_TREND_Z_THRESHOLD, "improving"
    )
    return (
        compute_episode_spans(bronze.as_of(report_date))
        .groupBy("equipment_id", "group_name")
        .agg(
            F.count("*").alias("episodes"),
            observed_days.alias("days_watched"),
            ((0.5 - mean_age / observed_days) * F.sqrt(12 * recurrences)).alias(
                "trend_score"
            ),
        )
        .filter(F.col("episodes") >= MIN_TREND_EPISODES)
        .withColumn("trend", trend.otherwise("steady"))
    )


def _bin_weight(bin_stats: Column, beta: Column) -> Column:
    return bin_stats["spells"] * F.exp(-beta * bin_stats["shortfall"])


def _solve_shape() -> Column:
    """Solve for the Weibull shape parameter ``beta`` by bisection.

    At the root, 1/beta equals the mean log ratio of the uncensored intervals minus the weighted
    mean log ratio. The latter lies between 0 and ``log(spells)/beta``, which brackets the only root.
    """
    mean = F.col("mean_shortfall")
    bracket_width = F.log("spells") / mean

    def bisect(low: Column, step: Column) -> Column:
        def update_lower_bound(beta: Column) -> Column:
            def gradient_term(bin_stats: Column) -> Column:
                return _bin_weight(bin_stats, beta) * (
                    1 / beta - mean + bin_stats["shortfall"]
                )

            return F.when(array_sum("pools", gradient_term) > 0, beta).otherwise(low)

        return let_bind(low + bracket_width / F.pow(2, step), update_lower_bound)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS)), 1 / mean, bisect
    )
