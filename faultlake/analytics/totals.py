"""Failure totals by fleet, group, equipment, month and day."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlake.functions.clock import day_of, month_of
from faultlake.operators.joins import lookup
from faultlake.operators.ranking import rank_distinct_scores
from faultlake.operators.series import Series
from faultlake.sources.bronze import Bronze
from faultlake.storage.scratch import snapshot


def compute_failure_rollup(bronze: Bronze) -> DataFrame:
    """Roll up failure and failing-sensor counts by fleet, group, equipment and month.

    Each sensor belongs to one piece of equipment, so counting it only in its first month makes
    the distinct sensor count additive at every coarser grain.
    """
    monthly = (
        bronze.errors()
        .groupBy("sensor_id", month_of("ts_utc").alias("month_start"))
        .agg(
            F.count("*").alias("n"),
            F.min("ts_utc").alias("first"),
            F.max("ts_utc").alias("last"),
        )
    )
    is_first_month = F.col("first") == F.min("first").over(
        Window.partitionBy("sensor_id")
    )
    rollup_cols = ["group_name", "equipment_id", "month_start"]
    grain = (
        F.when(F.isnull("group_name"), "fleet")
        .when(F.isnull("equipment_id"), "group")
        .when(F.isnull("month_start"), "equipment")
        .otherwise("month")
    )
    sensor_count = F.when(F.grouping("month_start") == 0, F.count("*")).otherwise(
        F.count_if("is_debut")
    )
    return (
        monthly.withColumn("is_debut", is_first_month)
        .join(bronze.placements(), "sensor_id")
        .rollup(*rollup_cols)
        .agg(
            F.sum("n").alias("failures"),
            sensor_count.alias("failing_sensors"),
            F.min("first").alias("first_failure_at"),
            F.max("last").alias("last_failure_at"),
        )
        .filter(F.col("failures") > 0)
        .select(grain.alias("grain"), "*")
    )


def compute_daily_trend(bronze: Bronze, report_date: date) -> DataFrame:
    """Compute daily failures per group, with a 7-day moving average and running total.

    Missing days between a group's first and last failure are filled with zero.
    """
    day = F.col("failure_date")
    group_window = Window.partitionBy("group_name").orderBy("failure_date")
    daily_counts = (
        bronze.as_of(report_date)
        .failures()
        .groupBy("group_name", day_of("ts_utc").alias("failure_date"))
        .count()
        .withColumn(
            "quiet_until",
            F.coalesce(F.date_sub(F.lead(day).over(group_window), 1), day),
        )
    )
    gap_filled = daily_counts.select(
        "group_name",
        "count",
        F.posexplode(F.sequence(day, "quiet_until")).alias(
            "days_after", "failure_date"
        ),
    ).withColumn(
        "failures", F.when(F.col("days_after") == 0, F.col("count")).otherwise(0)
    )
    return gap_filled.select(
        "group_name",
        "failure_date",
        "failures",
        F.avg("failures").over(group_window.rowsBetween(-6, 0)).alias("avg_7d"),
        F.sum("failures").over(group_window).alias("running_total"),
    )


def compute_group_averages(bronze: Bronze) -> DataFrame:
    """Compute each group's average failures per asset, per failing asset and per sensor.

    The per-asset and per-sensor averages include assets and sensors with no failures.
    """
    error_counts = bronze.errors().groupBy("sensor_id").count()
    per_equipment = (
        bronze.sensors.join(error_counts, "sensor_id", "left")
        .groupBy("equipment_id")
        .agg(F.count("*").alias("sensors"), F.sum("count").alias("failures"))
    )
    per_group = (
        bronze.equipment.join(per_equipment, "equipment_id", "left")
        .fillna(0, ["sensors", "failures"])
        .groupBy("group_name")
        .agg(
            F.count("*").alias("assets"),
            F.count_if(F.col("failures") > 0).alias("failing_assets"),
            F.sum("sensors").alias("sensors"),
            F.sum("failures").alias("failures"),
        )
    )
    return per_group.withColumns(
        {
            "avg_per_asset": F.try_divide("failures", "assets"),
            "avg_per_failing_asset": F.try_divide("failures", "failing_assets"),
            "avg_per_sensor": F.try_divide("failures", "sensors"),
        }
    )


def compute_failure_pareto(bronze: Bronze) -> DataFrame:
    """Rank failing equipment fleet-wide and flag the top assets that account for 80% of failures."""
    failure_count = F.col("total_failures")
    running_total = F.col("so_far")
    fleet_total = F.col("overall")
    totals = snapshot(bronze.equipment_failures().withColumn("scope", F.lit("fleet")))
    ranked = (
        Series.of(totals, ["scope"], [failure_count.desc(), "name", "equipment_id"])
        .running_sum("fleet_position", F.lit(1))
        .running_sum("so_far", failure_count, total="overall")
    )
    return ranked.frame().select(
        "equipment_id",
        "name",
        "group_name",
        "total_failures",
        "fleet_position",
        (running_total / fleet_total).alias("cumulative_share"),
        ((running_total - failure_count) * 100 < fleet_total * 80).alias("in_top_80"),
    )


def compute_monthly_ranks(bronze: Bronze) -> DataFrame:
    """Rank equipment by failures within each group and month, with the previous month's values."""
    partition_cols = ["group_name", "month_start"]
    monthly = snapshot(
        bronze.failures()
        .groupBy("equipment_id", "group_name", month_of("ts_utc").alias("month_start"))
        .agg(F.count("*").alias("failures"))
    )
    ranked = lookup(
        monthly,
        rank_distinct_scores(monthly, partition_cols, "failures"),
        [*partition_cols, "failures"],
    )
    equipment_window = Window.partitionBy("equipment_id").orderBy("month_start")
    is_consecutive = F.add_months(
        F.lag("month_start").over(equipment_window), 1
    ) == F.col("month_start")
    return ranked.select(
        "equipment_id",
        "month_start",
        "group_name",
        "failures",
        F.col("rank").alias("group_rank"),
        F.when(is_consecutive, F.lag("failures").over(equipment_window))
        .otherwise(0)
        .alias("previous_failures"),
        F.when(is_consecutive, F.lag("rank").over(equipment_window)).alias(
            "previous_rank"
        ),
    )
