"""Vibration alarm limits computed by iteratively sigma clipping each sensor's outliers.

Sensors whose values fit in one block are clipped in an array column after a single shuffle. The few
skewed sensors are clipped with one distributed aggregation per iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.functions.messages import is_finite
from faultlake.functions.statistics import array_sum, let_bind, sample_deviation
from faultlake.operators.joins import lookup
from faultlake.operators.series import split_skewed_keys
from faultlake.storage.scratch import measured_snapshot, snapshot

MIN_VALUES = 10
MAX_PASSES = 10
CLIP_STDDEVS = 3


def compute_sigma_clipped_limits(readings: DataFrame) -> DataFrame:
    """Return each sensor's ``kept`` and ``discarded`` counts, clipped mean and ``upper_limit``."""
    vibrations = readings.filter(is_finite("vibration")).select(
        "sensor_id", "vibration"
    )
    non_skewed, skewed = split_skewed_keys(vibrations, ["sensor_id"])
    clipped = _clip_in_arrays(non_skewed)
    if skewed is not None:
        clipped = clipped.unionByName(_clip_iteratively(snapshot(skewed)))
    return clipped.filter(F.col("offered") >= MIN_VALUES).select(
        "sensor_id",
        "kept",
        (F.col("offered") - F.col("kept")).alias("discarded"),
        F.col("mean").alias("avg_vibration"),
        (F.col("mean") + CLIP_STDDEVS * F.col("deviation")).alias("upper_limit"),
    )


def _is_within_clip_bounds(value: Column, mean: Column, stddev: Column) -> Column:
    return (stddev == 0) | (F.abs(value - mean) <= CLIP_STDDEVS * stddev)


def _clip_in_arrays(vibrations: DataFrame) -> DataFrame:
    def compute_stats(values: Column) -> Column:
        def build_state(mean: Column) -> Column:
            sum_of_squares = array_sum(
                values, lambda value: (value - mean) * (value - mean)
            )
            stddev = F.sqrt(F.try_divide(sum_of_squares, F.size(values) - 1))
            return F.struct(
                values.alias("values"), mean.alias("mean"), stddev.alias("deviation")
            )

        return let_bind(
            array_sum(values, lambda value: value) / F.size(values), build_state
        )

    def clip(state: Column, _: Column) -> Column:
        def is_inlier(value: Column) -> Column:
            return _is_within_clip_bounds(value, state["mean"], state["deviation"])

        values = state["values"]
        has_outlier = ~(is_inlier(F.array_min(values)) & is_inlier(F.array_max(values)))
        return F.when(
            has_outlier, let_bind(F.filter(values, is_inlier), compute_stats)
        ).otherwise(state)

    sensor_arrays = vibrations.groupBy("sensor_id").agg(
        F.count("*").alias("offered"),
        F.sort_array(F.collect_list("vibration")).alias("values"),
    )
    passes = F.sequence(F.lit(1), F.lit(MAX_PASSES))
    clipped = sensor_arrays.withColumn(
        "final", F.aggregate(passes, compute_stats(F.col("values")), clip)
    )
    inlier_count = F.size("final.values").cast("bigint").alias("kept")
    return clipped.select(
        "sensor_id", "offered", inlier_count, "final.mean", "final.deviation"
    )


def _clip_iteratively(vibrations: DataFrame) -> DataFrame:
    """Sigma clip each sensor with one distributed aggregation per iteration.

    Inliers always form a contiguous range, so each iteration needs only the previous state.
    """
    value = F.col("vibration")
    low = F.col("low")
    high = F.col("high")

    def is_inlier(candidate: Column) -> Column:
        return _is_within_clip_bounds(candidate, F.col("mean"), F.col("deviation"))

    def compute_stats(df: DataFrame, retained_value: Column) -> tuple[DataFrame, int]:
        stats = df.groupBy("sensor_id").agg(
            F.count("*").alias("offered"),
            F.count(retained_value).alias("kept"),
            F.avg(retained_value).alias("mean"),
            sample_deviation(retained_value).alias("deviation"),
            F.min(retained_value).alias("low"),
            F.max(retained_value).alias("high"),
        )
        return measured_snapshot(stats, F.count_if(~(is_inlier(low) & is_inlier(high))))

    state, unconverged_count = compute_stats(vibrations, value)
    for _ in range(MAX_PASSES):
        if not unconverged_count:
            break
        inlier_value = F.when(value.between(low, high) & is_inlier(value), value)
        state, unconverged_count = compute_stats(
            lookup(vibrations, state, ["sensor_id"]), inlier_value
        )
    return state.drop("low", "high")
