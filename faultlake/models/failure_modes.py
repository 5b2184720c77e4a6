"""Discovery of recurring failure modes by clustering episodes on how they progress.

Every feature is relative to the episode or to a sensor's own baseline, so a mode can recur on
different equipment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.analytics.episodes import aggregate_sensor_slots
from faultlake.functions.clock import MINUTE, elapsed
from faultlake.functions.messages import METRICS, is_finite
from faultlake.models.baselines import (
    sensor_baselines,
    temperature_z_score,
    vibration_relative_deviation,
)
from faultlake.operators.joins import lookup
from faultlake.operators.kmeans import (
    k_means,
    merge_close_clusters,
    standardise_features,
)
from faultlake.operators.ranking import first_per_key
from faultlake.operators.series import Series
from faultlake.operators.sessions import merge_spans
from faultlake.sources.bronze import Bronze
from faultlake.storage.scratch import snapshot

# Maps each feature to the (low, high) labels used in mode descriptions.
FEATURE_LABELS = {
    "log_failures": ("few errors", "many errors"),
    "log_minutes": ("brief", "drawn out"),
    "log_sensors": ("confined to one sensor", "spreads over sensors"),
    "lead_share": ("other sensors take over", "first sensor dominates"),
    "returns_to_lead": ("ends on another sensor", "ends on the first sensor"),
    "relay_share": ("sensors fail side by side", "passes from sensor to sensor"),
    "familiar_share": ("takes a new path", "follows a known path"),
    "temperature_excess": ("usual temperature", "runs hot"),
    "vibration_excess": ("usual vibration", "strong vibration"),
    "temperature_rise": ("cools down", "heats up"),
    "vibration_rise": ("vibration dies down", "vibration builds up"),
}
# A feature labels a mode only if the magnitude of its mean z-score reaches this threshold.
_MIN_LABEL_Z_SCORE = 0.5
_MAX_LABELS_PER_MODE = 4


def cluster_episodes(
    bronze: Bronze, max_modes: int = 10, merge_distance: float = 2.5
) -> DataFrame:
    """Return each episode with its features, their z-scores ``z_<feature>``, and its ``mode_no``.

    Fits up to ``max_modes`` clusters, then merges those whose centroids are within
    ``merge_distance``, so the final number of modes depends on the data.
    """
    points, features = standardise_features(
        snapshot(_build_episode_features(bronze)), list(FEATURE_LABELS)
    )
    init_order = ["log_failures", "vibration_excess", "equipment_id", "started_at"]
    clustered = merge_close_clusters(
        k_means(points, features, max_modes, init_order), features, merge_distance
    )
    return clustered.withColumnRenamed("cluster_no", "mode_no")


def describe_modes(episodes: DataFrame) -> DataFrame:
    """Summarise each mode with a description, feature means and its most common sensor path."""
    modes = episodes.groupBy("mode_no").agg(
        _mode_description().alias("description"),
        F.count("*").alias("episodes"),
        F.count_distinct("equipment_id").alias("equipment"),
        *(
            F.avg(name).alias(f"avg_{name}")
            for name in (feature.removeprefix("log_") for feature in FEATURE_LABELS)
        ),
    )
    path_cols = ["equipment_id", "first_sensor_id", "last_sensor_id"]
    path_counts = episodes.groupBy("mode_no", *path_cols).agg(
        F.count("*").alias("episodes")
    )
    top_paths = first_per_key(
        path_counts, ["mode_no"], [-F.col("episodes"), *path_cols]
    )
    typical_paths = top_paths.toDF(
        "mode_no", *(f"typical_{name}" for name in [*path_cols, "episodes"])
    )
    return modes.join(typical_paths, "mode_no").orderBy(F.desc("episodes"), "mode_no")


def _build_episode_features(bronze: Bronze) -> DataFrame:
    baselines = sensor_baselines(bronze.readings.filter(is_finite(*METRICS)))
    failures = lookup(bronze.failures(), baselines, ["sensor_id"], "left").withColumns(
        {"heat": temperature_z_score(), "shake": vibration_relative_deviation()}
    )
    event = F.struct("ts_utc", "sensor_id", "heat", "shake")
    failures = failures.withColumns({"first": event, "last": event})
    event_aggs = [
        F.sum("heat").alias("heat"),
        F.sum("shake").alias("shake"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]
    failure_count = F.sum("failures").alias("failures")
    episode_keys = ["equipment_id", "episode"]
    sensor_slots = aggregate_sensor_slots(failures, *event_aggs)
    per_sensor = merge_spans(
        sensor_slots, [*episode_keys, "sensor_id"], failure_count, *event_aggs
    )
    per_episode = merge_spans(
        _with_sensor_transitions(snapshot(per_sensor)),
        episode_keys,
        failure_count,
        *event_aggs,
        F.count("*").alias("sensors"),
        F.min_by("failures", "first").alias("lead_failures"),
        F.zeroifnull(F.avg("is_relay")).alias("relay_share"),
        F.zeroifnull(F.avg("is_familiar")).alias("familiar_share"),
    )
    first, last = F.col("first"), F.col("last")
    features = per_episode.select(
        "equipment_id",
        "started_at",
        "failures",
        "sensors",
        elapsed("started_at", "ended_at", MINUTE).alias("minutes"),
        first["sensor_id"].alias("first_sensor_id"),
        last["sensor_id"].alias("last_sensor_id"),
        F.expr("lead_failures / failures AS lead_share"),
        (first["sensor_id"] == last["sensor_id"])
        .cast("double")
        .alias("returns_to_lead"),
        "relay_share",
        "familiar_share",
        F.expr("heat / failures AS temperature_excess"),
        F.expr("shake / failures AS vibration_excess"),
        (last["heat"] - first["heat"]).alias("temperature_rise"),
        (last["shake"] - first["shake"]).alias("vibration_rise"),
    )
    size_cols = ("failures", "minutes", "sensors")
    return features.withColumns({f"log_{name}": F.log1p(name) for name in size_cols})


def _with_sensor_transitions(per_sensor: DataFrame) -> DataFrame:
    """Flag the transitions between sensors, ordered by their first failure in each episode.

    ``is_relay`` marks a transition after the previous sensor's last failure, and ``is_familiar``
    one that also occurs in another episode. Both are null for an episode's first sensor.
    """
    series = Series.of(
        per_sensor, ["equipment_id", "episode"], ["started_at", "sensor_id"], 1
    )
    lag_cols = {
        "from_sensor_id": F.lag("sensor_id").over(series.window),
        "is_relay": (F.lag("ended_at").over(series.window) < F.col("started_at")).cast(
            "double"
        ),
    }
    transitions = snapshot(series.look_back(lag_cols).frame())
    join_keys = ["from_sensor_id", "sensor_id"]
    recurrence_flags = transitions.groupBy(*join_keys).agg(
        (F.count("*") > 1).cast("double").alias("is_familiar")
    )
    return lookup(transitions, recurrence_flags, join_keys, "left")


def _mode_description() -> Column:
    def label_feature(feature: str) -> Column:
        score, (low, high) = F.avg(f"z_{feature}"), FEATURE_LABELS[feature]
        label = F.when(score < 0, low).otherwise(high)
        return F.struct(F.abs(score).alias("strength"), label.alias("words"))

    top_features = F.slice(
        F.sort_array(F.array(*map(label_feature, FEATURE_LABELS)), False),
        1,
        _MAX_LABELS_PER_MODE,
    )
    labels = F.filter(
        top_features, lambda feature: feature["strength"] >= _MIN_LABEL_Z_SCORE
    )
    return F.when(F.size(labels) > 0, F.array_join(labels["words"], ", ")).otherwise(
        "average"
    )
