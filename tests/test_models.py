"""Tests for the models: holdout accuracy against baselines, data leakage and synthetic signals."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from faultlake.models import condition, failure_modes, forecast, queries, severity
from faultlake.registry import QUERIES
from faultlake.sources.bronze import Bronze
from faultlake.sources.dataset import REPORT_DATE, SCHEMAS
from faultlake.statements import statement
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_df,
    make_data_dir,
    make_reading,
    run_sql,
    run_concurrently,
)

OUTPUT_RANGES = {
    "severity_classifier": ("p_error", 0, 1),
    "next_week_failure_risk": ("risk", 0, 1),
    "vibration_imputation": ("predicted_vibration", -1e300, 1e300),
    "weekly_failure_forecast": ("forecast", 0, 1e300),
    "sensor_behaviour_clusters": ("cluster_no", 0, 4),
    "remaining_useful_life": ("remaining_days", 0, 1825),
    "failure_mode_discovery": ("mode_no", 0, 9),
}
FINITE_READINGS_SQL = (
    "FROM bronze_readings WHERE isfinite(temperature) AND isfinite(vibration)"
)
FAILURES_SQL = f"FROM ({statement('failures')})"


def table(sql, data_dir):
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def area_under_curve(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.fixture(scope="module")
def on_odd_rows(crowded_spark, odd_dir):
    return run_concurrently(
        lambda name: QUERIES[name](crowded_spark, odd_dir).collect(), OUTPUT_RANGES
    )


@pytest.fixture(scope="module")
def on_no_rows(spark, empty_dir):
    return run_concurrently(
        lambda name: QUERIES[name](spark, empty_dir).collect(), OUTPUT_RANGES
    )


@pytest.mark.parametrize("name", OUTPUT_RANGES)
def test_predictions_are_in_range_for_edge_case_rows(on_odd_rows, name):
    column, low, high = OUTPUT_RANGES[name]
    values = [row[column] for row in on_odd_rows[name].result()]
    assert values and all(low <= value <= high for value in values)


@pytest.mark.parametrize("name", OUTPUT_RANGES)
def test_empty_input_returns_no_predictions(on_no_rows, name):
    assert on_no_rows[name].result() == []


def test_severity_beats_excess_temperature_baseline_and_is_calibrated(
    spark, sample_dir
):
    scored_pdf = queries.severity_classifier(spark, sample_dir).toPandas()
    holdout_pdf = table(
        "SELECT id, type_msg = 'ERROR' AS is_error, coalesce(temperature - avg(temperature)"
        " FILTER (ts_utc < '2024-10-01') OVER (PARTITION BY sensor_id), 0) AS baseline"
        f" {FINITE_READINGS_SQL} QUALIFY ts_utc >= '2024-10-01'",
        sample_dir,
    )
    merged_pdf = scored_pdf.merge(holdout_pdf, validate="1:1")
    assert len(merged_pdf) == len(scored_pdf) == len(holdout_pdf)
    baseline_auc = area_under_curve(merged_pdf.baseline, merged_pdf.is_error)
    assert area_under_curve(merged_pdf.p_error, merged_pdf.is_error) > baseline_auc
    assert merged_pdf.p_error.mean() == pytest.approx(
        merged_pdf.is_error.mean(), abs=0.05
    )


def test_severity_has_no_label_leakage_from_scored_rows(spark, sample_dir):
    readings_df = Bronze.open(spark, sample_dir).readings
    relabelled_col = F.expr(
        "if(ts_utc >= TIMESTAMP_NTZ '2024-10-01', 'ERROR', type_msg)"
    )
    original_scores, relabelled_scores = (
        severity.predict_error_probabilities(df, queries.TRAIN_BEFORE)
        .select("id", "p_error")
        .collect()
        for df in (readings_df, readings_df.withColumn("type_msg", relabelled_col))
    )
    assert_same_rows(original_scores, relabelled_scores)


def test_weekly_risk_beats_previous_week_warnings_baseline(spark, sample_dir):
    risks_pdf = queries.next_week_failure_risk(spark, sample_dir).toPandas()
    holdout_pdf = table(
        """
        SELECT weeks.equipment_id, monday::DATE AS week_start,
            count(*) FILTER (type_msg = 'ERROR' AND ts_utc >= monday) > 0 AS failed,
            count(*) FILTER (type_msg = 'WARNING' AND ts_utc < monday) AS baseline
        FROM (
            SELECT *, unnest(range(DATE '2024-10-07', DATE '2024-12-30', INTERVAL 7 DAY)) AS monday
            FROM bronze_equipment
        ) AS weeks
        LEFT JOIN (FROM bronze_readings JOIN bronze_sensors USING (sensor_id)) AS messages
            ON messages.equipment_id = weeks.equipment_id
            AND ts_utc >= monday - INTERVAL 7 DAY AND ts_utc < monday + INTERVAL 7 DAY
        GROUP BY ALL
        """,
        sample_dir,
    )
    merged_pdf = risks_pdf.merge(holdout_pdf, validate="1:1")
    assert len(merged_pdf) == len(risks_pdf) == len(holdout_pdf)
    assert area_under_curve(merged_pdf.risk, merged_pdf.failed) > area_under_curve(
        merged_pdf.baseline, merged_pdf.failed
    )


@pytest.mark.parametrize(
    "predict", [condition.failure_risks, forecast.weekly_forecasts]
)
def test_weekly_prediction_uses_only_data_from_earlier_weeks(
    spark, sample_dir, predict
):
    bronze = Bronze.open(spark, sample_dir)
    week_start = queries.FIRST_PLANNED_WEEK
    full_df, truncated_df = (
        predict(history, week_start, 3).where(F.col("week_start") == week_start)
        for history in (bronze, bronze.before(week_start))
    )
    assert_same_rows(
        *(
            df.drop("failed", "actual_failures").collect()
            for df in (full_df, truncated_df)
        )
    )


def test_forecast_rmse_is_comparable_to_yearly_mean_baseline(spark, sample_dir):
    forecasts_pdf = queries.weekly_failure_forecast(spark, sample_dir).toPandas()
    groups_pdf = table(
        "SELECT group_name,"
        " count(*) FILTER (ts_utc >= '2023-10-09' AND ts_utc < '2024-10-07') / 52 AS baseline,"
        " count(*) FILTER (ts_utc >= '2024-10-07' AND ts_utc < '2024-12-30') AS later"
        f" {FAILURES_SQL} GROUP BY ALL HAVING min(ts_utc) < '2024-10-07'",
        sample_dir,
    )
    merged_pdf = forecasts_pdf.merge(groups_pdf)
    assert len(merged_pdf) == len(forecasts_pdf) == 12 * len(groups_pdf)
    assert merged_pdf.actual_failures.sum() == groups_pdf.later.sum()
    residuals = merged_pdf[["forecast", "baseline"]].sub(
        merged_pdf.actual_failures, axis=0
    )
    rmse = (residuals**2).mean() ** 0.5
    assert rmse.forecast <= 1.15 * rmse.baseline


def test_imputed_vibration_beats_sensor_mean_baseline(spark, sample_dir):
    predictions_pdf = queries.vibration_imputation(spark, sample_dir).toPandas()
    expected_pdf = table(
        f"SELECT id FROM ({statement('judged_lines')})"
        " WHERE coalesce(reason = 'vibration_err', true) AND isfinite(temperature)",
        sample_dir,
    )
    assert sorted(predictions_pdf.id) == sorted(expected_pdf.id)
    training_pdf = table(
        f"SELECT sensor_id, vibration {FINITE_READINGS_SQL}", sample_dir
    )
    labelled_pdf = predictions_pdf[np.isfinite(predictions_pdf.vibration)]
    sensor_means = labelled_pdf.sensor_id.map(
        training_pdf.groupby("sensor_id").vibration.mean()
    )
    baseline_mae = (
        (sensor_means.fillna(training_pdf.vibration.mean()) - labelled_pdf.vibration)
        .abs()
        .mean()
    )
    assert (
        labelled_pdf.predicted_vibration - labelled_pdf.vibration
    ).abs().mean() < baseline_mae


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_sensor_clusters_converge_with_lower_inertia_than_temperature_bins(
    spark, request, data
):
    sensors_pdf = queries.sensor_behaviour_clusters(
        spark, request.getfixturevalue(data)
    ).toPandas()
    sensors_pdf = sensors_pdf.sort_values(["avg_temperature", "sensor_id"])
    features = sensors_pdf[["avg_temperature", "avg_vibration", "error_share"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(sensors_pdf.cluster_no).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_distances = distances[
        np.arange(len(scaled_features)),
        centroids.index.get_indexer(sensors_pdf.cluster_no),
    ]
    temperature_bins = np.array_split(scaled_features.to_numpy(), 5)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert assigned_distances.sum() < sum(
        ((points - points.mean(axis=0)) ** 2).sum() for points in temperature_bins
    )


def make_fleet(spark, folder, size, readings):
    """Build bronze data for `size` equipment IDs from 0, where ID n has sensors 10n to 10n + 9."""
    data_dir = make_data_dir(
        folder,
        bronze_equipment=[
            (equipment_id, "Pump", "GAS") for equipment_id in range(size)
        ],
        bronze_sensors=[(sensor_id, sensor_id // 10) for sensor_id in range(10 * size)],
        bronze_readings=readings,
    )
    return Bronze.open(spark, data_dir)


def get_equipment_lifetimes(bronze):
    empty_overhauls_df = make_df(bronze.readings.sparkSession, [], SCHEMAS["overhauls"])
    lifetimes_df = condition.estimate_remaining_life(
        bronze, empty_overhauls_df, REPORT_DATE
    )
    return lifetimes_df.toPandas().set_index("equipment_id").sort_index()


@pytest.mark.parametrize("failing_weeks", [0, 19])
def test_risk_ranks_equipment_with_warnings_first_despite_few_training_failures(
    spark, tmp_path, failing_weeks
):
    equipment_weeks = [
        (equipment_id, -1 - equipment_id) for equipment_id in range(failing_weeks)
    ] + [(equipment_id, equipment_id % 12) for equipment_id in range(40)]
    readings = [
        make_reading(
            10 * equipment_id,
            make_timestamp("2024-10-07", weeks=week, days=days),
            level,
        )
        for equipment_id, week in equipment_weeks
        for days, level in ((-2, "WARNING"), (2, "ERROR"))
    ]
    bronze = make_fleet(spark, tmp_path, 50, readings)
    risks_pdf = condition.failure_risks(
        bronze, queries.FIRST_PLANNED_WEEK, 12
    ).toPandas()
    assert area_under_curve(risks_pdf.risk, risks_pdf.failed) >= 0.98


def test_readings_older_than_one_year_affect_risk_forecast_and_remaining_life(
    spark, tmp_path
):
    readings = [
        make_reading(0, make_timestamp("2022-06-01", weeks=week)) for week in range(40)
    ]
    readings += [
        make_reading(sensor_id, make_timestamp("2024-05-01")) for sensor_id in (0, 10)
    ]
    bronze = make_fleet(spark, tmp_path, 2, readings)
    week_start = queries.FIRST_PLANNED_WEEK
    risks = (
        condition.failure_risks(bronze, week_start, 1).sort("equipment_id").collect()
    )
    assert risks[0].risk != risks[1].risk
    filtered_bronze = bronze.with_readings(
        bronze.readings.where("ts_utc < '2022-06-02' OR year(ts_utc) = 2024")
    )
    full_prediction, filtered_prediction = (
        forecast.weekly_forecasts(history, week_start, 1).first()
        for history in (bronze, filtered_bronze)
    )
    assert full_prediction.forecast > filtered_prediction.forecast
    assert get_equipment_lifetimes(bronze).remaining_days.diff()[1] > 0


def test_remaining_life_decreases_with_failures_and_is_independent_of_fleet_size(
    spark, tmp_path
):
    readings = [
        make_reading(0, make_timestamp("2024-01-01", hours=19 * step))
        for step in range(450)
    ]
    small_fleet_pdf, large_fleet_pdf = (
        get_equipment_lifetimes(make_fleet(spark, tmp_path / str(size), size, readings))
        for size in (10, 1000)
    )
    assert list(small_fleet_pdf.remaining_days[:2]) == list(
        large_fleet_pdf.remaining_days[:2]
    )
    assert 10 * small_fleet_pdf.remaining_days[0] < small_fleet_pdf.remaining_days[1]


def test_remaining_life_ranks_future_overhauls_better_than_baseline(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    next_overhauls_pdf = table(
        "SELECT equipment_id, date_diff('day', DATE '2025-01-01', min(started_at)) AS wait"
        " FROM overhauls WHERE started_at >= DATE '2025-01-01' GROUP BY ALL",
        data_dir,
    )
    lifetimes_pdf = (
        queries.remaining_useful_life(spark, data_dir)
        .toPandas()
        .merge(next_overhauls_pdf, how="left")
    )
    overhauled_soon = lifetimes_pdf.wait < 90
    baseline_auc = area_under_curve(lifetimes_pdf.failures_per_week, overhauled_soon)
    assert (
        area_under_curve(-lifetimes_pdf.remaining_days, overhauled_soon)
        > baseline_auc + 0.05
    )
    observable_pdf = lifetimes_pdf[lifetimes_pdf.days_to_overhaul < 270]
    assert (
        observable_pdf.wait < observable_pdf.days_to_overhaul
    ).mean() == pytest.approx(0.5, abs=0.15)


def test_remaining_life_reflects_synthetic_wear_and_failure_rates(spark, tmp_path):
    rng, readings = Random(4), []
    for equipment_id in range(1, 41):
        for week in range(1, 53):
            if rng.random() < (0.3 if equipment_id <= 20 else 0.03):
                timestamps = (
                    make_timestamp("2025-01-01", weeks=-week, minutes=step)
                    for step in range(12)
                )
                readings += [make_reading(10 * equipment_id, ts) for ts in timestamps]
    # Vibration rises by 1 per day from 100, reaching the 150 limit 50 days after the first reading.
    readings += [
        make_reading(
            0,
            make_timestamp("2025-01-01", days=day - 48),
            "WARNING",
            vibration=100.0 + day,
        )
        for day in range(20)
    ]
    lifetimes_pdf = get_equipment_lifetimes(make_fleet(spark, tmp_path, 42, readings))
    assert len(lifetimes_pdf) == 42
    assert lifetimes_pdf.remaining_days.between(
        lifetimes_pdf.earliest_days, lifetimes_pdf.latest_days
    ).all()
    assert (lifetimes_pdf.limited_by[0], lifetimes_pdf.wearing_sensor_id[0]) == (
        "wear",
        0,
    )
    assert lifetimes_pdf.remaining_days[0] == pytest.approx(2)
    assert (
        3 * lifetimes_pdf.remaining_days.loc[1:20].median()
        < lifetimes_pdf.remaining_days.loc[21:40].median()
    )


def test_synthetic_failure_modes_are_separated_and_described(spark, tmp_path):
    readings = []
    for equipment_id in range(6):
        for day in range(20):
            for step in range(5):
                ts = make_timestamp("2024-05-01", days=day, minutes=5 * step)
                noon_ts = ts.replace(hour=12)
                readings.append(
                    make_reading(
                        10 * equipment_id + step, noon_ts, "WARNING", 20 + day % 3
                    )
                )
                if day % 4:
                    readings.append(
                        make_reading(10 * equipment_id, ts, temperature=60.0)
                    )
                else:
                    readings.append(
                        make_reading(10 * equipment_id + step, ts, vibration=140.0)
                    )
    episodes_df = failure_modes.cluster_episodes(
        make_fleet(spark, tmp_path, 6, readings)
    )
    thermal_mode, vibration_mode = failure_modes.describe_modes(episodes_df).collect()
    assert (
        thermal_mode.episodes,
        thermal_mode.equipment,
        thermal_mode.avg_sensors,
    ) == (90, 6, 1.0)
    assert (
        vibration_mode.episodes,
        vibration_mode.equipment,
        vibration_mode.avg_sensors,
    ) == (30, 6, 5.0)
    assert (
        thermal_mode.avg_temperature_excess > 0 > vibration_mode.avg_temperature_excess
    )
    assert (
        vibration_mode.avg_relay_share,
        vibration_mode.avg_familiar_share,
        thermal_mode.avg_relay_share,
    ) == (1, 1, 0)
    assert thermal_mode.description != vibration_mode.description
