"""Test audit and reliability queries against hand-calculated results on small datasets."""

import math

from faultlake.registry import QUERIES
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_log_line,
    make_data_dir,
    make_reading,
    collect_sorted_rows,
)

FLEET = {
    "bronze_equipment": [(1, "Pump", "GAS"), (2, "Fan", "AIR")],
    "bronze_sensors": [(10, 1), (20, 2)],
}
NOON = make_timestamp("2024-12-02 12:00")


def result(spark, query_name, base_dir, **tables):
    return collect_sorted_rows(
        QUERIES[query_name](spark, make_data_dir(base_dir, **FLEET | tables))
    )


def test_availability_is_100_percent_for_months_and_equipment_without_failures(
    spark, tmp_path
):
    timestamps = [
        make_timestamp("2024-10-31 23:50"),
        make_timestamp("2024-11-01 00:15"),
    ]
    actual = result(
        spark,
        "equipment_availability",
        tmp_path,
        bronze_readings=[make_reading(10, ts) for ts in timestamps],
    )
    october, november, december = (
        make_timestamp(f"2024-{month}-01").date() for month in (10, 11, 12)
    )
    expected = [
        (1, "GAS", october, 1, 10.0, 1 - 10 / 44_640),
        (1, "GAS", november, 1, 15.0, 1 - 15 / 43_200),
        (1, "GAS", december, 0, 0.0, 1.0),
        *((2, "AIR", month, 0, 0.0, 1.0) for month in (october, november, december)),
    ]
    assert_same_rows(actual, expected)


def test_rule_audit_counts_nulls_duplicate_keys_and_unknown_values(spark, tmp_path):
    readings = [make_reading(10, NOON)] * 3 + [
        make_reading(99, NOON, "INFO"),
        (None, None, 10, None, 1.0, None),
    ]
    actual = result(
        spark,
        "bronze_rule_audit",
        tmp_path,
        bronze_equipment=[(1, None, "GAS"), (1, None, None), (None, "Fan", "AIR")],
        bronze_sensors=[(10, 1), (10, 5), (None, 1)],
        bronze_readings=readings,
    )
    single_violation_rules = [
        "null_id",
        "null_type_msg",
        "null_temperature",
        "null_ts_utc",
        "unknown_type_msg",
        "unknown_sensor",
    ]
    expected = {
        "equipment": {
            "null_equipment_id": 1,
            "null_name": 2,
            "null_group_name": 1,
            "repeated_key": 1,
        },
        "equipment_sensors": {
            "null_sensor_id": 1,
            "repeated_key": 1,
            "unknown_equipment": 1,
        },
        "equipment_failure_sensors": {
            "repeated_key": 2,
            **dict.fromkeys(single_violation_rules, 1),
        },
    }
    assert [row for row in actual if row[2]] == sorted(
        (f"bronze.{table}", *rule_count)
        for table, rule_counts in expected.items()
        for rule_count in rule_counts.items()
    )


def test_lists_all_group_name_variants_with_broadcast_and_coalescing_disabled(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    variant_counts = {"GAS {}": 2, "gas {}": 1, " Gas {} ": 1}
    group_names = [
        template.format(n)
        for n in range(200)
        for template, asset_count in variant_counts.items()
        for _ in range(asset_count)
    ]
    equipment = [
        (equipment_id, "Pump", group_name)
        for equipment_id, group_name in enumerate(group_names)
    ]
    assert_same_rows(
        result(session, "group_name_variants", tmp_path, bronze_equipment=equipment),
        [
            (template.format(n), asset_count, f"GAS {n}", 3)
            for n in range(200)
            for template, asset_count in variant_counts.items()
        ],
    )


def test_flags_hidden_failure_when_logged_error_conflicts_with_stored_warning(
    spark, tmp_path
):
    stored_readings = [make_reading(10, NOON, "WARNING"), make_reading(20, NOON)]
    lines = [
        make_log_line(10, NOON),
        make_log_line(10, NOON, "WARNING", "21"),
        make_log_line(20, NOON),
    ]
    actual = result(
        spark,
        "stored_reading_conflicts",
        tmp_path,
        bronze_readings=stored_readings,
        log_lines=[(1, NOON, line) for line in lines],
    )
    assert actual == [(*stored_readings[0], 2, True)]


def test_flags_clocks_that_were_reset_or_run_over_a_minute_ahead(spark, tmp_path):
    lines = [
        make_log_line(10, make_timestamp("1970-01-01")),
        make_log_line(10, make_timestamp("2024-12-02 12:05"), "WARNING"),
        make_log_line(10, NOON),
        make_log_line(20, make_timestamp("2024-12-02 12:01")),
    ]
    actual = result(
        spark,
        "sensor_clock_faults",
        tmp_path,
        log_lines=[(1, NOON, line) for line in lines],
    )
    assert actual == [(10, 3, 1, 1, 300.0, 1)]


def test_warnings_are_confirmed_by_an_error_within_a_day(spark, tmp_path):
    warnings = [
        make_reading(10, make_timestamp("2024-12-02 12:00", hours=hours), "WARNING")
        for hours in (-25, -24, -2, 1)
    ]
    actual = result(
        spark,
        "warning_effectiveness",
        tmp_path,
        bronze_readings=[*warnings, make_reading(10, NOON)],
    )
    assert actual == [(10, 4, 2, 0.5, 1, 13 * 3600.0)]


def test_trend_is_worsening_when_breakdowns_cluster_at_period_end(spark, tmp_path):
    days_ago_by_sensor = {10: (100, 4, 3, 2, 1), 20: (100, 80, 60, 40, 20)}
    readings = [
        make_reading(sensor_id, make_timestamp("2025-01-01", days=-days_ago))
        for sensor_id in days_ago_by_sensor
        for days_ago in days_ago_by_sensor[sensor_id]
    ]
    assert_same_rows(
        result(spark, "equipment_breakdown_trend", tmp_path, bronze_readings=readings),
        [
            (1, "GAS", 5, 100.0, 0.475 * math.sqrt(48), "worsening"),
            (2, "AIR", 5, 100.0, 0.0, "steady"),
        ],
    )


def test_linearly_interpolates_days_without_valid_readings(spark, tmp_path):
    readings = [
        make_reading(10, make_timestamp("2024-02-27 01:00"), temperature=10.0),
        make_reading(10, make_timestamp("2024-02-27 02:00"), temperature=30.0),
        make_reading(10, make_timestamp("2024-02-28"), temperature=math.nan),
        make_reading(
            10, make_timestamp("2024-03-01"), temperature=50.0, vibration=70.0
        ),
        make_reading(10, make_timestamp("1970-01-01")),
    ]
    actual = sorted(
        result(spark, "sensor_daily_series", tmp_path, bronze_readings=readings)
    )
    assert [(row[1].day, *row[2:]) for row in actual] == [
        (27, 2, 20, 100, 0),
        (28, 0, 30, 90, 2),
        (29, 0, 40, 80, 2),
        (1, 1, 50, 70, 0),
    ]
