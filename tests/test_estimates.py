"""Tests that sketch-based estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from faultlake.analytics import queries, sketches
from faultlake.statements import statement
from tests.support import run_sql


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_failing_sensors_is_within_tolerance_at_every_grain(spark, data_dir):
    _, exact_rows = run_sql(
        "SELECT group_name, date_trunc('month', ts_utc)::DATE AS month_start, count(*),"
        f" count(DISTINCT sensor_id) FROM ({statement('failures')})"
        " GROUP BY CUBE (group_name, month_start) HAVING count(*) > 0",
        data_dir,
    )
    rows = queries.approx_failing_sensors(spark, data_dir).collect()
    estimates = {(row.group_name, row.month_start): row for row in rows}
    assert len(rows) == len(exact_rows)
    for group, month, failure_count, sensor_count in exact_rows:
        row = estimates[group, month]
        dimensions = [
            name
            for name, value in [("group", group), ("month", month)]
            if value is not None
        ]
        assert (row.grain, row.failures) == (
            "_".join(dimensions) or "fleet",
            failure_count,
        )
        assert abs(row.failing_sensors - sensor_count) <= max(2, 0.1 * sensor_count)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    _, exact_rows = run_sql(
        "SELECT group_name, type_msg, metric, list(value ORDER BY value)"
        " FROM (UNPIVOT bronze_readings ON temperature, vibration INTO NAME metric VALUE value)"
        " JOIN bronze_sensors USING (sensor_id) JOIN bronze_equipment USING (equipment_id)"
        " WHERE isfinite(value) GROUP BY ALL",
        data_dir,
    )
    values_by_key = {row[:3]: row[3] for row in exact_rows}
    rows = queries.approx_reading_quantiles(spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, pct) for key in values_by_key for pct in (50, 90, 99)
    )
    for row in rows:
        values = values_by_key[row[:3]]
        min_rank = bisect_left(values, row.estimate) + 1
        max_rank = bisect_right(values, row.estimate)
        tolerance = 0.002 * len(values) + 1
        assert row.value_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= len(values) * row.pct / 100 <= max_rank + tolerance
        )


def test_approx_noisiest_sensors_is_within_tolerance_for_each_month(spark, data_dir):
    _, exact_rows = run_sql(
        "SELECT *, sum(n) OVER (PARTITION BY month_start) FROM (SELECT date_trunc('month', ts_utc)"
        "::DATE AS month_start, sensor_id, count(*) AS n FROM bronze_readings GROUP BY ALL)",
        data_dir,
    )
    rows = queries.approx_noisiest_sensors(spark, data_dir).collect()
    estimates = {row[:2]: row for row in rows}
    assert len(estimates) == len(rows)
    for month, sensor_id, message_count, month_total in exact_rows:
        if row := estimates.pop((month, sensor_id), None):
            assert (
                row.month_total == month_total and message_count >= 0.001 * month_total
            )
            assert abs(row.estimated_count - message_count) <= 0.001 * month_total
        else:
            assert message_count <= 0.002 * month_total
    assert not estimates


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    readings_df = spark.range(1_000_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 480 = 1 THEN -2 ELSE id END AS sensor_id",
        "TIMESTAMP_NTZ '2024-05-05' AS ts_utc",
    )
    heavy_hitters = {
        row.sensor_id: row
        for row in sketches.find_noisiest_sensors(readings_df).collect()
    }
    assert heavy_hitters.keys() == {-1, -2} and heavy_hitters[-1].month_start == date(
        2024, 5, 1
    )
    assert heavy_hitters[-1].estimated_count == pytest.approx(333_334, abs=1000)
    assert heavy_hitters[-2].estimated_count == pytest.approx(2084, abs=1000)
