"""Test that streams match batch results regardless of micro-batch order, size and restarts."""

from dataclasses import replace
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from faultlake.operators.series import BLOCK_ROWS_SETTING
from faultlake.plans.medallion import run_stages
from faultlake.quality.layers import reconcile
from faultlake.session import overridden
from faultlake.settings import Settings
from faultlake.statements import statement
from faultlake.storage import scratch
from faultlake.storage.arrivals import BATCH_BYTES_SETTING
from faultlake.storage.catalog import EQUIPMENT, ORPHANS, READINGS, SENSORS
from faultlake.storage.parquet import ParquetTable
from faultlake.streaming import alarms
from faultlake.streaming.jobs import STREAMS
from faultlake.streaming.layers import INGESTED_BATCHES, REJECTED_LIVE_LINES
from faultlake.streaming.monitors import LATE_LINES
from tests.odd_fleet import generate_edge_case_tables
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    write_delivery,
    get_parquet_mtimes,
    make_df,
    make_log_line,
    make_data_dir,
    make_reading,
    collect_sorted_rows,
    run_sql,
    run_concurrently,
)

STATEMENT_BY_STREAM = {
    "silver_failures": "failures",
    "gold_summary": "gold_failures_summary",
    "hourly_levels": "stream_hourly_levels",
    "sensor_status": "stream_sensor_status",
    "alarm_floods": "stream_alarm_floods",
    "chattering_sensors": "stream_chattering_sensors",
    "warning_escalation": "stream_warning_escalation",
}
MONTH_BOUNDARY = "2024-06-01"


def run_stream_with_replay(spark, stream_name, base_dir):
    """Stream shuffled edge-case data in three batches; fail the second pre-commit and replay it."""
    stream = STREAMS[stream_name]
    tables = generate_edge_case_tables()
    source = (
        "log_lines" if stream.source is Settings.arriving_lines else "bronze_readings"
    )
    rows = tables[source]
    Random(2).shuffle(rows)
    data_dir = make_data_dir(base_dir, **tables | {source: rows[:300]})
    settings = Settings.temporary(spark, data_dir)
    job = stream.job(spark, settings)
    job.catch_up()

    def apply_and_fail(batch_df, batch_id):
        job.apply(batch_df, batch_id)
        raise InterruptedError("stopped before the commit")

    add_rows(data_dir, source, rows[300:-12])
    with pytest.raises(StreamingQueryException, match="stopped before the commit"):
        replace(job, apply=apply_and_fail).catch_up()
    add_rows(data_dir, source, rows[-12:])
    stream.job(spark, settings).catch_up()
    return job.warehouse, data_dir


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    base_dirs = {name: tmp_path_factory.mktemp(name) for name in STREAMS}
    return run_concurrently(
        lambda name: run_stream_with_replay(spark, name, base_dirs[name]), STREAMS
    )


@pytest.mark.parametrize("name", STATEMENT_BY_STREAM)
def test_stream_output_matches_batch_result(runs, name):
    warehouse, data_dir = runs[name].result()
    output_df = warehouse.table(STREAMS[name].target).read().drop("last_batch")
    assert assert_matches_sql(output_df, statement(STATEMENT_BY_STREAM[name]), data_dir)


def test_log_ingest_appends_one_intact_record_per_new_id(runs):
    warehouse, data_dir = runs["log_ingest"].result()
    appended_rows = warehouse.table(STREAMS["log_ingest"].target).read().collect()
    _, new_rows = run_sql(statement("stream_log_ingest"), data_dir)
    _, parsed_lines = run_sql(statement("log_parse"), data_dir)
    assert sorted(row.id for row in appended_rows) == sorted(row[0] for row in new_rows)
    assert {str(tuple(row)) for row in appended_rows} <= {
        str(line[1:]) for line in parsed_lines
    }

    _, rejected_rows = run_sql(
        f"SELECT file_id, raw_line FROM ({statement('judged_lines')})"
        " WHERE reason IS NOT NULL OR type_msg NOT IN ('ERROR', 'WARNING')",
        data_dir,
    )
    quarantine_df = warehouse.journal(REJECTED_LIVE_LINES).read()
    assert_same_rows(
        quarantine_df.select("file_id", "raw_line").collect(), rejected_rows
    )
    batches_df = warehouse.journal(INGESTED_BATCHES).read()
    totals_df = batches_df.selectExpr("count(*)", "sum(inserted)", "sum(rejected)")
    assert collect_sorted_rows(totals_df) == [(3, len(new_rows), len(rejected_rows))]


def test_orphans_are_quarantined_exactly_once(runs):
    warehouse, data_dir = runs["silver_failures"].result()
    orphans_df = warehouse.table(ORPHANS).read()
    orphans_df = orphans_df.select(
        "id", "sensor_id", "equipment_id", "ts_utc", "reason"
    )
    assert assert_matches_sql(orphans_df, statement("orphan_failures"), data_dir)


def test_late_lines_are_written_to_side_output_exactly_once(runs):
    warehouse, data_dir = runs["hourly_levels"].result()
    hourly_sql = statement("stream_hourly_levels")
    _, expected = run_sql(f"SELECT sum(late_lines) FROM ({hourly_sql})", data_dir)
    assert (
        collect_sorted_rows(
            warehouse.journal(LATE_LINES).read().selectExpr("sum(copies)")
        )
        == expected
    )


def test_chained_streams_process_logs_from_landing_to_gold(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.set(BATCH_BYTES_SETTING, "1")
    settings = Settings(
        landing_dir=str(tmp_path / "in"), warehouse_dir=str(tmp_path / "out")
    )
    warehouse = settings.warehouse(spark)
    for days in ([1, 2], [3]):
        for day in days:
            lines = [
                make_log_line(10, make_timestamp(MONTH_BOUNDARY, days=day - lag_days))
                for lag_days in (1, 2)
            ]
            write_delivery(
                tmp_path / "in" / str(day), [(1, "Pump", "GAS")], [(1, 10)], lines
            )
        if not warehouse.sensors.has_data():
            run_stages(
                settings.deliveries(spark), warehouse, ["equipment", "sensor_maps"]
            )
        for name in ("log_ingest", "silver_failures", "gold_summary"):
            STREAMS[name].job(spark, settings).catch_up()
    batches_df = (
        warehouse.journal(INGESTED_BATCHES).read().select("batch_id", "inserted")
    )
    assert collect_sorted_rows(batches_df) == [(0, 2), (1, 1), (2, 1)]
    assert collect_sorted_rows(warehouse.gold.read()) == [
        (1, "Pump", "GAS", 4, 4.0, 10, 4, 1, 1)
    ]
    assert reconcile(warehouse).count() == 4


@pytest.fixture
def feed(spark, warehouse):
    """Provide a function that streams one batch of readings and returns the target table."""

    def process_batch(stream_name, *rows):
        warehouse.readings.append(make_df(spark, rows, READINGS.ddl))
        STREAMS[stream_name].job(
            spark, Settings(warehouse_dir=warehouse.root)
        ).catch_up()
        return warehouse.table(STREAMS[stream_name].target)

    return process_batch


def test_late_row_merges_two_bursts_across_month_boundary(feed):
    def make_readings(*offsets):
        return [
            make_reading(1, make_timestamp(MONTH_BOUNDARY, seconds=offset))
            for offset in offsets
        ]

    initial_table = feed(
        "chattering_sensors", *make_readings(*range(-64, -59), *range(60, 65))
    )
    assert initial_table.read().count() == 2
    merged_table = feed("chattering_sensors", *make_readings(0))
    bounds = make_timestamp(MONTH_BOUNDARY, seconds=-64), make_timestamp(
        MONTH_BOUNDARY, seconds=64
    )
    assert collect_sorted_rows(merged_table.read()) == [(1, *bounds, 11, 11)]


def test_short_spans_merge_into_bursts_across_minutes_and_batches(feed):
    def make_readings(sensor_id, *offsets):
        return [
            make_reading(sensor_id, make_timestamp(MONTH_BOUNDARY, seconds=offset))
            for offset in offsets
        ]

    def make_burst(sensor_id, *bounds):
        return (
            sensor_id,
            *(make_timestamp(MONTH_BOUNDARY, seconds=offset) for offset in bounds),
            5,
            5,
        )

    within_gap = make_readings(1, -180, -120, -60, 0, 60)
    exceeding_gap = make_readings(2, -121, -61, -1, 60, 120)
    table = feed(
        "chattering_sensors", *within_gap, *exceeding_gap, *make_readings(3, 600, 659)
    )
    assert collect_sorted_rows(table.read()) == [make_burst(1, -180, 60)]
    table = feed("chattering_sensors", *make_readings(3, 601, 602, 719))
    assert collect_sorted_rows(table.read()) == [
        make_burst(1, -180, 60),
        make_burst(3, 600, 719),
    ]


def test_burst_detection_materialises_isolated_readings_once(feed, monkeypatch):
    written_counts = []
    original_write = scratch._written

    def spy_write(*args):
        df = original_write(*args)
        written_counts.append(df.count())
        return df

    monkeypatch.setattr(scratch, "_written", spy_write)
    for offset in (2, 4):
        isolated_readings = [
            make_reading(1, make_timestamp(MONTH_BOUNDARY, minutes=5 * step + offset))
            for step in range(500)
        ]
        written_counts.clear()
        assert feed("chattering_sensors", *isolated_readings).read().isEmpty()
        assert (
            len(isolated_readings)
            <= sum(written_counts)
            <= 1.1 * len(isolated_readings)
        )


def test_late_error_updates_escalation_without_rewriting_other_partitions(feed):
    warning = make_reading(1, make_timestamp(MONTH_BOUNDARY, minutes=-10), "WARNING")
    far_error, near_error = (
        make_reading(1, make_timestamp(MONTH_BOUNDARY, minutes=offset))
        for offset in (50, 5)
    )
    table = feed(
        "warning_escalation",
        far_error,
        warning,
        make_reading(2, make_timestamp("2024-01-01"), "WARNING"),
    )
    assert table.read().filter("sensor_id = 1").first()[3:] == (far_error[0], 3600.0)
    january_mtimes = get_parquet_mtimes(f"{table.path}/month=202401")
    feed("warning_escalation", near_error)
    assert table.read().filter("sensor_id = 1").first()[3:] == (near_error[0], 900.0)
    assert (
        january_mtimes
        and get_parquet_mtimes(f"{table.path}/month=202401") == january_mtimes
    )


def test_skewed_sensor_backlog_is_materialised_once(spark, feed, monkeypatch):
    written_counts = []
    original_write = scratch._written

    def spy_write(*args):
        df = original_write(*args)
        written_counts.append(df.count())
        return df

    monkeypatch.setattr(scratch, "_written", spy_write)
    backlog = [
        make_reading(1, make_timestamp(MONTH_BOUNDARY, days=day, hours=hour), level)
        for day in range(10)
        for hour, level in ((8, "WARNING"), (9, "ERROR"))
    ]
    with overridden(spark, {BLOCK_ROWS_SETTING: "7"}):
        table = feed("warning_escalation", *backlog)
    assert collect_sorted_rows(table.read().select("delay_seconds")) == [(3600.0,)] * 10
    assert sum(written_counts) == len(backlog)


def test_escalation_looks_up_only_rows_from_other_batches(feed, monkeypatch):
    lookup_counts, original_lookup = [], alarms.lookup

    def spy_lookup(fact_df, *args):
        lookup_counts.append(fact_df.count())
        return original_lookup(fact_df, *args)

    monkeypatch.setattr(alarms, "lookup", spy_lookup)
    for minutes in ([0, 1], [2, 3, 4]):
        times = (
            make_timestamp(MONTH_BOUNDARY, hours=8, minutes=minute)
            for minute in minutes
        )
        feed(
            "warning_escalation", *(make_reading(1, time, "WARNING") for time in times)
        )
    assert lookup_counts == [0, 2]


def test_escalation_handles_null_fields_and_duplicate_readings(either_spark, tmp_path):
    def run_and_collect_escalations():
        job = STREAMS["warning_escalation"].job(either_spark, settings)
        job.catch_up()
        escalations_df = job.warehouse.table(alarms.ESCALATIONS).read()
        return escalations_df.select(
            "warning_id", "error_id", "delay_seconds"
        ).collect()

    def make_row(reading_id, level, sensor_id, minutes):
        time = (
            None if minutes is None else make_timestamp(MONTH_BOUNDARY, minutes=minutes)
        )
        return (reading_id, level, sensor_id, 1.0, 1.0, time)

    # These nulls and duplicates are synthetic; a real load would reject them.
    rows_with_nulls = [
        make_row("no sensor", "WARNING", None, -5),
        make_row("no sensor either", "ERROR", None, -4),
        make_row("no time", "WARNING", 1, None),
        make_row("no level", None, 1, -1),
    ]
    first_batch = [make_row("w", "WARNING", 1, -5), make_row("e", "ERROR", 1, 5)] * 4
    first_batch += [make_row(None, "WARNING", 2, 600), *rows_with_nulls]
    settings = Settings.temporary(
        either_spark, make_data_dir(tmp_path, bronze_readings=first_batch)
    )
    assert_same_rows(
        run_and_collect_escalations(), [("w", "e", 600.0)] * 4 + [(None, None, None)]
    )
    add_rows(
        tmp_path,
        "bronze_readings",
        [make_row("v", "WARNING", 1, -2)] * 2 + rows_with_nulls,
    )
    assert_same_rows(
        run_and_collect_escalations(),
        [("w", "e", 600.0), ("v", "e", 420.0), (None, None, None)],
    )


@pytest.mark.parametrize(
    "name",
    ["warning_escalation", "alarm_floods", "chattering_sensors", "sensor_status"],
)
def test_single_new_reading_reprocesses_at_most_one_day(spark, warehouse, feed, name):
    warehouse.equipment.append(make_df(spark, [(1, "Pump", "GAS")], EQUIPMENT.ddl))
    warehouse.sensors.append(
        make_df(spark, [(sensor_id, 1) for sensor_id in range(50)], SENSORS.ddl)
    )
    month_readings = [
        make_reading(
            hour % 50,
            make_timestamp(MONTH_BOUNDARY, hours=hour, seconds=second),
            "WARNING",
        )
        for hour in range(30 * 24)
        for second in range(12)
    ]
    table = feed(name, *month_readings)
    mtimes_before = get_parquet_mtimes(f"{warehouse.root}/live")
    scanned_counts = []
    original_scan = ParquetTable._scan

    def spy_scan(self, *args):
        df = original_scan(self, *args)
        scanned_counts.extend([df.count()] if "journal" in self.path else [])
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ParquetTable, "_scan", spy_scan)
        feed(
            name, make_reading(0, make_timestamp(MONTH_BOUNDARY, hours=100, seconds=30))
        )
    mtimes_after = get_parquet_mtimes(f"{warehouse.root}/live")
    rows_written = sum(
        pq.read_metadata(path).num_rows
        for path in mtimes_after.keys() - mtimes_before.keys()
    )
    assert (
        mtimes_before.items() <= mtimes_after.items()
        and 0 < rows_written <= 15 < table.read().count()
    )
    assert sum(scanned_counts) <= 25 * 12
