"""Tests for the output and metrics of the five stages (raw files to gold) and maintenance jobs."""

import os
import shutil
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from faultlake.errors import SettingsError
from faultlake.plans import gold, reports, rollback, silver
from faultlake.plans.bronze_loads import load_logs, merge_equipment
from faultlake.plans.loading import PREVIEW_ROWS, RejectedInputError
from faultlake.plans.medallion import StageError, run_stages
from faultlake.quality.layers import ReconciliationError, reconcile
from faultlake.sources.deliveries import FILE_PATTERNS, LOG, Deliveries
from faultlake.storage import catalog
from faultlake.storage.database import Database
from faultlake.storage.definition import ConstraintError
from faultlake.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_timestamp,
    write_delivery,
    get_parquet_mtimes,
    make_df,
    make_log_line,
    make_data_dir,
    collect_sorted_rows,
    make_sensor_map_csv,
)

JANUARY = make_timestamp("2025-01-05 10:00")
FEBRUARY = make_timestamp("2025-02-05 10:00")
LOG_NAME = "equipment_failure_sensors.txt"
GOLD_ROWS = [
    (1, "Pump", "GAS", 3, 2.0, 10, 2, 1, 1),
    (1, "Pump", "GAS", 3, 2.0, 11, 1, 2, 2),
    (2, "Fan", "GAS", 1, 2.0, 20, 1, 1, 2),
]


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """Create a synthetic delivery with every defect type and a folder with only an unrelated file."""
    root = tmp_path_factory.mktemp("landing")
    write_delivery(
        root / "site-1",
        equipment=[
            (1, "Pump", "GAS"),
            (2, "Fan", "GAS"),
            (2, "Vent", "GAS"),
            (3, None, "GAS"),
        ],
        sensors=[(1, 10), (1, 10), (1, 11), (2, 20), (3, 30), ("x", 40)],
        lines=[
            make_log_line(10, JANUARY, "WARNING"),
            make_log_line(10, JANUARY),
            make_log_line(10, FEBRUARY),
            make_log_line(11, JANUARY),
            make_log_line(11, FEBRUARY, "WARNING"),
            make_log_line(20, FEBRUARY),
            make_log_line(30, JANUARY),
            make_log_line(40, FEBRUARY),
            make_log_line(20, JANUARY, "INFO"),
            make_log_line(20, JANUARY, vibration="err"),
        ],
    )
    (root / "site-2").mkdir()
    (root / "site-2" / "notes.md").write_text("nothing to report")
    return Deliveries.from_files(spark, str(root))


@pytest.fixture(scope="module")
def first_run(spark, deliveries, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("first_run")))
    return warehouse, run_stages(deliveries, warehouse)


@pytest.fixture
def loaded(first_run, warehouse):
    """Return an isolated copy of the warehouse after the first run."""
    shutil.copytree(first_run[0].root, warehouse.root)
    return warehouse


@pytest.fixture
def later(spark, tmp_path):
    def make_delivery(**files):
        write_delivery(tmp_path / "later", **files)
        return Deliveries.from_files(spark, str(tmp_path / "later"))

    return make_delivery


def failures(spark, *rows):
    silver_rows = [(*row, "ERROR", 1.0, 1.0, FEBRUARY) for row in rows]
    return make_df(spark, silver_rows, catalog.SILVER.ddl)


def test_run_builds_gold_and_reports_accurate_counts(first_run):
    warehouse, results = first_run
    assert collect_sorted_rows(warehouse.gold.read()) == GOLD_ROWS
    assert {
        stage: (result.row_count, result.quarantined, result.skipped_folders)
        for stage, result in results.items()
    } == {
        "equipment": (2, 2, 1),
        "sensor_maps": (4, 1, 1),
        "logs": (7, 2, 1),
        "silver": (4, 2, 0),
        "gold": (3, 0, 0),
    }


@pytest.mark.parametrize(
    ("quarantine", "column", "expected"),
    [
        *(
            (catalog.skipped_folders(kind), "status", ["missing"])
            for kind in FILE_PATTERNS
        ),
        (catalog.REJECTED_EQUIPMENT, "reason", ["incomplete", "losing_conflict"]),
        (catalog.REJECTED_SENSORS, "reason", ["incomplete"]),
        (catalog.REJECTED_LINES, "reason", ["unknown_level", "vibration_err"]),
        (catalog.ORPHANS, "reason", ["unknown_equipment", "unknown_sensor"]),
    ],
)
def test_rejected_input_is_quarantined(first_run, quarantine, column, expected):
    rows = first_run[0].table(quarantine).read().collect()
    assert sorted(row[column] for row in rows) == expected


def test_rerun_is_idempotent_and_does_not_rewrite_bronze_or_silver(deliveries, loaded):
    mtimes_before = [
        get_parquet_mtimes(f"{loaded.root}/{layer}") for layer in ("bronze", "silver")
    ]
    results = run_stages(deliveries, loaded)
    assert [result.row_count for result in results.values()] == [
        0,
        0,
        0,
        0,
        len(GOLD_ROWS),
    ]
    assert [
        get_parquet_mtimes(f"{loaded.root}/{layer}") for layer in ("bronze", "silver")
    ] == mtimes_before
    assert collect_sorted_rows(loaded.gold.read()) == GOLD_ROWS
    assert loaded.table(catalog.REJECTED_LINES).read().count() == 2
    assert loaded.table(catalog.ORPHANS).read().count() == 2


def test_log_is_reprocessed_only_when_redelivered(deliveries, loaded):
    unreadable_df = deliveries.lines.withColumn(
        "raw_line", F.raise_error("read again").cast("string")
    )
    assert load_logs(replace(deliveries, lines=unreadable_df), loaded).row_count == 0
    redelivered_df = deliveries.files.withColumn(
        "landed_at", F.expr("landed_at + INTERVAL 1 DAY")
    )
    with pytest.raises(PySparkException, match="read again"):
        load_logs(Deliveries(redelivered_df, unreadable_df), loaded)


def test_nulls_and_duplicates_are_handled_consistently_across_runs(
    either_spark, tmp_path
):
    # The missing values and duplicates are synthetic.
    sensor_map_csv = make_sensor_map_csv(
        (1, 10), (1, 10), (2, 10), (2, 10), ("", 10), (3, "")
    )
    files = [
        (1, "site", "equipment_sensors.csv", JANUARY, sensor_map_csv),
        (2, "blank", "equipment_sensors.csv", JANUARY, None),
        (3, "site", LOG_NAME, None, None),
        (3, "crowded", LOG_NAME, JANUARY, None),
        (4, "crowded", f"old_{LOG_NAME}", JANUARY, None),
        (5, None, LOG_NAME, JANUARY, None),
        (None, "nameless", LOG_NAME, JANUARY, None),
    ]
    log_rows = [
        (file_id, JANUARY, make_log_line(file_id, JANUARY))
        for file_id in (3, 3, 4, 5, 6)
    ]
    log_rows += [(3, JANUARY, None)] * 2
    data_dir = make_data_dir(tmp_path, landing_files=files, log_lines=log_rows)
    source = Deliveries.open(either_spark, data_dir)
    warehouse = Warehouse.temporary(either_spark)
    for expected_counts in ([(1, 5), (2, 2)], [(0, 3), (0, 2)]):
        results = run_stages(source, warehouse, ["sensor_maps", "logs"]).values()
        assert [
            (result.row_count, result.quarantined) for result in results
        ] == expected_counts
    assert collect_sorted_rows(warehouse.readings.read().select("sensor_id")) == [
        (3,),
        (5,),
    ]
    assert (
        collect_sorted_rows(warehouse.table(catalog.REJECTED_LINES).read())
        == [(3, None, "blank")] * 2
    )
    expected_rejects = [(1, 10, 2, "losing_conflict")] * 2 + [
        (2, None, None, "bad_file")
    ]
    expected_rejects += [(1, 10, None, "incomplete"), (1, None, 3, "incomplete")]
    assert_same_rows(
        warehouse.table(catalog.REJECTED_SENSORS).read().collect(), expected_rejects
    )


def test_rerun_recovers_from_partial_append(
    deliveries, first_run, warehouse, monkeypatch
):
    original_append = warehouse.readings.append

    def append_subset_then_fail(df):
        original_append(df.filter("sensor_id = 10"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StageError, match="logs"):
        patch.setattr(warehouse.readings, "append", append_subset_then_fail)
        run_stages(deliveries, warehouse)
    assert not warehouse.silver.has_data()
    results = run_stages(deliveries, warehouse)
    assert [result.row_count for result in results.values()] == [0, 0, 5, 4, 3]
    for table, expected_table in zip(
        warehouse.layers, first_run[0].layers, strict=True
    ):
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            expected_table.read()
        )


def test_rollback_preserves_rows_from_other_logs_and_prevents_reload(
    spark, tmp_path, warehouse
):
    bad_lines = [
        make_log_line(10, JANUARY),
        make_log_line(10, FEBRUARY),
        make_log_line(11, JANUARY),
        make_log_line(99, JANUARY),
    ]
    good_lines = [make_log_line(10, JANUARY, "WARNING"), make_log_line(11, JANUARY)]
    for name, lines in (("wrong", bad_lines), ("sound", good_lines)):
        write_delivery(
            tmp_path / "in" / name, [(1, "Pump", "GAS")], [(1, 10), (1, 11)], lines
        )
    deliveries = Deliveries.from_files(spark, str(tmp_path / "in"))
    run_stages(deliveries, warehouse)
    bad_logs_df = deliveries.selected_files(LOG).filter("folder LIKE '%/wrong'")
    first_counts, rerun_counts = (
        rollback.roll_back_logs(deliveries, warehouse, bad_logs_df).counts
        for _ in range(2)
    )
    assert list(first_counts.values()) == [
        {"removed": 2, "replaced": 1},
        {"removed": 2, "replaced": 0},
    ]
    assert list(rerun_counts.values()) == [{"removed": 0, "replaced": 0}] * 2
    assert load_logs(deliveries, warehouse).row_count == 0
    assert collect_sorted_rows(warehouse.gold.read()) == [
        (1, "Pump", "GAS", 1, 1.0, 11, 1, 1, 1)
    ]
    assert (
        warehouse.table(catalog.ORPHANS).read().isEmpty()
        and reconcile(warehouse).count() == 1
    )


def withdraw_first_log(spark, folder, bad_lines, good_lines):
    """Load two logs, roll back the first, and return the warehouse and the rollback result."""
    data_dir = make_data_dir(
        folder,
        landing_files=[
            (file_id, f"site-{file_id}", LOG_NAME, FEBRUARY, None) for file_id in (1, 2)
        ],
        log_lines=[(1, FEBRUARY, line) for line in bad_lines]
        + [(2, None, line) for line in good_lines],
        bronze_equipment=[(1, "Pump", "GAS")],
        bronze_sensors=[(10, 1)],
    )
    source = Deliveries.open(spark, data_dir)
    warehouse = Warehouse.temporary(spark, data_dir)
    run_stages(source, warehouse, ["logs", "silver"])
    return warehouse, rollback.roll_back_logs(
        source, warehouse, source.files.filter("file_id = 1")
    )


def test_rollback_parses_other_logs_only_for_affected_months(
    spark, tmp_path, monkeypatch
):
    parsed_counts = []
    original_screen_lines = rollback.screen_lines

    def spy_screen_lines(lines_df):
        parsed_counts.append(lines_df.count())
        return original_screen_lines(lines_df)

    monkeypatch.setattr(rollback, "screen_lines", spy_screen_lines)
    good_lines = [
        make_log_line(10, FEBRUARY, "WARNING"),
        *(make_log_line(n, JANUARY) for n in range(20)),
    ]
    _, result = withdraw_first_log(
        spark, tmp_path, [make_log_line(10, FEBRUARY)], good_lines
    )
    assert result.changes.columns == ["id", "old", "new", "change_type", "left_silver"]
    assert collect_sorted_rows(result.changes.select("change_type", "left_silver")) == [
        ("replaced", True)
    ]
    assert parsed_counts == [1, 1]


def test_rollback_finds_replacement_rows_across_timestamp_formats(
    either_spark, tmp_path
):
    # The unusual timestamp formats, missing values and duplicates are synthetic.
    timestamps_by_text = {
        "2025/2/5 7:00:00": make_timestamp("2025-02-05 07:00"),
        "2024-10/05T10:0:0": make_timestamp("2024-10-05 10:00"),
        "2024-1-1": make_timestamp("2024-01-01"),
        "0001/01/01": make_timestamp("0001-01-01"),
    }
    malformed_lines = [None, "", "[2025-02-30] noise"]
    bad_lines = [
        make_log_line(10, ts) for ts in [*timestamps_by_text.values(), JANUARY]
    ] + [make_log_line(99, JANUARY)]
    good_lines = [
        f" \t{make_log_line(10, raw_ts, 'WARNING')}" for raw_ts in timestamps_by_text
    ]
    warehouse, result = withdraw_first_log(
        either_spark,
        tmp_path,
        bad_lines * 2 + malformed_lines,
        good_lines * 2 + malformed_lines,
    )
    counts = list(result.counts.values())
    assert counts == [{"removed": 2, "replaced": 4}, {"removed": 5, "replaced": 0}]
    remaining_rows = warehouse.readings.read().select("type_msg", "ts_utc").collect()
    assert_same_rows(
        remaining_rows, [("WARNING", ts) for ts in timestamps_by_text.values()]
    )
    assert (
        warehouse.silver.read().isEmpty()
        and warehouse.table(catalog.ORPHANS).read().isEmpty()
    )


def test_rollback_of_log_without_messages_is_noop(either_spark, tmp_path):
    good_lines = [make_log_line(10, JANUARY)]
    warehouse, result = withdraw_first_log(either_spark, tmp_path, [None], good_lines)
    assert result.changes.isEmpty() and warehouse.silver.read().count() == 1


def test_pipeline_supports_database_backed_layers(spark, deliveries):
    warehouse = Warehouse.temporary(spark, database=Database.embedded(spark))
    run_stages(deliveries, warehouse)
    assert (
        run_stages(deliveries, warehouse, ["silver", "gold"])["silver"].row_count == 0
    )
    assert collect_sorted_rows(warehouse.gold.read()) == GOLD_ROWS


@pytest.mark.parametrize("stage", ["equipment", "sensor_maps", "logs"])
def test_strict_run_fails_before_writing_and_reports_stage(
    deliveries, warehouse, stage
):
    with pytest.raises(StageError, match=stage) as exc_info:
        run_stages(deliveries, warehouse, ["gold", stage], strict=True)
    assert isinstance(exc_info.value.__cause__, RejectedInputError)
    assert exc_info.value.completed == {}
    assert not any(table.has_data() for table in warehouse.layers)


def test_strict_silver_load_fails_on_orphans(loaded):
    with pytest.raises(RejectedInputError, match="2 error"):
        silver.load_silver(loaded, strict=True)


def test_unknown_stage_raises_settings_error(deliveries, warehouse):
    with pytest.raises(SettingsError, match="platinum"):
        run_stages(deliveries, warehouse, ["platinum"])


def test_silver_is_skipped_while_bronze_is_empty(warehouse):
    assert silver.load_silver(warehouse).row_count == 0
    assert not os.path.exists(warehouse.root)


def test_preview_shows_first_inserted_rows(later, warehouse):
    result = load_logs(
        later(lines=[make_log_line(n, JANUARY) for n in range(10, 90)]), warehouse
    )
    assert result.row_count == 80
    assert [row.sensor_id for row in result.preview().collect()] == list(
        range(10, 10 + PREVIEW_ROWS)
    )


def test_silver_load_inserts_only_missing_rows(first_run, loaded):
    expected_df = first_run[0].silver.read()
    loaded.silver.replace(expected_df.filter("sensor_id = 10"))
    assert silver.load_silver(loaded).row_count == 2
    assert collect_sorted_rows(loaded.silver.read()) == collect_sorted_rows(expected_df)


def test_only_months_with_different_ids_are_mismatched(spark):
    errors_df, processed_df = (
        make_df(
            spark,
            [("a", JANUARY), (february_id, FEBRUARY)],
            "id string, ts_utc timestamp_ntz",
        )
        for february_id in "bc"
    )
    assert silver.find_mismatched_months(errors_df, errors_df) == []
    assert silver.find_mismatched_months(errors_df, processed_df) == [202502]


def test_incremental_run_replays_orphans_from_already_processed_months(later, loaded):
    new_delivery = later(
        equipment=[(3, "Crane", "DECK")],
        lines=[make_log_line(10, make_timestamp("2025-02-06"))],
    )
    assert (
        run_stages(new_delivery, loaded, ["equipment", "logs", "silver"])[
            "silver"
        ].row_count
        == 2
    )
    assert collect_sorted_rows(
        loaded.table(catalog.ORPHANS).read().select("sensor_id")
    ) == [(40,)]


def test_gold_rebuild_rejects_null_key_and_preserves_existing_rows(spark, loaded):
    counts_df = gold.count_failures(failures(spark, ("x", 1, 10, "Pump", None)))
    with pytest.raises(ConstraintError, match="null_group_name"):
        gold.rebuild_gold(loaded, counts_df)
    assert collect_sorted_rows(loaded.gold.read()) == GOLD_ROWS


def test_equipment_rename_is_ignored_by_load_but_propagated_by_restatement(
    later, loaded
):
    rename_delivery = later(
        equipment=[(2, "Blower", "AIR"), (4, "Valve", "AIR"), (1, "Pump", "GAS")]
    )
    assert (
        run_stages(rename_delivery, loaded, ["equipment"])["equipment"].row_count == 1
    )
    assert (2, "Fan", "GAS") in collect_sorted_rows(loaded.equipment.read())

    january_mtimes = get_parquet_mtimes(f"{loaded.silver.path}/month=202501")
    for expected_updates in (1, 0):
        merge_result = merge_equipment(rename_delivery, loaded)
        assert (merge_result.inserted, merge_result.updated) == (0, expected_updates)
        assert silver.restate_silver(loaded).row_count == expected_updates
    assert get_parquet_mtimes(f"{loaded.silver.path}/month=202501") == january_mtimes
    assert loaded.silver.read().count() == 4
    assert (2, "Blower", "AIR", 1, 1.0, 20, 1, 1, 1) in collect_sorted_rows(
        loaded.gold.read()
    )


def test_orphans_are_replayed_once_when_their_equipment_arrives(later, loaded):
    run_stages(later(equipment=[(3, "Crane", "DECK")]), loaded, ["equipment"])
    assert [silver.replay_orphans(loaded).row_count for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(
        loaded.silver.read().filter("sensor_id = 30").select("name")
    ) == [("Crane",)]
    assert collect_sorted_rows(
        loaded.table(catalog.ORPHANS).read().select("sensor_id")
    ) == [(40,)]


def test_backfill_writes_only_closed_month_partitions_with_new_rows(later, loaded):
    timestamps = [
        JANUARY,
        make_timestamp("2025-02-28 23:59:59"),
        make_timestamp("2025-03-01"),
    ]
    late_delivery = later(lines=[make_log_line(10, ts) for ts in timestamps])
    mtimes_before = get_parquet_mtimes(loaded.silver.path)
    inserted_counts = [
        silver.backfill_silver(late_delivery, loaded, date(2025, 3, 1)).row_count
        for _ in range(2)
    ]
    assert inserted_counts == [1, 0]
    mtimes_after = get_parquet_mtimes(loaded.silver.path)
    assert mtimes_before.items() < mtimes_after.items()
    assert all(
        "month=202502" in path for path in mtimes_after.keys() - mtimes_before.keys()
    )


def test_backfill_resumes_when_interrupted_after_bronze_load(later, loaded):
    late_delivery = later(lines=[make_log_line(10, make_timestamp("2025-02-28"))])
    load_logs(late_delivery, loaded)
    assert (
        silver.backfill_silver(late_delivery, loaded, date(2025, 3, 1)).row_count == 1
    )


def test_gold_refresh_applies_batch_exactly_once_after_interruption(
    spark, loaded, monkeypatch
):
    batch_df = failures(spark, ("x", 2, 20, "Fan", "GAS"), ("y", 2, 20, "Fan", "GAS"))
    original_amend = loaded.gold.amend

    def amend_then_fail(df):
        original_amend(df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loaded.gold, "amend", amend_then_fail)
        gold.refresh_gold(loaded, gold.count_failures(batch_df), batch_id=1)
    for _ in range(2):
        changes_df = gold.refresh_gold(
            loaded, gold.count_failures(batch_df), batch_id=1
        )
    assert collect_sorted_rows(changes_df.select("sensor_id", "new_failures")) == [
        (10, 0),
        (11, 0),
        (20, 2),
    ]
    expected_df = gold.summarise(
        gold.count_failures(loaded.silver.read().union(batch_df))
    )
    assert collect_sorted_rows(loaded.gold.read()) == collect_sorted_rows(expected_df)


def test_publishing_replaces_the_reports(loaded):
    for _ in range(2):
        counts = dict(reports.publish_dashboard(loaded).collect())
    assert sorted(counts.values()) == [1, 1, 2, 3, 3]
    published_df = reports.read_published_report(
        loaded, "report_top_equipment_per_group"
    )
    assert collect_sorted_rows(published_df) == [("GAS", "Pump", 3)]


def test_publishing_is_atomic_when_one_report_fails(spark, loaded, monkeypatch):
    def read_published_reports():
        return [
            collect_sorted_rows(reports.read_published_report(loaded, name))
            for name in report_names
        ]

    report_names = [name for name, _ in reports.publish_dashboard(loaded).collect()]
    reports_before = read_published_reports()
    loaded.silver.append(failures(spark, ("x", 2, 20, "Fan", "GAS")))
    gold.rebuild_gold(loaded)
    failing_col = F.raise_error("disk full").cast("string")
    monkeypatch.setattr(
        reports, "group_average", lambda df: df.withColumn("name", failing_col)
    )
    with pytest.raises(PySparkException, match="disk full"):
        reports.publish_dashboard(loaded)
    assert read_published_reports() == reports_before


def test_inconsistent_layers_fail_publishing_and_reconciliation(
    spark, first_run, loaded
):
    assert reconcile(loaded).count() == 2
    loaded.gold.replace(first_run[0].gold.read().filter("sensor_id = 10"))
    with pytest.raises(reports.StaleGoldError):
        reports.publish_dashboard(loaded)
    with pytest.raises(ReconciliationError, match="gold has 2"):
        reconcile(loaded)
    loaded.silver.append(failures(spark, ("stray", 2, 20, "Fan", "GAS")))
    with pytest.raises(ReconciliationError, match="2025-02-05"):
        reconcile(loaded)
