"""Query plan regression tests for large tables: pruning, pushdown and single-pass parsing."""

import re

import pytest

from faultlake.plans import bronze_loads, gold
from faultlake.registry import QUERIES
from faultlake.sources.bronze import Bronze
from faultlake.sources.dataset import REPORT_DATE
from faultlake.storage.catalog import SENSORS
from faultlake.storage.definition import Definition
from faultlake.warehouse import Warehouse
from tests.support import (
    make_timestamp,
    make_df,
    make_log_line,
    track_rows_read,
    get_physical_plan,
)


def find_table_scans(df, table_name):
    nodes = get_physical_plan(df).split("\n\n")
    return [
        node
        for node in nodes
        if "ReadSchema" in node and f"{table_name}.parquet" in node
    ]


def test_sensor_failures_prunes_columns_and_aggregates_before_join(spark, sample_dir):
    counts_df = Bronze.open(spark, sample_dir).sensor_failures()
    (scan,) = find_table_scans(counts_df, "bronze_readings")
    assert "EqualTo(type_msg,ERROR)" in scan
    assert "struct<type_msg:string,sensor_id:bigint>" in scan
    operators = re.findall(
        r"^\(\d+\) (\w+)", get_physical_plan(counts_df), re.MULTILINE
    )
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("BroadcastHashJoin")
    )


def test_gold_aggregates_before_both_joins_without_broadcast(
    crowded_spark, sample_dir, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        gold, "rebuild_gold", lambda _, counts_df: captured_dfs.append(counts_df)
    )
    QUERIES["gold_failures_summary"](crowded_spark, sample_dir)
    operators = re.findall(
        r"^\(\d+\) (HashAggregate|\w+Join)",
        get_physical_plan(*captured_dfs),
        re.MULTILINE,
    )
    assert operators == ["HashAggregate"] * 2 + ["SortMergeJoin"] * 2


def test_log_load_pushes_down_id_filters_and_validates_without_shuffle(
    spark, sample_dir, monkeypatch
):
    scans = []
    original_new_rows = bronze_loads.new_rows

    def spy_new_rows(definition, stored_df, *args):
        scans.extend(find_table_scans(stored_df, "bronze_readings"))
        return original_new_rows(definition, stored_df, *args)

    monkeypatch.setattr(bronze_loads, "new_rows", spy_new_rows)
    monkeypatch.delattr(Definition, "check")
    lines = [
        (1, make_log_line(1, make_timestamp(day)))
        for day in ("2024-03-05", "2024-09-07")
    ]
    lines = make_df(spark, lines, "file_id bigint, raw_line string")
    load, _ = bronze_loads.prepare_lines(
        lines, Warehouse.temporary(spark, sample_dir).readings, print
    )
    assert load.row_count == 2
    for pushed_filter in (
        "StringStartsWith(id,2024-09)",
        "GreaterThanOrEqual(id,2024-03-05T00:00:00_1)",
    ):
        assert pushed_filter in scans[0]


def test_invalid_and_conflicting_records_are_rejected_in_single_pass(spark, warehouse):
    landed_at = make_timestamp("2025-01-05")
    rows = [
        (1, landed_at, 10, 1, "ok"),
        (2, landed_at, 10, 2, "ok"),
        (2, landed_at, 11, None, "incomplete"),
    ]
    ddl = f"file_id bigint, landed_at timestamp_ntz, {SENSORS.ddl}, status string"
    records_df, rows_read = track_rows_read(make_df(spark, rows, ddl))
    _, rejected_df = bronze_loads._prepare_records(records_df, warehouse.sensors)
    rows_read.value = 0
    assert sorted(row.reason for row in rejected_df.collect()) == [
        "incomplete",
        "losing_conflict",
    ]
    assert rows_read.value == len(rows)


def test_timestamp_filter_is_pushed_down_without_cast(spark, sample_dir):
    plan = get_physical_plan(Bronze.open(spark, sample_dir).as_of(REPORT_DATE).readings)
    assert (
        re.search(r"\(ts_utc#\d+ < 2025-01-01 00:00:00\)", plan) and "cast" not in plan
    )


def test_dimensions_above_threshold_are_not_broadcast(crowded_spark, sample_dir):
    plan = get_physical_plan(Bronze.open(crowded_spark, sample_dir).failures())
    assert "Broadcast" not in plan and "_salt" in plan


@pytest.mark.parametrize(
    "name",
    [
        "log_parse",
        "log_id_collisions",
        "log_arrival_lag",
        "rejected_line_templates",
        "vibration_dropout_by_sensor",
    ],
)
def test_log_lines_are_scanned_and_parsed_once_in_jvm(spark, sample_dir, name):
    df = QUERIES[name](spark, sample_dir)
    assert len(find_table_scans(df, "log_lines")) == 1
    assert get_physical_plan(df).count("RLIKE(raw_line") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", get_physical_plan(df))


def test_input_file_lookup_prunes_file_text_column(spark, sample_dir):
    (scan,) = find_table_scans(
        QUERIES["input_file_lookup"](spark, sample_dir), "landing_files"
    )
    assert "file_text" not in scan
