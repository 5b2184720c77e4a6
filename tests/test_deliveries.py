"""Tests for discovering and reading deliveries from the file system."""

import os

import pytest

from faultlake.sources.deliveries import EQUIPMENT_LIST, LOG, SENSOR_MAP, Deliveries
from tests.support import (
    make_timestamp,
    write_delivery,
    make_log_line,
    collect_sorted_rows,
)

LINE = make_log_line(10, make_timestamp("2025-03-09 07:41:05"))


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "site 1" / "2025-03"
    write_delivery(path, [(1, "Pump", "GAS")], [(1, 10)], [LINE, "", LINE])
    return path


def get_status_by_input_kind(spark, root):
    inventory_df = Deliveries.from_files(spark, str(root)).inventory()
    return {row.input_kind: row.status for row in inventory_df.collect()}


def test_files_in_nested_folders_are_read_with_their_schemas(spark, tmp_path, folder):
    os.utime(folder / "equipment.json", (0, 1_741_505_400))
    deliveries = Deliveries.from_files(spark, str(tmp_path))
    equipment_df = deliveries.selected_records(EQUIPMENT_LIST).drop("file_id")
    assert collect_sorted_rows(equipment_df) == [
        (make_timestamp("2025-03-09 07:30"), 1, "Pump", "GAS", "ok")
    ]
    sensors_df = deliveries.selected_records(SENSOR_MAP).drop("file_id", "landed_at")
    assert collect_sorted_rows(sensors_df) == [(1, 10, "ok")]
    assert sorted(row.raw_line for row in deliveries.selected_lines().collect()) == [
        "",
        LINE,
        LINE,
    ]


def test_discovers_delivery_in_root_folder(spark, folder):
    assert get_status_by_input_kind(spark, folder) == {
        EQUIPMENT_LIST: "ok",
        SENSOR_MAP: "ok",
        LOG: "ok",
    }


def test_ignores_hidden_and_misnamed_files(spark, folder):
    (folder / ".equipment.json").write_text("[]")
    (folder / "equipment.json.bak").write_text("[]")
    (folder / "equipment_sensors.csv").rename(folder / "Equipment_Sensors.csv")
    assert get_status_by_input_kind(spark, folder) == {
        EQUIPMENT_LIST: "ok",
        SENSOR_MAP: "missing",
        LOG: "ok",
    }


def test_input_kind_with_multiple_files_is_ambiguous_and_skipped(spark, folder):
    (folder / "equipment_failure_sensors (1).txt").write_text(LINE)
    assert get_status_by_input_kind(spark, folder) == {
        EQUIPMENT_LIST: "ok",
        SENSOR_MAP: "ok",
        LOG: "ambiguous",
    }
    assert Deliveries.from_files(spark, str(folder)).selected_lines().isEmpty()


def test_empty_log_is_accepted_and_empty_equipment_list_is_bad_file(spark, folder):
    (folder / "equipment_failure_sensors.txt").write_text("")
    (folder / "equipment.json").write_text("")
    assert get_status_by_input_kind(spark, folder) == {
        EQUIPMENT_LIST: "ok",
        SENSOR_MAP: "ok",
        LOG: "ok",
    }
    records_df = Deliveries.from_files(spark, str(folder)).selected_records(
        EQUIPMENT_LIST
    )
    assert collect_sorted_rows(records_df.select("status")) == [("bad_file",)]


def test_folder_with_only_unrelated_files_reports_all_inputs_missing(spark, tmp_path):
    (tmp_path / "notes.md").write_text("nothing to report")
    assert get_status_by_input_kind(spark, tmp_path) == dict.fromkeys(
        (EQUIPMENT_LIST, SENSOR_MAP, LOG), "missing"
    )


def test_strips_byte_order_mark(spark, folder):
    for path in folder.iterdir():
        path.write_text(path.read_text(), encoding="utf-8-sig")
    deliveries = Deliveries.from_files(spark, str(folder))
    assert collect_sorted_rows(
        deliveries.selected_records(EQUIPMENT_LIST).select("status")
    ) == [("ok",)]
    assert {row.raw_line for row in deliveries.selected_lines().collect()} == {"", LINE}
