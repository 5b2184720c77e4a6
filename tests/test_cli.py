"""End-to-end tests for the command-line interface."""

import pytest

from faultlake.cli import main
from faultlake.registry import QUERIES
from tests.support import (
    make_timestamp,
    write_delivery,
    make_log_line,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("spark")

LINES = [
    make_log_line(sensor, make_timestamp("2025-01-05", hours=hour))
    for hour, sensor in enumerate([1, 1, 2, 3])
]


@pytest.fixture
def landing(tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    write_delivery(
        landing_dir / "first",
        [(1, "Pump", "GAS"), (2, "Fan", "AIR")],
        [(1, 1), (2, 2)],
        LINES,
    )
    monkeypatch.setenv("FAULTLAKE_LANDING_DIR", str(landing_dir))
    monkeypatch.setenv("FAULTLAKE_WAREHOUSE_DIR", str(tmp_path / "warehouse"))
    return landing_dir


def test_ingestion_reporting_and_maintenance_end_to_end(
    spark, landing, tmp_path, capsys, caplog
):
    assert main(["run"]) == 0
    assert (
        "silver.equipment_failure_sensors: 3 row(s) written, 1 quarantined"
        in caplog.text
    )
    assert main(["report", "sensor_ranking", "--search", "name=^pu"]) == 0
    stdout = capsys.readouterr().out
    assert "Pump" in stdout and "Fan" not in stdout

    write_delivery(
        landing / "second",
        [(2, "Blower", "AIR")],
        [(2, 3)],
        [make_log_line(2, make_timestamp("2025-01-01"))],
    )
    for command in (
        "run --stages sensor_maps",
        "replay",
        "backfill 2025-02-01",
        "restate",
        "history",
        "compact",
        "reconcile",
        "dashboard",
    ):
        assert main([*command.split(), "--quiet"]) == 0, command
    totals_sql = (
        "SELECT DISTINCT name, total_failures FROM gold_equipment_failures_summary"
    )
    assert main(["sql", totals_sql, "--output", str(tmp_path / "totals")]) == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "totals"))) == [
        ("Blower", 3),
        ("Pump", 2),
    ]


def test_failed_stage_is_logged_and_exits_nonzero(landing, caplog):
    assert main(["run", "--strict", "--stages", "logs", "silver", "gold"]) == 1
    assert "stage silver failed; completed before it: ['logs']" in caplog.text


def test_missing_warehouse_dir_is_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["dashboard"])
    assert "FAULTLAKE_WAREHOUSE_DIR" in capsys.readouterr().err


def test_queries_are_listed_and_run_by_name(odd_dir, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert main(["query", "report_total_failures", "--data-dir", odd_dir]) == 0
    assert "total_failures" in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(spark, odd_dir, tmp_path):
    dir_args = ["--data-dir", odd_dir, "--warehouse-dir", str(tmp_path)]
    assert main(["stream", "sensor_status", *dir_args]) == 0
    assert not spark.read.parquet(str(tmp_path / "live" / "sensor_status")).isEmpty()
