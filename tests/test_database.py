"""Tests for JDBC tables, using an embedded Derby database in the Spark process."""

import math
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from faultlake.storage.catalog import EQUIPMENT, READINGS
from faultlake.storage.database import READ_PARTITIONS, Database, DatabaseTable
from faultlake.storage.dialects import DERBY, POSTGRESQL
from faultlake.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_df,
    get_physical_plan,
    make_reading,
    collect_sorted_rows,
)

START = make_timestamp("2024-03-01")


@pytest.fixture
def warehouse(spark):
    warehouse = Warehouse.temporary(spark, database=Database.embedded(spark))
    warehouse.create_layers()
    return warehouse


def test_reads_settings_from_environment_and_omits_password_from_repr():
    # The host and credentials are dummy values.
    database = Database.from_environment(
        {
            "POSTGRES_HOST": "db.example",
            "POSTGRES_DB": "fleet",
            "POSTGRES_USER": "loader",
            "POSTGRES_PASSWORD": "not-a-secret",
        }
    )
    assert database.url == "jdbc:postgresql://db.example:5432/fleet"
    assert (database.options["user"], database.options["password"]) == (
        "loader",
        "not-a-secret",
    )
    assert "not-a-secret" not in repr(database)
    assert Database.from_environment({"FAULTLAKE_JDBC_URL": "jdbc:other"}) == Database(
        "jdbc:other"
    )
    assert Database.from_environment({}) is None


@pytest.mark.parametrize("given", [{}, {"POSTGRES_STRINGTYPE": "varchar"}])
def test_postgresql_stringtype_is_unspecified_unless_overridden(given):
    database = Database.from_environment({"POSTGRES_HOST": "db.example"} | given)
    assert database.options["stringtype"] == ("varchar" if given else "unspecified")
    assert database.dialect is POSTGRESQL


def test_read_balances_partitions_despite_outlier_and_preserves_timestamps(
    spark, warehouse
):
    rows = [
        make_reading(1, make_timestamp("2024-03-01 02:30:00.25", days=day))
        for day in range(100)
    ]
    rows.append(make_reading(1, make_timestamp("1970-01-01")))
    warehouse.readings.append(make_df(spark, rows, READINGS.ddl))
    stored_df = warehouse.readings.read()
    assert_same_rows(stored_df.collect(), rows)
    partition_sizes = (
        stored_df.selectExpr("spark_partition_id() AS slice")
        .groupBy("slice")
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) == READ_PARTITIONS
        and max(size for _, size in partition_sizes) <= 12
    )
    assert "EqualTo(TYPE_MSG,ERROR)" in get_physical_plan(
        stored_df.filter("type_msg = 'ERROR'")
    )


def test_replace_preserves_primary_key_and_not_null_constraints(spark, warehouse):
    table = warehouse.equipment
    table.append(make_df(spark, [(1, "old", "A")], EQUIPMENT.ddl))
    assert table.replace(make_df(spark, [(2, " padded ", "")], EQUIPMENT.ddl)) == 1
    for values, error_message in [
        ("2, 'again', 'A'", "duplicate key"),
        ("3, NULL, 'A'", "NULL value"),
    ]:
        expect_error = pytest.raises(Py4JJavaError, match=error_message)
        with expect_error, table.database.transaction(spark) as sql:
            sql.execute(f"INSERT INTO {EQUIPMENT.name} VALUES ({values})")
    assert collect_sorted_rows(table.read()) == [(2, " padded ", "")]


@pytest.mark.parametrize("write", [DatabaseTable.append, DatabaseTable.replace])
def test_failed_write_rolls_back_and_drops_staging_table(spark, warehouse, write):
    warehouse.equipment.append(make_df(spark, [(1, "Pump", "A")], EQUIPMENT.ddl))
    duplicate_key_df = make_df(
        spark, [(2, "Fan", "A"), (3, "Valve", "A"), (3, "Tap", "A")], EQUIPMENT.ddl
    )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        write(warehouse.equipment, duplicate_key_df)
    assert collect_sorted_rows(warehouse.equipment.read()) == [(1, "Pump", "A")]
    tables_df = spark.read.jdbc(warehouse.database.url, "sys.systables").filter(
        "tabletype = 'T'"
    )
    assert tables_df.count() == len(warehouse.layers)


def test_duplicate_task_commits_do_not_duplicate_rows(spark, warehouse, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda *args: (original_jdbc(*args), original_jdbc(*args)),
    )
    rows = [make_reading(sensor_id, START) for sensor_id in range(50)]
    assert warehouse.readings.append(make_df(spark, rows, READINGS.ddl)) == 50
    assert_same_rows(warehouse.readings.read().collect(), rows)


def test_append_with_multiple_writers_is_idempotent(spark, warehouse, monkeypatch):
    monkeypatch.setattr(Database, "dialect", replace(DERBY, writers=3))
    rows = [make_reading(sensor_id, START) for sensor_id in range(60)]
    table = warehouse.readings
    batches = (
        make_df(spark, batch_rows, READINGS.ddl)
        for batch_rows in (rows[:40], rows, rows)
    )
    assert [table.append(batch_df) for batch_df in batches] == [40, 20, 0]
    assert_same_rows(table.read().collect(), rows)


def test_read_near_pushes_down_key_filter_for_batch_months(spark, warehouse):
    rows = [
        make_reading(1, make_timestamp("2024-03-01", days=30 * step))
        for step in range(12)
    ]
    warehouse.readings.append(make_df(spark, rows, READINGS.ddl))
    same_month_df = warehouse.readings.read_near(
        make_df(spark, [make_reading(2, START)], READINGS.ddl)
    )
    assert "*StringStartsWith(ID,2024-03)" in get_physical_plan(
        same_month_df.select("id")
    )
    assert_same_rows(same_month_df.collect(), rows[:2])


def test_upsert_updates_and_inserts(spark, warehouse):
    table = warehouse.equipment
    table.append(make_df(spark, [(1, "Pump", "A"), (2, "Fan", "A")], EQUIPMENT.ddl))
    table.upsert(make_df(spark, [(2, "Blower", "B"), (3, "Valve", "B")], EQUIPMENT.ddl))
    assert collect_sorted_rows(table.read()) == [
        (1, "Pump", "A"),
        (2, "Blower", "B"),
        (3, "Valve", "B"),
    ]
