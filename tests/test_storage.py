"""Test Parquet tables, table constraints and scratch storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from faultlake.errors import SettingsError
from faultlake.session import overridden
from faultlake.storage.catalog import READINGS
from faultlake.storage.definition import ConstraintError, Definition, by_hash, by_month
from faultlake.storage.parquet import (
    AMENDMENTS_SETTING,
    BUCKETS_SETTING,
    ArchivedTable,
    ParquetTable,
)
from faultlake.storage.scratch import scratch_scope, get_shared_folder, snapshot
from tests.support import (
    make_timestamp,
    get_parquet_mtimes,
    make_df,
    track_rows_read,
    make_reading,
    collect_sorted_rows,
)

NOTES = Definition(
    "test.notes",
    "id bigint, kind string, noted_at timestamp_ntz",
    key=("id",),
    domains={"kind": ("a", "b")},
    layout=by_month("noted_at"),
)
MAY = make_timestamp("2024-05-31 23:59:59")
JUNE = make_timestamp("2024-06-01")


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, rows, NOTES.ddl)


@pytest.fixture
def table(warehouse, notes):
    table = warehouse.table(NOTES)
    table.create()
    assert table.append(notes((1, "a", MAY), (2, "a", JUNE), (3, "a", JUNE))) == 3
    return table


def test_new_table_is_empty_with_declared_schema(warehouse):
    table = warehouse.table(NOTES)
    table.create()
    assert not table.has_data()
    assert dict(table.read().dtypes) == NOTES.types


def test_schema_is_preserved_and_enforced_after_replace(warehouse, table, notes):
    table.replace(notes((9, "b", MAY)))
    table.create()
    assert collect_sorted_rows(table.read()) == [(9, "b", MAY)]
    with pytest.raises(ConstraintError, match="other columns"):
        warehouse.table(replace(NOTES, ddl="id string")).create()


def test_replace_with_empty_df_truncates_table(table, notes):
    assert table.replace(notes()) == 0
    assert table.read().isEmpty()


def test_failed_replace_preserves_existing_rows(table, notes):
    rows_before = collect_sorted_rows(table.read())
    failing_df = snapshot(notes((9, "b", MAY))).withColumn(
        "kind", F.raise_error("disk full")
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == rows_before


def test_retried_tasks_write_and_count_each_row_once(spark, warehouse):
    @F.udf("bigint")
    def fail_on_first_attempt(row_id):
        if row_id % 500 == 499 and not TaskContext.get().attemptNumber():
            raise OSError("executor lost")
        return row_id

    table = warehouse.table(Definition("test.numbers", "id bigint"))
    assert (
        table.append(
            spark.range(0, 1000, 1, 2).select(fail_on_first_attempt("id").alias("id"))
        )
        == 1000
    )
    assert sorted(row.id for row in table.read().collect()) == list(range(1000))


def test_upsert_rewrites_only_affected_partitions(table, notes):
    may_mtimes = get_parquet_mtimes(f"{table.path}/month=202405")
    table.upsert(notes((2, "b", JUNE), (4, "b", JUNE)))
    assert collect_sorted_rows(table.read()) == [
        (1, "a", MAY),
        (2, "b", JUNE),
        (3, "a", JUNE),
        (4, "b", JUNE),
    ]
    assert may_mtimes and get_parquet_mtimes(f"{table.path}/month=202405") == may_mtimes


def test_upsert_can_read_from_target_table_and_delete_whole_partition(table):
    stored_df = table.read()
    table.upsert(
        stored_df.filter("id = 2").withColumn("kind", F.lit("b")),
        stored_df.filter("id = 1"),
    )
    assert collect_sorted_rows(table.read()) == [(2, "b", JUNE), (3, "a", JUNE)]


def test_read_near_skips_input_scan_when_partitions_are_given(table, notes):
    batch_df, rows_read = track_rows_read(notes((2, "b", JUNE)))
    partition_rows = collect_sorted_rows(table.read_near(batch_df, [202406]))
    assert rows_read.value == 0
    assert (
        partition_rows
        == collect_sorted_rows(table.read_near(batch_df))
        == [(2, "a", JUNE), (3, "a", JUNE)]
    )


def test_append_unseen_keeps_in_batch_duplicates_and_is_idempotent(table, notes):
    batch_df = notes((1, "a", MAY), (5, None, MAY), (5, None, MAY))
    for _ in range(2):
        assert table.append_unseen(batch_df) == 3
        assert table.read().count() == 5


def test_append_unseen_evaluates_input_once(table, notes):
    batch_df, rows_read = track_rows_read(notes((1, "a", MAY), (5, "b", JUNE)))
    assert table.append_unseen(batch_df) == rows_read.value == 2
    assert table.append_unseen(notes()) == 0
    assert table.read().count() == 4


@pytest.mark.parametrize(
    ("task_bytes", "levels"),
    [("1", [["ERROR"], ["WARNING"]]), ("1m", [["ERROR", "WARNING"]])],
)
def test_large_append_writes_errors_to_separate_files(
    spark, warehouse, task_bytes, levels
):
    rows = [
        make_reading(sensor_id, MAY, level)
        for sensor_id, level in enumerate(["ERROR", "WARNING"] * 5)
    ]
    conf_overrides = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": task_bytes,
    }
    with overridden(spark, conf_overrides):
        warehouse.readings.append(make_df(spark, rows, READINGS.ddl).coalesce(1))
    files = (
        pq.read_table(path).to_pydict()
        for path in get_parquet_mtimes(warehouse.readings.path)
    )
    assert sorted(sorted(set(file["type_msg"])) for file in files) == levels
    assert sorted(collect_sorted_rows(warehouse.readings.read())) == sorted(rows)


def test_compaction_rewrites_only_fragmented_partitions(table, notes):
    for row_id in (4, 5):
        table.append(notes((row_id, "b", JUNE)))
    rows_before = collect_sorted_rows(table.read())
    may_mtimes = get_parquet_mtimes(f"{table.path}/month=202405")
    table.compact()
    assert collect_sorted_rows(table.read()) == rows_before
    assert len(get_parquet_mtimes(f"{table.path}/month=202406")) == 1
    assert get_parquet_mtimes(f"{table.path}/month=202405") == may_mtimes
    compacted_mtimes = get_parquet_mtimes(table.path)
    table.compact()
    assert get_parquet_mtimes(table.path) == compacted_mtimes


def test_compaction_keeps_files_near_target_size(spark, table):
    june_df = spark.range(10, 20_000).selectExpr(
        "id", "'a' AS kind", f"'{JUNE}' AS noted_at"
    )
    for batch_index in range(7):
        table.append(june_df.filter(f"id % 7 = {batch_index}"))
    rows_before, (_, partition_bytes) = (
        collect_sorted_rows(table.read()),
        table.file_counts()["202406"],
    )
    table.compact(target_bytes=partition_bytes * 2 // 5)
    assert (
        table.file_counts()["202406"][0] == 3
        and collect_sorted_rows(table.read()) == rows_before
    )


def test_compaction_interrupted_during_partition_swap_loses_no_rows(
    spark, table, notes, monkeypatch
):
    table.append(notes((4, "b", JUNE)))
    rows_before = collect_sorted_rows(table.read())
    original_write = ParquetTable._write_merged

    def truncate_partition_and_fail(self, df, file_counts, path, mode):
        if path != self.path:
            return original_write(self, df, file_counts, path, mode)
        notes().write.parquet(f"{path}/month=202406", "overwrite")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "_write_merged", truncate_partition_and_fail)
        table.compact()
    assert collect_sorted_rows(table.read()) == rows_before
    table.compact()
    assert (
        collect_sorted_rows(spark.read.parquet(table.path).drop("month")) == rows_before
    )


def test_amendments_are_merged_on_read_and_compacted_at_threshold(spark, table, notes):
    june_mtimes = get_parquet_mtimes(f"{table.path}/month=202406")
    with overridden(spark, {AMENDMENTS_SETTING: "3"}):
        table.amend(
            notes((2, "b", JUNE), (4, "a", JUNE)), retired=notes((3, "a", JUNE))
        )
        table.amend(notes((4, "b", JUNE)), retired=notes((4, "a", JUNE), (1, "a", MAY)))
        assert collect_sorted_rows(table.read()) == [(2, "b", JUNE), (4, "b", JUNE)]
        assert get_parquet_mtimes(f"{table.path}/month=202406") == june_mtimes
        table.amend(notes((1, "b", MAY)))
    expected = [(1, "b", MAY), (2, "b", JUNE), (4, "b", JUNE)]
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(spark.read.parquet(table.path).drop("month")) == expected


def test_bucket_count_is_fixed_at_first_write(spark, warehouse, notes):
    bucketed_definition = replace(NOTES, layout=by_hash("id"))
    with overridden(spark, {BUCKETS_SETTING: "3"}):
        warehouse.table(bucketed_definition).append(
            notes(*((row_id, "a", MAY) for row_id in range(30)))
        )
    table = warehouse.table(bucketed_definition)
    assert table.definition.layout.buckets == len(table.file_counts()) == 3
    assert (17, "a", MAY) in collect_sorted_rows(
        table.read_near(notes((17, "b", JUNE)))
    )


def test_readings_are_compacted_only_without_stream_checkpoints(spark, warehouse):
    rows = [make_reading(sensor_id, MAY) for sensor_id in range(9)]
    partition_path = f"{warehouse.readings.path}/month=2024-05"
    writer = make_df(spark, rows, READINGS.ddl).write.option("maxRecordsPerFile", 1)
    writer.parquet(partition_path)
    warehouse.compact()
    assert len(get_parquet_mtimes(warehouse.readings.path)) == 1
    assert collect_sorted_rows(warehouse.readings.read()) == rows

    writer.parquet(partition_path, "overwrite")
    Path(warehouse.checkpoints, "gold_summary").mkdir(parents=True)
    warehouse.compact()
    assert len(get_parquet_mtimes(warehouse.readings.path)) >= len(rows)


def test_journal_batch_replay_is_idempotent(warehouse, notes):
    journal = warehouse.journal(replace(NOTES, ddl=f"{NOTES.ddl}, batch_id bigint"))
    journal.record(0, notes((1, "a", MAY)))
    for _ in range(2):
        assert sorted(journal.record(1, notes((2, "a", MAY), (3, "a", JUNE)))) == [
            202405,
            202406,
        ]
    assert collect_sorted_rows(journal.read().select("id", "batch_id")) == [
        (1, 0),
        (2, 1),
        (3, 1),
    ]


def test_archived_table_upserts_without_modifying_archive(spark, tmp_path, notes):
    archive_path = str(tmp_path / "archive")
    notes((1, "a", MAY), (2, "a", JUNE)).write.parquet(archive_path)
    mtimes_before = get_parquet_mtimes(archive_path)
    table = ArchivedTable(spark, str(tmp_path), NOTES, archive_path, revisable=True)
    table.upsert(notes((2, "b", JUNE), (3, "b", JUNE)))
    assert collect_sorted_rows(table.read()) == [
        (1, "a", MAY),
        (2, "b", JUNE),
        (3, "b", JUNE),
    ]
    assert collect_sorted_rows(table.read([202405])) == [(1, "a", MAY)]
    assert get_parquet_mtimes(archive_path) == mtimes_before
    with pytest.raises(ValueError, match="archive"):
        table.replace(notes())


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([(1, "a", None)], "null_noted_at"),
        ([(1, "A", MAY)], "unknown_kind"),
        ([(1, "a", MAY), (1, "b", JUNE)], "1 repeated key"),
    ],
)
def test_check_reports_violated_constraint(notes, rows, complaint):
    with pytest.raises(ConstraintError, match=complaint):
        NOTES.check(notes(*rows))


def test_scratch_scope_cleans_up_only_its_own_snapshots(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_input_file(snapshot(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(snapshot(spark.range(1)))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
