"""Test streaming deduplication against SQL across restarts, replays and hash collisions."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from faultlake.llm import queries
from faultlake.llm.exact_stream import DedupStream, drop_exact_duplicates, sha256
from faultlake.llm.statements import EXACT_DUPLICATES_SQL
from faultlake.storage.arrivals import BATCH_BYTES_SETTING
from tests.llm.support import (
    assert_leading_columns_match_sql,
    make_edge_case_documents,
    make_documents_df,
)

INPUT_BATCHES = [
    [
        (10, "a b"),
        (11, "a \t\r\n b"),
        (12, "a c"),
        (13, None),
        (14, " a b"),
        (15, "a\xa0b"),
    ],
    [(5, "a c"), (20, ""), (21, "A b"), (22, "a\x0bb"), (23, "a d")],
    [(30, "a d"), (31, "a  c"), (1, "\na b"), (32, "a b ")],
]


def by_length(text):
    return F.length(text).cast("string")


def assert_groups_match_sql(stream, data_dir):
    sql = f"SELECT * EXCLUDE text_sha256 FROM ({EXACT_DUPLICATES_SQL})"
    assert_leading_columns_match_sql(stream.groups(), sql, str(data_dir))


def test_exact_duplicates_match_sql_on_sample_data(spark, sample_dir):
    result_df = queries.exact_duplicates(spark, sample_dir)
    assert_leading_columns_match_sql(result_df, EXACT_DUPLICATES_SQL, sample_dir)


@pytest.mark.parametrize(("digest", "state_rows"), [(sha256, 8), (by_length, 3)])
def test_restores_state_on_restart_and_resolves_collisions(
    spark, tmp_path, digest, state_rows
):
    source_path = str(tmp_path / "documents.parquet")
    for rows in INPUT_BATCHES:
        make_documents_df(spark, rows).write.mode("append").parquet(source_path)
        stream = DedupStream(spark, source_path, str(tmp_path / "state"), digest)
        [state] = stream.catch_up().lastProgress.stateOperators
    assert_groups_match_sql(stream, tmp_path)
    assert (
        state.numRowsTotal == state_rows and "rocksdbSstFileSize" in state.customMetrics
    )


def test_groups_match_sql_when_streams_have_different_batch_boundaries(spark, tmp_path):
    class ThrottledDedupStream(DedupStream):
        def _run(self, writer, name):
            query = super()._run(writer, name)
            self.spark.conf.set(BATCH_BYTES_SETTING, "1")
            return query

    session = spark.newSession()
    source_path = str(tmp_path / "documents.parquet")
    for rows in ([(1, "a"), (4, "b")], [(3, "a"), (2, "b")]):
        make_documents_df(session, rows).coalesce(1).write.mode("append").parquet(
            source_path
        )
    stream = ThrottledDedupStream(session, source_path, str(tmp_path / "state"))
    assert stream.catch_up().lastProgress.batchId == 1
    assert_groups_match_sql(stream, tmp_path)


def test_batch_replay_is_idempotent(crowded_spark, tmp_path):
    class FailingDedupStream(DedupStream):
        def _judge(self, batch_df, batch_id):
            super()._judge(batch_df, batch_id)
            raise RuntimeError("stopped before the commit")

    paths = str(tmp_path / "documents.parquet"), str(tmp_path / "state")
    make_documents_df(crowded_spark, INPUT_BATCHES[0]).write.parquet(paths[0])
    with pytest.raises(StreamingQueryException):
        FailingDedupStream(crowded_spark, *paths, by_length).catch_up()
    stream = DedupStream(crowded_spark, *paths, by_length)
    stream.catch_up()
    assert_groups_match_sql(stream, tmp_path)


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, "others", "locator", "_metadata")
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.schema == docs_df.schema
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [
        0,
        1,
        3,
        4,
        5,
        5,
        8,
    ]
    assert drop_exact_duplicates(docs_df.limit(0)).isEmpty()
