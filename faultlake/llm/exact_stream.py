"""Streaming exact deduplication of documents, with on-disk state that never expires.

Two streaming queries run in sequence. The first reads each new Parquet file once and logs every
row's digest and locator (file path and row index). The second stores the ID and locator of each
digest's first occurrence in RocksDB. Any other row with that digest is a candidate duplicate: both
texts are fetched by locator and compared byte for byte. The state store holds no text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from faultlake.llm.corpus import (
    DOCUMENT_KEY,
    disable_broadcast,
    id_sort_key,
    salted_shuffle_join,
    select_keyed_texts,
    select_one_row_per_key,
    stored,
    text_or_empty,
)
from faultlake.session import overridden
from faultlake.storage.arrivals import build_file_stream_reader
from faultlake.storage.folders import Folder
from faultlake.storage.scratch import snapshot_with_cleanup, scratch_path, scratch_scope

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
}
# If a batch's candidates span at most this many files, prune the scan to those files.
_FILE_COUNT_THRESHOLD = 10_000

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_LOCATOR_TYPE = "struct<file: string, row: bigint>"
_DIGEST_SCHEMA = f"digest string, doc_id bigint, locator {_LOCATOR_TYPE}"
# Occurrences sort by arrival time, so later batches never change the minimum for a digest.
_OCCURRENCE_TYPE = f"struct<arrived: timestamp, doc_order: bigint, locator: {_LOCATOR_TYPE}, doc_id: bigint>"
_OCCURRENCE_SCHEMA = f"digest string, sighting {_OCCURRENCE_TYPE}"
_DEDUP_RESULT_SCHEMA = f"{_OCCURRENCE_SCHEMA}, original {_LOCATOR_TYPE}"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space."""
    return F.regexp_replace(text, r"[\t-\r]\s*| \s+", " ")


def sha256(text: Column) -> Column:
    """Return the lowercase hexadecimal SHA-256 digest of the UTF-8 encoded text."""
    return F.sha2(text, 256)


@dataclass(frozen=True)
class DedupStream:
    """Deduplicates the Parquet files at ``source``, keeping its state and logs in ``folder``.

    Files may be added at any time, but must be immutable because locators reference their rows.
    They need a bigint ``doc_id`` and a ``text``; other columns are not read. Results are correct
    with any ``digest``; a weak hash only produces more candidates to verify.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256

    def catch_up(self) -> StreamingQuery:
        """Process files added since the last call. Batch replays are idempotent."""
        docs = (
            build_file_stream_reader(self.spark)
            .schema(_DOCUMENT_SCHEMA)
            .parquet(self.source)
        )
        digest = self.digest(normalize_whitespace(text_or_empty())).alias("digest")
        log_path = f"{self.folder}/digests"
        self._run(
            docs.select(digest, "doc_id", _row_locator()).writeStream.option(
                "path", log_path
            ),
            "log",
        )

        # In a streaming query this is the batch timestamp, which is stable across replays.
        batch_time = F.current_timestamp().alias("arrived")
        occurrence = F.struct(
            batch_time, id_sort_key().alias("doc_order"), "locator", "doc_id"
        )
        digests_df = (
            build_file_stream_reader(self.spark)
            .schema(_DIGEST_SCHEMA)
            .parquet(log_path)
        )
        occurrences_df = digests_df.select("digest", occurrence.alias("sighting"))
        first_seen_df = occurrences_df.groupBy("digest").agg(
            F.min("sighting").alias("first")
        )
        writer = occurrences_df.unionByName(
            first_seen_df, allowMissingColumns=True
        ).writeStream
        with overridden(self.spark, _ROCKSDB_STATE_CONF):
            return self._run(
                writer.outputMode("update").foreachBatch(self._judge), "state"
            )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per ingested row.

        Texts are compared after :func:`normalize_whitespace`, with null treated as empty. Exactly
        one row per duplicate group is kept, regardless of batch: the one with the smallest ID
        (nulls last), with ties broken by ``locator``, which is also returned.
        """
        results_df = self._table("verdicts", _DEDUP_RESULT_SCHEMA).select(
            "digest", "sighting.*", "original"
        )
        groups_df = results_df.groupBy("original").agg(
            F.min(F.struct("doc_order", "locator", "doc_id")).alias("keeper"),
            F.count("*").alias("group_size"),
        )
        return salted_shuffle_join(results_df, groups_df, ["original"]).select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("locator") == F.col("keeper.locator")).alias("kept"),
            "digest",
            "locator",
        )

    def _run(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        checkpoint = f"{self.folder}/checkpoints/{name}"
        query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)
        query.awaitTermination()
        return query

    def _judge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write each row's ``original``: the locator of its normalized text's first occurrence."""
        with scratch_scope(self.spark):
            batch_df = stored(batch_df, self.spark)
            occurrences_df = batch_df.filter("first IS NULL").select(
                "digest", "sighting"
            )
            first_seen_df = batch_df.filter("first IS NOT NULL").select(
                "digest", F.col("first").alias("sighting")
            )
            candidates_df = stored(
                occurrences_df.join(first_seen_df, ["digest", "sighting"], "left_anti")
            )
            prior_collisions_df = self._table("collisions", _OCCURRENCE_SCHEMA).filter(
                F.col("batch") < batch_id
            )
            reference_df = first_seen_df.union(prior_collisions_df.drop("batch"))
            reference_df = reference_df.join(
                candidates_df.select("digest").distinct(), "digest", "left_semi"
            )

            verified_df = self._compare_bytes(stored(candidates_df.union(reference_df)))
            original = F.coalesce("original", "sighting.locator").alias("original")
            results_df = occurrences_df.join(verified_df, "sighting", "left").select(
                "digest", "sighting", original
            )
            # A candidate that is its own original is a hash collision. The state holds only one
            # row per digest, so store collisions separately for later batches to match against.
            originals_df = verified_df.filter(
                F.col("original") == F.col("sighting.locator")
            )
            self._write(
                "collisions",
                batch_id,
                candidates_df.join(originals_df, "sighting", "left_semi"),
            )
            self._write("verdicts", batch_id, results_df)

    def _compare_bytes(self, occurrences_df: DataFrame) -> DataFrame:
        """Map each ``sighting`` to its ``original``, the earliest input row with matching text."""
        files = (
            occurrences_df.select("sighting.locator.file")
            .distinct()
            .take(_FILE_COUNT_THRESHOLD + 1)
        )
        if not files:
            return occurrences_df.select(
                "sighting", F.col("sighting.locator").alias("original")
            )
        docs = self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(self.source)
        if len(files) <= _FILE_COUNT_THRESHOLD:
            docs = docs.filter(
                F.col("_metadata.file_path").isin([file for (file,) in files])
            )
        docs = docs.select(_row_locator(), "text")
        joined_df = docs.join(
            disable_broadcast(occurrences_df),
            F.col("locator") == F.col("sighting.locator"),
        )
        texts_df = stored(
            joined_df.select(
                "sighting", normalize_whitespace(text_or_empty()).alias("text")
            )
        )
        originals_df = texts_df.groupBy("text").agg(
            F.min("sighting")["locator"].alias("original")
        )
        return stored(
            salted_shuffle_join(texts_df, originals_df, ["text"]).drop("text")
        )

    def _write(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={batch_id}")

    def _table(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        schema = f"{schema}, batch bigint"
        if Folder(self.spark, path).has_data():
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema).limit(0)


def run_dedup_stream(spark: SparkSession, source: str) -> DedupStream:
    """Deduplicate the files at ``source`` using shared scratch storage and return the stream."""
    stream = DedupStream(spark, source, scratch_path(spark, "dedup"))
    stream.catch_up()
    return stream


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Stage ``docs`` as Parquet files and return the rows kept by :meth:`DedupStream.groups`."""
    spark = docs.sparkSession

    def get_retained_keys() -> DataFrame:
        staging_path = scratch_path(spark, "landing")
        select_keyed_texts(docs).withColumn("doc_id", F.col("doc_order")).write.parquet(
            staging_path
        )
        retained_df = (
            run_dedup_stream(spark, staging_path)
            .groups()
            .filter("kept")
            .select("locator")
        )
        staged_df = spark.read.parquet(staging_path).select(
            _row_locator(), *DOCUMENT_KEY
        )
        return staged_df.join(disable_broadcast(retained_df), "locator").select(
            *DOCUMENT_KEY
        )

    return select_one_row_per_key(docs, snapshot_with_cleanup(spark, get_retained_keys))


def _row_locator() -> Column:
    return F.expr(
        "struct(_metadata.file_path AS file, _metadata.row_index AS row) AS locator"
    )
