"""Shared document table conventions and helpers for materializing intermediate results.

A document has a ``doc_id`` and a ``text``. Null text is treated as empty. Documents are ordered
by ID (nulls last), with ties broken by a hash of the text. Rows with the same ID and text are
treated as one document, and each receives that document's result.
"""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultlake.operators.joins import has_hot_key, salted_join
from faultlake.session import overridden
from faultlake.sources.dataset import table_path
from faultlake.storage.scratch import measured_snapshot, snapshot

DOCUMENT_KEY = ["doc_order", "doc_hash"]

_MAX_ID = 2**63 - 1
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``labels`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def id_sort_key(column: str = "doc_id") -> Column:
    """Return a non-null sort key that orders null IDs last."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(_MAX_ID))


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which identify and order documents."""
    sort_key = id_sort_key()
    return [
        sort_key.alias("doc_order"),
        F.xxhash64(sort_key, text_or_empty()).alias("doc_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` and ``text`` of each row."""
    return docs.select(*document_key(), text_or_empty().alias("text"))


def join_document_results(
    docs: DataFrame, results_df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Left-join per-document results to ``docs``, adding or replacing ``columns``.

    ``results_df`` must have at most one row per ``DOCUMENT_KEY``. The expressions can reference
    its columns, which are null for unmatched documents. The columns of ``docs`` are nested in the
    ``doc`` struct to avoid name collisions.
    """
    packed_df = docs.select(*document_key(), F.struct("*").alias("doc"))
    result_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    temp_col = unused_column_name(docs)
    joined_df = packed_df.join(disable_broadcast(results_df), DOCUMENT_KEY, "left")
    return unpack_last_struct(
        joined_df.select("doc", result_struct.alias(temp_col)).select("doc.*", temp_col)
    )


def select_one_row_per_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row for each document whose ``DOCUMENT_KEY`` is in ``keys_df``."""
    packed_df = docs.select(*document_key(), F.struct("*").alias("doc"))
    # Spark applies the window group limit before the shuffle, so each task emits one row per key.
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("doc_order")
    )
    deduped_df = packed_df.withColumn("repeat", row_number).filter(F.col("repeat") == 1)
    return deduped_df.join(
        disable_broadcast(keys_df), DOCUMENT_KEY, "left_semi"
    ).select("doc.*")


def unused_column_name(rows: DataFrame) -> str:
    """Return a column name that does not exist in ``rows``."""
    return "_" * (1 + max(map(len, rows.columns)))


def unpack_last_struct(rows: DataFrame) -> DataFrame:
    """Unpack the last column, a struct; its fields replace columns of the same name."""
    struct_field = rows.schema[-1]
    fields = {
        name: F.col(struct_field.name)[name] for name in struct_field.dataType.names
    }
    return rows.withColumns(fields).drop(struct_field.name)


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so an input that scales with the corpus is never broadcast.

    A run on a small sample then uses the full job's plan and shows representative costs.
    """
    return rows.hint("merge")


def salted_shuffle_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to ``lookup_df`` with :func:`disable_broadcast`, salting the hot keys of ``rows``."""
    return salted_join(
        rows, disable_broadcast(lookup_df), join_keys, has_hot_key(rows, join_keys), how
    )


def low_disk_usage(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable stronger compression and shuffle file cleanup for snapshots."""
    return overridden(spark, _LOW_DISK_CONF)


def stored(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` in shared scratch storage and release its shuffle files immediately."""
    with low_disk_usage(rows.sparkSession):
        return snapshot(rows, spark)


def store_with_metrics(rows: DataFrame, *metrics: Column) -> tuple:
    """Materialize ``rows`` like :func:`stored`; return the DataFrame, then each metric value."""
    with low_disk_usage(rows.sparkSession):
        return measured_snapshot(rows, *metrics)
