"""Parquet-backed tables written with Spark's built-in append and overwrite modes.

A table has one writer at a time. Spark commits files only after every task has succeeded, so
executor loss never leaves a partial write. Alongside its partitions, a table may contain:

- ``_amendments``: small keyed deltas, merged on read until they are applied to the partitions;
- ``_staged``: verified copies of the partitions being compacted, which are read in their place
  until the swap is complete.
"""

from collections.abc import Collection
from dataclasses import replace
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faultlake.operators.ranking import first_per_key
from faultlake.storage.arrivals import build_file_stream_reader
from faultlake.storage.definition import ConstraintError, Definition
from faultlake.storage.folders import Folder
from faultlake.storage.scratch import snapshot_with_count, snapshot

BUCKETS_SETTING = "spark.faultlake.buckets"
AMENDMENTS_SETTING = "spark.faultlake.amendments"
TARGET_FILE_BYTES = 256 * 1024 * 1024

_MAX_AMENDMENTS = 16


class ParquetTable:
    """A Parquet table described by ``definition`` and stored at ``root/layer/name``."""

    def __init__(self, spark: SparkSession, root: str, definition: Definition):
        self.spark = spark
        self.path = f"{root}/{definition.name.replace('.', '/')}"
        self._declared = definition

    @cached_property
    def definition(self) -> Definition:
        """The table definition with its hash bucket count resolved.

        The count defaults to one bucket per core and is fixed permanently by the first write.
        """
        layout = self._declared.layout
        if not (layout and layout.buckets):
            return self._declared
        cores = self.spark.sparkContext.defaultParallelism
        configured_buckets = self.spark.conf.get(BUCKETS_SETTING, str(cores))
        buckets, *_ = self._folder("_layout").partition_values("buckets") or [
            configured_buckets
        ]
        return replace(self._declared, layout=replace(layout, buckets=int(buckets)))

    def create(self) -> None:
        """Save the table schema, or validate it against the one already saved."""
        schema_path = f"{self.path}/_schema"
        empty_df = self._no_rows()
        if not Folder(self.spark, schema_path).has_data():
            empty_df.write.parquet(schema_path, "append")
        elif (
            actual := self.spark.read.parquet(f"{schema_path}/*.parquet").dtypes
        ) != empty_df.dtypes:
            raise ConstraintError(
                f"{self.definition.name} exists with other columns: {actual}"
            )

    def has_data(self) -> bool:
        """Return whether the table has any data files."""
        return self._has_own()

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table as of this call, optionally pruned to the given partitions."""
        return self._read_own(partitions)

    def read_near(
        self, rows: DataFrame, partitions: Collection | None = None
    ) -> DataFrame:
        """Read only the partitions that could contain the keys in ``rows``.

        Finding the partitions requires a scan of ``rows`` unless ``partitions`` is provided.
        """
        if not (self.definition.layout and self.has_data()):
            return self.read()
        if partitions is None:
            partitions = rows.agg(self.definition.partitions()).first()[0]
        return self.read(partitions)

    def stream(self) -> DataFrame:
        """Read the table directory as a stream. Only valid for append-only tables."""
        partition_globs = [f"{column}=*" for column in self._partition_columns()]
        file_glob = "/".join([self.path, *partition_globs, "*.parquet"])
        return (
            build_file_stream_reader(self.spark)
            .schema(self.definition.ddl)
            .parquet(file_glob)
        )

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` and return the row count."""
        self.settle()
        return self._write(rows, "append")[0]

    def append_unseen(self, rows: DataFrame) -> int:
        """Idempotently append ``rows``, skipping exact matches; return the input row count."""
        if not self.has_data():
            return self.append(rows)
        rows, row_count = snapshot_with_count(rows.select(self.definition.columns))
        source_df = rows.alias("offered")
        target_df = self.read_near(rows).distinct().alias("stored")
        join_cond = [
            F.expr(f"offered.{name} <=> stored.{name}")
            for name in self.definition.columns
        ]
        self.append(source_df.join(target_df, join_cond, "left_anti"))
        return row_count

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``. Old rows remain until all new rows are computed."""
        self.settle()
        layout = self.definition.layout
        if not layout:
            return self._write(
                snapshot(rows), "overwrite", partitionOverwriteMode="static"
            )[0]
        return self._overwrite(rows, self._folder().partition_values(layout.column))

    def upsert(self, rows: DataFrame, retired: DataFrame | None = None) -> None:
        """Upsert ``rows`` and delete ``retired`` rows by key, rewriting the affected partitions."""
        self.amend(rows, retired)
        self.settle()

    def amend(self, rows: DataFrame, retired: DataFrame | None = None) -> None:
        """Write an :meth:`upsert` as a merge-on-read delta, periodically merging pending deltas."""
        definition = self.definition
        if not definition.layout:
            raise ValueError(f"{definition.name} needs a layout to be updated in place")
        if not self._has_own():
            self._overwrite(rows, [])
            return
        delta_df = definition.conform(rows).withColumn("retired", F.lit(False))
        if retired is not None:
            delta_df = delta_df.union(
                definition.conform(retired).withColumn("retired", F.lit(True))
            )
        version = max(self._amendments(), default=0) + 1
        delta_df.write.parquet(
            f"{self.path}/_amendments/version={version}", "overwrite"
        )
        self._folder(f"_amendments/version={version}/_complete").make()
        if version >= int(
            self.spark.conf.get(AMENDMENTS_SETTING, str(_MAX_AMENDMENTS))
        ):
            self.settle()

    def settle(self) -> None:
        """Finish any pending compaction and merge all deltas into the base partitions.

        Both steps are idempotent, so they are safe to retry after an interruption.
        """
        self._swap_in_staged()
        if versions := self._amendments():
            partitions = (
                self._changes(versions).agg(self.definition.partitions()).first()[0]
            )
            self._overwrite(self._read_own(partitions), partitions)
            self._empty("_amendments")

    def file_counts(self) -> dict[str, tuple[int, int]]:
        """Return the data file count and total bytes for each partition."""
        if not self._folder().has_data():
            return {}
        files_df = self.spark.read.load(
            self.path, "binaryFile", pathGlobFilter="*.parquet"
        )
        by_partition = files_df.groupBy(
            F.regexp_extract("path", r"=([^/]*)/[^/]*\z", 1)
        )
        stats = by_partition.agg(F.count("*"), F.sum("length")).collect()
        return {value: (count, size) for value, count, size in stats}

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact each partition that has at least twice its target file count.

        Compacted files are staged and verified by checksum before the originals are replaced.
        """
        self.settle()
        previous_counts = {}
        # Compacted files compress better, so another pass may reduce the file count further.
        while (target_counts := self._crowded_folders(target_bytes)) not in (
            {},
            previous_counts,
        ):
            original_df = self._settled(target_counts)
            previous_counts = target_counts
            self._write_merged(
                original_df, target_counts, f"{self.path}/_staged", "static"
            )
            if _checksum(original_df) != _checksum(self._scan("_staged", None)):
                raise ConstraintError(
                    f"{self.definition.name}: the merged files hold other rows"
                )
            self._folder("_staged/_checked").make()
            self._swap_in_staged()

    def _crowded_folders(self, target_bytes: int) -> dict[str, int]:
        """Return the target file count for each partition that needs compaction."""
        stats = self.file_counts()
        targets = {
            value: -(-size // target_bytes) for value, (_, size) in stats.items()
        }
        return {
            value: count
            for value, count in targets.items()
            if stats[value][0] >= 2 * count
        }

    def _write_merged(
        self, rows: DataFrame, target_counts: dict[str, int], path: str, mode: str
    ) -> None:
        """Overwrite ``path`` with exactly the given number of files per partition."""
        column = self.definition.layout.column
        key = self.definition.key
        index = (
            F.array_position(F.lit(list(target_counts)), F.col(column).cast("string"))
            - 1
        )
        counts = list(target_counts.values())
        end_offsets = list(accumulate(target_counts.values()))
        task_id = (
            F.lit(end_offsets)[index]
            - 1
            - F.pmod(F.xxhash64(*key), F.lit(counts)[index])
        )
        shuffled_df = self._with_partition(rows).repartitionById(
            sum(counts), task_id.cast("int")
        )
        writer = shuffled_df.sortWithinPartitions(column, *key).write.partitionBy(
            column
        )
        writer.option("partitionOverwriteMode", mode).parquet(path, "overwrite")

    def _swap_in_staged(self) -> None:
        if staged := self._staged_folders():
            column = self.definition.layout.column
            counts = {
                value: self._folder(f"_staged/{column}={value}").size()
                for value in staged
            }
            self._write_merged(
                self._scan("_staged", None), counts, self.path, "dynamic"
            )
            self._empty("_staged")

    def _staged_folders(self) -> list[str]:
        if not self._folder("_staged/_checked").exists():
            return []
        return self._folder("_staged").partition_values(self.definition.layout.column)

    def _amendments(self) -> list[int]:
        return list(
            map(
                int,
                self._folder("_amendments").partition_values("version", "_complete"),
            )
        )

    def _changes(self, versions: list[int]) -> DataFrame:
        base_path = f"{self.path}/_amendments"
        reader = self.spark.read.schema(
            f"{self.definition.ddl}, retired boolean, version int"
        )
        paths = [f"{base_path}/version={version}" for version in versions]
        return reader.option("basePath", base_path).parquet(*paths)

    def _read_own(self, partitions: Collection | None = None) -> DataFrame:
        """Read the rows in this table's directory with pending deltas applied."""
        base_df = self._settled(partitions)
        versions = self._amendments()
        if not versions:
            return base_df
        delta_df = self._within(
            self._with_partition(self._changes(versions)), partitions
        )
        latest_df = first_per_key(
            delta_df, self.definition.key, [-F.col("version"), "retired"]
        )
        unchanged_df = base_df.join(delta_df, list(self.definition.key), "left_anti")
        return self.definition.conform(latest_df.filter("NOT retired")).unionByName(
            unchanged_df
        )

    def _settled(self, partitions: Collection | None) -> DataFrame:
        base_df = self._scan("", partitions)
        staged = self._staged_folders()
        if not staged:
            return base_df
        is_staged = (
            F.expr(self.definition.layout.expression).cast("string").isin(staged)
        )
        return base_df.filter(~is_staged).union(self._scan("_staged", partitions))

    def _scan(self, subdir: str, partitions: Collection | None) -> DataFrame:
        folder = self._folder(subdir)
        ddl = self.definition.ddl
        layout = self.definition.layout
        if not folder.has_data():
            return self._no_rows()
        schema = f"{ddl}, {layout.column} {layout.data_type}" if layout else ddl
        return self._within(
            self.spark.read.schema(schema).parquet(folder.path), partitions
        )

    def _has_own(self) -> bool:
        return self._folder().has_data() or bool(self._staged_folders())

    def _folder(self, subdir: str = "") -> Folder:
        return Folder(self.spark, f"{self.path}/{subdir}")

    def _empty(self, subdir: str) -> None:
        """Clear ``subdir`` with an empty partitioned write, which leaves no data files."""
        empty_df = self._with_partition(self._no_rows())
        empty_df.write.parquet(
            f"{self.path}/{subdir}", "overwrite", self.definition.layout.column
        )

    def _no_rows(self) -> DataFrame:
        nulls = (
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in self.definition.types.items()
        )
        return self.spark.sql(f"SELECT {', '.join(nulls)} WHERE false")

    def _partition_columns(self) -> list[str]:
        return [self.definition.layout.column] if self.definition.layout else []

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        layout = self.definition.layout
        return (
            rows.selectExpr("*", f"{layout.expression} AS {layout.column}")
            if layout
            else rows
        )

    def _within(self, rows: DataFrame, partitions: Collection | None) -> DataFrame:
        layout = self.definition.layout
        if not layout:
            return rows
        if partitions is not None:
            rows = rows.filter(_is_in_partitions(F.col(layout.column), partitions))
        return rows.drop(layout.column)

    def _overwrite(self, rows: DataFrame, partitions: Collection) -> int:
        """Overwrite the partitions present in ``rows`` and clear any others in ``partitions``."""
        row_count, written = self._write(
            rows, "overwrite", partitionOverwriteMode="dynamic"
        )
        # Dynamic partition overwrite skips partitions that receive no rows.
        for value in set(map(str, partitions)) - set(map(str, written)):
            self._empty(f"{self.definition.layout.column}={value}")
        return row_count

    def _write(
        self, rows: DataFrame, mode: str, **options: str
    ) -> tuple[int, list | None]:
        """Write ``rows`` and return the row count and the partitions written."""
        rows = self._with_partition(self.definition.conform(rows))
        layout = self.definition.layout
        if layout:
            # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
            rows = rows.hint("rebalance", layout.column, *layout.split_by)
        if layout and layout.buckets:
            self._folder(f"_layout/buckets={layout.buckets}").make()
        observation = Observation()
        metrics = F.count("*").alias("rows"), self.definition.partitions().alias(
            "partitions"
        )
        writer = rows.observe(observation, *metrics).write.mode(mode).options(**options)
        writer.partitionBy(*self._partition_columns()).parquet(self.path)
        return observation.get["rows"], observation.get["partitions"]


class ArchivedTable(ParquetTable):
    """A table layered on top of an external archive of historical Parquet data.

    The archive is read in place and is never copied or modified. If the table is ``revisable``,
    its own rows override archived rows with the same key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        definition: Definition,
        archive: str,
        revisable: bool,
    ):
        super().__init__(spark, root, definition)
        self._archive = archive
        self._revisable = revisable

    def has_data(self) -> bool:
        return True

    def read(self, partitions: Collection | None = None) -> DataFrame:
        archived_df = self.spark.read.schema(self.definition.ddl).parquet(self._archive)
        if partitions is not None:
            archived_df = archived_df.filter(self.definition.could_lie_in(partitions))
            archived_df = self._within(self._with_partition(archived_df), partitions)
        if not self._has_own():
            return archived_df
        table_df = self._read_own(partitions)
        if self._revisable:
            archived_df = archived_df.join(
                table_df, list(self.definition.key), "left_anti"
            )
        return table_df.unionByName(archived_df)

    def replace(self, rows: DataFrame) -> int:
        raise ValueError(
            f"{self.definition.name} continues an archive and cannot be replaced"
        )

    def amend(self, rows: DataFrame, retired: DataFrame | None = None) -> None:
        if not self._revisable or retired is not None:
            raise ValueError(
                f"archived rows of {self.definition.name} cannot be changed this way"
            )
        super().amend(rows)


class Journal(ParquetTable):
    """A table partitioned by its ``batch_id`` column."""

    def record(self, batch_id: int, rows: DataFrame) -> list | None:
        """Write a batch and return the layout partitions written.

        A replayed batch overwrites its own partitions, so the write is idempotent.
        """
        batch_df = rows.withColumn("batch_id", F.lit(batch_id))
        return self._write(batch_df, "overwrite", partitionOverwriteMode="dynamic")[1]

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows recorded for one batch."""
        return self.read().filter(F.col("batch_id") == batch_id).drop("batch_id")

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch has rows. Only valid for journals without a layout."""
        return self._folder(f"batch_id={batch_id}").has_data()

    def batch_ids(self) -> set[int]:
        """Return the IDs of non-empty batches. Only valid for journals without a layout."""
        return set(map(int, self._folder().partition_values("batch_id")))

    def _partition_columns(self) -> list[str]:
        return [*super()._partition_columns(), "batch_id"]


def _is_in_partitions(partition_col: Column, partitions: Collection) -> Column:
    if isinstance(partitions, range):
        return partition_col.between(partitions.start, partitions.stop - 1)
    return partition_col.isin(list(partitions))


def _checksum(rows: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    return rows.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(28)"))).first()
