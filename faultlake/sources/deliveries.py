"""Delivery folders, each expected to contain one equipment list, one sensor map and one log."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from faultlake.functions.clock import to_utc_ntz
from faultlake.functions.text import matches_glob
from faultlake.operators.joins import lookup
from faultlake.operators.sizing import fits_broadcast, repartition_if_small
from faultlake.sources.dataset import read_table
from faultlake.sources.records import OK, is_ok, scan_equipment_lists, scan_sensor_maps
from faultlake.storage.scratch import snapshot

EQUIPMENT_LIST = "equipment"
SENSOR_MAP = "sensor_map"
LOG = "log"

# File name glob for each input kind.
FILE_PATTERNS = {
    EQUIPMENT_LIST: "*equipment*.json",
    SENSOR_MAP: "*equipment_sensors*.csv",
    LOG: "*equipment_failure_sensors*.txt",
}
_SCANNERS = {EQUIPMENT_LIST: scan_equipment_lists, SENSOR_MAP: scan_sensor_maps}
_SMALL_LOG_COUNT_THRESHOLD = 10_000
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class Deliveries:
    """Delivered ``files``, including equipment list and sensor map contents, and log ``lines``."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Deliveries":
        """Read deliveries from the landing tables in a data directory."""
        files = read_table(spark, data_dir, "landing_files")
        return cls(files, read_table(spark, data_dir, "log_lines"))

    @classmethod
    def from_files(cls, spark: SparkSession, root: str) -> "Deliveries":
        """Read deliveries recursively from the UTF-8 files under ``root``.

        ``file_id`` is a hash of the file's path, and ``landed_at`` is its modification time.
        """
        return cls(
            snapshot(_read_delivered_files(spark, root)),
            read_log_lines(spark.read, root),
        )

    def inventory(self) -> DataFrame:
        """Return the match count, status and selected file for each folder and input kind."""
        kind_summaries = (
            F.struct(
                F.lit(kind).alias("input_kind"),
                F.count_if(_is_kind(kind)).alias("match_count"),
                F.min(F.when(_is_kind(kind), F.col("file_id"))).alias("file_id"),
            )
            for kind in FILE_PATTERNS
        )
        folders = self.files.groupBy("folder").agg(
            F.array(*kind_summaries).alias("kinds")
        )
        match_count = F.col("match_count")
        status = (
            F.when(match_count == 0, "missing")
            .when(match_count == 1, OK)
            .otherwise("ambiguous")
        )
        return folders.select("folder", F.inline("kinds")).select(
            "folder",
            "input_kind",
            "match_count",
            status.alias("status"),
            F.when(match_count == 1, F.col("file_id")).alias("file_id"),
        )

    def skipped_folders(self, kind: str) -> DataFrame:
        """Return the inventory rows for folders whose ``kind`` input is missing or ambiguous."""
        return self.inventory().filter((F.col("input_kind") == kind) & ~is_ok())

    def selected_files(self, kind: str) -> DataFrame:
        """Return the files that are the only match for ``kind`` in their folder."""
        return self._matching(kind).join(
            self._selected_ids(kind), "file_id", "left_semi"
        )

    def selected_lines(self) -> DataFrame:
        """Return the lines of the selected logs."""
        selected_ids = self._selected_ids(LOG)
        if fits_broadcast(selected_ids):
            return self.lines.join(selected_ids, "file_id", "left_semi")
        # Far fewer files are excluded, so an anti join may still avoid shuffling the line text.
        excluded_ids = (
            self.lines.select("file_id")
            .distinct()
            .join(selected_ids, "file_id", "left_anti")
        )
        return lookup(self.lines, snapshot(excluded_ids), ["file_id"], "left_anti")

    def lines_of(self, logs: DataFrame) -> DataFrame:
        """Return the lines whose ``file_id`` is in ``logs``. Short ID lists are pushed down."""
        file_ids = [
            row["file_id"]
            for row in logs.select("file_id").take(_SMALL_LOG_COUNT_THRESHOLD + 1)
        ]
        if len(file_ids) <= _SMALL_LOG_COUNT_THRESHOLD:
            return self.lines.filter(
                f"file_id IN ({', '.join(map(str, file_ids))})" if file_ids else "false"
            )
        return lookup(
            self.lines, snapshot(logs.select("file_id")), ["file_id"], "left_semi"
        )

    def selected_records(self, kind: str) -> DataFrame:
        """Parse the selected files of ``kind`` into records with ``file_id`` and ``landed_at``."""
        files = self.selected_files(kind).select("file_id", "landed_at", "file_text")
        return _SCANNERS[kind](repartition_if_small(files))

    def all_records(self, kind: str) -> DataFrame:
        """Parse all files of ``kind``, including ambiguous ones, into records with ``file_id``."""
        return _SCANNERS[kind](
            repartition_if_small(self._matching(kind).select("file_id", "file_text"))
        )

    def _matching(self, kind: str) -> DataFrame:
        return self.files.filter(_is_kind(kind))

    def _selected_ids(self, kind: str) -> DataFrame:
        by_folder = self._matching(kind).groupBy("folder")
        folders = by_folder.agg(
            F.count("*").alias("matches"), F.min("file_id").alias("file_id")
        )
        return folders.filter(F.col("matches") == 1).select("file_id")


def read_log_lines(reader: DataFrameReader | DataStreamReader, root: str) -> DataFrame:
    """Read the lines of all logs under ``root`` with a batch or streaming reader."""
    logs = reader.text(
        root, recursiveFileLookup=True, pathGlobFilter=FILE_PATTERNS[LOG]
    )
    path, landed_at = _file_metadata_columns()
    lines = logs.select(F.xxhash64(path), landed_at, "value")
    return lines.toDF("file_id", "received_at", "raw_line")


def _read_delivered_files(spark: SparkSession, root: str) -> DataFrame:
    files = spark.read.load(root, "binaryFile", recursiveFileLookup=True)
    # Only equipment lists and sensor maps are read in full; logs may be far too large.
    name_column = "_metadata.file_name"
    needs_content = _is_kind(EQUIPMENT_LIST, name_column) | _is_kind(
        SENSOR_MAP, name_column
    )
    text = F.ltrim(F.col("content").cast("string"), F.lit(_BYTE_ORDER_MARK)).alias(
        "file_text"
    )
    scanned = files.filter(needs_content).select(*_file_metadata_columns(), text)
    scanned = scanned.union(
        files.filter(~needs_content).select(*_file_metadata_columns(), F.lit(None))
    )
    input_paths = _list_input_paths(files).select(_normalise_path("value"))
    return input_paths.join(scanned, "path", "left").select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_replace("path", "/[^/]*$", "").alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"),
        "landed_at",
        F.when(F.isnull("landed_at"), "")
        .otherwise(F.col("file_text"))
        .alias("file_text"),
    )


def _list_input_paths(files: DataFrame) -> DataFrame:
    """Return a scan's input paths as a DataFrame, including the empty files the scan skips."""
    spark = files.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(spark._jsparkSession.createDataset(paths, encoder).toDF(), spark)


def _file_metadata_columns() -> tuple[Column, Column]:
    """Return the ``path`` and ``landed_at`` columns for each row's source file."""
    landed_at = to_utc_ntz(F.col("_metadata.file_modification_time")).alias("landed_at")
    return _normalise_path("_metadata.file_path"), landed_at


def _is_kind(kind: str, name_column: str = "file_name") -> Column:
    return matches_glob(F.col(name_column), FILE_PATTERNS[kind])


def _normalise_path(uri_column: str) -> Column:
    """Normalise ``file:///a`` to ``file:/a``, since Spark uses both forms."""
    return F.replace(F.col(uri_column), F.lit(":///"), F.lit(":/")).alias("path")
