"""Materialize intermediate results on shared storage so they survive executor loss.

Each application writes to its own directory under ``spark.checkpoint.dir``. This module creates
the directory and deletes it when the application exits.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faultlake.errors import SettingsError
from faultlake.storage.folders import TemporaryFolder, unique_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_path:
        return configured_path
    if not sc.master.startswith("local"):
        raise SettingsError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    if parent not in _application_folders:
        folder = TemporaryFolder(spark, parent, "faultlake")
        folder.remove_at_exit()
        _application_folders[parent] = folder.path
    return _application_folders[parent]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up with the enclosing scope or else at application exit."""
    return unique_path(_scope_folder.get() or _get_application_folder(spark), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete this scope's scratch data on exit, so long-running jobs do not accumulate it.

    Yields a function that writes a snapshot to the parent scope, where it survives the cleanup.
    """
    parent_path = _scope_folder.get() or _get_application_folder(spark)
    folder = TemporaryFolder(spark, _get_application_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield lambda rows: _written(rows, spark, unique_path(parent_path, "rows"))
    finally:
        _scope_folder.reset(token)
        folder.remove()


def snapshot_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Snapshot the result of ``build`` and delete its intermediate scratch data."""
    with scratch_scope(spark) as snapshot_to_parent:
        return snapshot_to_parent(build())


def snapshot(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` to Parquet and return a DataFrame backed by the files.

    The result has no lineage, is isolated from changes to its source tables, supports column
    pruning, and gives the planner accurate size statistics. Pass ``spark`` to move the rows out of
    a streaming query's session, where adaptive query execution may be disabled.
    """
    spark = spark or rows.sparkSession
    return _written(rows, spark, scratch_path(spark, "rows"))


def _written(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    # Disabling dictionary encoding speeds up the write and keeps file size closer to data size.
    rows.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def measured_snapshot(
    rows: DataFrame, *measures: Column, spark: SparkSession | None = None
) -> tuple:
    """Return a :func:`snapshot` followed by each aggregate's value, computed in the same pass."""
    observation = Observation()
    aliased_measures = (
        measure.alias(f"measure_{i}") for i, measure in enumerate(measures)
    )
    return (
        snapshot(rows.observe(observation, *aliased_measures), spark),
        *observation.get.values(),
    )


def snapshot_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return a :func:`snapshot` and its row count."""
    return measured_snapshot(rows, F.count("*"))
