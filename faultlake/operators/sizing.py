"""Size-based broadcast and partitioning decisions that do not trigger a Spark job."""

from pyspark.sql import DataFrame

# Spark's minimum file split is about 4 MB. Text parsing justifies a task for far less input, and
# below 2 MB per core more than half of the cores would be idle.
_MIN_BYTES_PER_TASK = 256 * 1024
_BYTES_PER_CORE = 2 * 1024 * 1024
# Below this many narrow rows, task and file overhead outweighs the cost of processing them.
_ROWS_PER_TASK = 50_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, based on file sizes before filtering."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(df: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether Spark would broadcast ``df`` automatically."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across cores before costly per-row work; leave a large one as is."""
    if df.isStreaming:
        return df
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_cores * _BYTES_PER_CORE
        else df
    )


def limit_partitions(df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce a narrow aggregate based on a known upper bound on its row count."""
    return df.coalesce(max_rows // _ROWS_PER_TASK + 1)
