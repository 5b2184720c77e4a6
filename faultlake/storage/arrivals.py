"""Streaming file source that reads each existing or newly arrived file once."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES_SETTING = "spark.faultlake.batchBytes"
_BATCH_BYTES_PER_CORE = 1024**3


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a reader that scales micro-batch size with the cluster and never skips old files."""
    default_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return spark.readStream.options(
        maxBytesPerTrigger=spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)),
        maxFileAge="36500d",
    )
