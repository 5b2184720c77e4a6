"""Compact the small files that repeated loads leave in a readings table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.clock import month_of
from faultlake.functions.messages import is_error
from faultlake.storage.parquet import TARGET_FILE_BYTES, ParquetTable


def compact_readings(
    table: ParquetTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a table partitioned by month and return row and file statistics for each month."""
    file_counts_before = table.file_counts()
    table.compact(target_bytes)
    partition_col = (
        F.expr(table.definition.layout.expression).cast("string").alias("folder")
    )
    monthly_stats = (
        table.read()
        .groupBy(month_of("ts_utc").alias("month_start"), partition_col)
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(is_error()).alias("errors"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
    for name, counts in (
        ("files_before", file_counts_before),
        ("files_after", table.file_counts()),
    ):
        entries = (
            F.lit(item)
            for partition, (file_count, _) in counts.items()
            for item in (partition, file_count)
        )
        counts_by_partition = F.create_map(*entries).cast("map<string, bigint>")
        monthly_stats = monthly_stats.withColumn(
            name, counts_by_partition[F.col("folder")]
        )
    return monthly_stats.drop("folder")
