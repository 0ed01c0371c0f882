"""Storage reports: per-file statistics, table sizes and recently modified files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from tickloom.functions.text import readable_size
from tickloom.operators.ranking import top_k_per_group
from tickloom.sources.table import Table

RECENT_FILES = 5


def list_data_files(table: Table, table_name: str) -> DataFrame:
    """Return one row per data file of a partitioned table. Counting rows reads no column data."""
    return (
        table.read_with_files()
        .groupBy(
            "file.file_path",
            col(table.partition_by).cast("string").alias("partition_id"),
            "file.file_name",
            col("file.file_size").alias("byte_count"),
            col("file.file_modification_time").alias("modified_at"),
        )
        .agg(count("*").alias("row_count"))
        .select(
            lit(table_name).alias("table_name"),
            "partition_id",
            "file_name",
            "row_count",
            "byte_count",
            "modified_at",
        )
    )


def partition_totals(files: DataFrame) -> DataFrame:
    """Aggregate row, file and byte counts and the last modification time per partition."""
    return files.groupBy("table_name", "partition_id").agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("file_count"),
        F.sum("byte_count").alias("byte_count"),
        F.max("modified_at").alias("modified_at"),
    )


def table_totals(files: DataFrame, *keys: str) -> DataFrame:
    """Aggregate size, row count and the range of modification times, grouped by ``keys``."""
    totals = files.groupBy(*keys).agg(
        F.sum("byte_count").alias("total_bytes"),
        F.sum("row_count").alias("total_rows"),
        F.min("modified_at").alias("min_mod_time"),
        F.max("modified_at").alias("max_mod_time"),
    )
    size = readable_size(col("total_bytes")).alias("readable_size")
    return totals.select(*keys, size, *totals.columns[len(keys) :])


def most_recent_files(files: DataFrame, limit: int = RECENT_FILES) -> DataFrame:
    """Return the most recently modified files in each database."""
    order_cols = [desc("modified_at"), "file_name", "table_name", "server_name"]
    return top_k_per_group(files, ["database_name"], order_cols, limit).select(
        "database_name",
        "position",
        "table_name",
        "partition_id",
        "file_name",
        "server_name",
        readable_size(col("byte_count")).alias("readable_size"),
        "row_count",
        "modified_at",
    )
