"""Helpers to repartition, cache, checkpoint and broadcast DataFrames that tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickloom.sources.files import resolve_output_dir, get_shared_dir

BROADCAST_MAX_ROWS_KEY = "spark.tickloom.broadcastRows"
DEFAULT_BROADCAST_MAX_ROWS = 500_000

MIN_SPLIT_BYTES = 4 * 2**20
MIN_BYTES_PER_TASK = 128 * 2**10
MAX_BYTES_PER_TASK = 8 * 2**20
SORT_TASKS_PER_PARTITION = 4


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is the total size of its files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across idle cores before expensive per-row work.

    Spark creates one scan task per few megabytes of compressed data, which takes seconds to parse.
    Streaming inputs and inputs that already use most cores are not shuffled.
    """
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    num_tasks = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_tasks)
        if num_tasks > 2 * (size_bytes // MIN_SPLIT_BYTES + 1)
        else rows
    )


def estimate_sort_tasks(rows: DataFrame) -> int:
    """Estimate the task count for stored data that expands several times over before a sort.

    Spark sizes tasks by the bytes they fetch, which would leave each with too much data to sort.
    """
    size_bytes = estimate_size_bytes(rows)
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    baseline_tasks = min(
        SORT_TASKS_PER_PARTITION * shuffle_partitions, size_bytes // MIN_BYTES_PER_TASK
    )
    return max(baseline_tasks, size_bytes // MAX_BYTES_PER_TASK + 1)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, preserving row order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back.

    This has more startup overhead than a checkpoint, but large data reads back several times
    faster, and downstream steps benefit from column pruning.
    """
    path = resolve_output_dir(rows.sparkSession, None)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame while several writes reuse it. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow join side and broadcast it if its row count is within the limit.

    Without a hint, Spark would shuffle the large side before learning this side's size. Above the
    limit, the join falls back to sort-merge, where adaptive query execution handles skewed keys.
    """
    max_rows = int(
        df.sparkSession.conf.get(
            BROADCAST_MAX_ROWS_KEY, str(DEFAULT_BROADCAST_MAX_ROWS)
        )
    )
    df = materialize(df)
    return broadcast(df) if df.count() <= max_rows else df.hint("merge")
