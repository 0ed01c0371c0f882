"""Top-k selection and pagination without a global sort or shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, row_number, spark_partition_id, when

from tickloom.sources.reuse import MIN_SPLIT_BYTES, estimate_size_bytes

PAGE_SIZE = 20
SALT_BUCKETS = 64


def top_k(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows, with a 1-based ``rank_col`` as the first column."""
    rank = row_number().over(Window.orderBy(*order_cols))
    return df.orderBy(*order_cols).limit(limit).select(rank.alias(rank_col), "*")


def top_k_per_small_group(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1, for groups of bounded size."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1, for groups of any size.

    Spark applies the limit within each task before the shuffle, but a skewed group would still
    receive that many rows from every scan task. Rows are therefore salted by partition id and
    ranked per salt first, so the final stage sees at most ``SALT_BUCKETS * limit`` rows per group.
    """
    salted_df = df.withColumn("_lane", spark_partition_id() % SALT_BUCKETS)
    candidates = top_k_per_small_group(
        salted_df, [*keys, "_lane"], order_cols, limit, rank_col
    )
    return top_k_per_small_group(
        candidates.drop("_lane", rank_col), keys, order_cols, limit, rank_col
    )


def filter_latest_candidates(df: DataFrame, time_col: str, limit: int) -> DataFrame:
    """Return rows whose ``time_col`` is among the ``limit`` latest, as candidates for ``top_k``.

    Only that column is scanned in full. The resulting lower bound lets the main scan skip older
    data. A table of only a split or two is returned unfiltered, since reading it twice would cost
    more.
    """
    if estimate_size_bytes(df) < 2 * MIN_SPLIT_BYTES:
        return df
    lower_bound = (
        df.select(time_col).orderBy(desc(time_col)).limit(limit).agg(F.min(time_col))
    )
    return df.filter(col(time_col) >= lower_bound.scalar())


def latest_period_bounds(
    df: DataFrame, keys: Sequence[str], period: Column, limit: int
) -> DataFrame:
    """Return each group's row count and the range of periods covering its latest ``limit`` rows.

    The count is ``group_rows``, and the range runs from ``reach`` to ``last_period``. Only
    per-period counts are used, so older rows never have to be sorted.
    """
    counts = df.groupBy(*keys, period.alias("period")).count()
    latest_first_window = Window.partitionBy(*keys).orderBy(desc("period"))
    return (
        counts.withColumn(
            "newer", F.sum("count").over(latest_first_window) - col("count")
        )
        .groupBy(*keys)
        .agg(
            F.min(when(col("newer") <= limit, col("period"))).alias("reach"),
            F.max("period").alias("last_period"),
            F.sum("count").alias("group_rows"),
        )
    )


def with_pagination(
    ranked_df: DataFrame, keys: Sequence[str], rank_col: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Add ``page`` and ``total_pages`` to top-k results that are ranked from 1 per ``keys``."""
    paged_df = ranked_df.withColumn("page", ceil(col(rank_col) / page_size).cast("int"))
    return paged_df.withColumn(
        "total_pages", F.max("page").over(Window.partitionBy(*keys))
    )


def filter_page(paged_df: DataFrame, page: int | None) -> DataFrame:
    """One page of each list, counted from 1, or every page for ``None``."""
    if page is None:
        return paged_df
    if page < 1:
        raise ValueError("pages are counted from 1")
    return paged_df.filter(col("page") == page)
