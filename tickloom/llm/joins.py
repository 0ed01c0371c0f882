"""Skew-resistant joins and filters for data where one key holds a large share of the rows."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    when,
)

from tickloom.sources.reuse import (
    DEFAULT_BROADCAST_MAX_ROWS,
    BROADCAST_MAX_ROWS_KEY,
    materialize_to_parquet,
)

HOT_KEY_SAMPLE = 0.01
MAX_HOT_KEYS = 200_000
FILTER_WORDS = 2**19
LANES_PER_TASK = 16


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_bucket_count(rows: DataFrame, min_buckets: int) -> int:
    """Return the smallest multiple of the shuffle partition count greater than ``min_buckets``."""
    num_partitions = get_shuffle_partitions(rows)
    return (min_buckets // num_partitions + 1) * num_partitions


def group_by_bucket(rows: DataFrame, bucket_col: str, num_buckets: int) -> GroupedData:
    """Group by bucket id, assigning buckets to tasks round-robin for better balance than hashing."""
    num_tasks = max(get_shuffle_partitions(rows), num_buckets // LANES_PER_TASK)
    return rows.repartitionById(num_tasks, bucket_col).groupBy(bucket_col)


def can_broadcast(rows: DataFrame) -> bool:
    """Count the rows and return whether they are within the broadcast limit. Assumes narrow rows."""
    max_rows = int(
        rows.sparkSession.conf.get(
            BROADCAST_MAX_ROWS_KEY, str(DEFAULT_BROADCAST_MAX_ROWS)
        )
    )
    return rows.count() <= max_rows


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table that has one or a few rows per key.

    The lookup table is materialized first so that the join gets its own shuffles. Adaptive query
    execution only splits hot keys across tasks for such joins.
    """
    return rows.join(materialize_to_parquet(lookup_df), key, how)


def find_hot_keys(rows: DataFrame, key: str, least: int) -> DataFrame:
    """Return the keys with ``least`` or more rows and at least ``1 / MAX_HOT_KEYS`` of all rows."""
    key_counts = materialize_to_parquet(rows.groupBy(key).count())
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    return key_counts.filter(
        col("count") >= max(least, total_rows / MAX_HOT_KEYS)
    ).select(key)


def filter_duplicate_keys(rows: DataFrame, sample_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key occurs more than once, using a single shuffle.

    ``sample_df`` can be any small subset of ``rows`` and is used only to mitigate skew: its most
    frequent keys are known duplicates, so their rows are salted by partition id instead of being
    shuffled to one task.
    """
    hot_keys = find_hot_keys(sample_df, key, least=3).withColumn("_is_hot", lit(True))
    salt = when(col("_is_hot"), spark_partition_id())
    return (
        rows.join(broadcast(hot_keys), key, "left")
        .select(*rows.columns, salt.alias("_salt"))
        .withColumn("_rows", count("*").over(Window.partitionBy(key, "_salt")))
        .filter(col("_salt").isNotNull() | (col("_rows") > 1))
        .select(rows.columns)
    )


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose 64-bit hash key may be in ``keys_df``, without shuffling ``rows``.

    The Bloom filter is capped at ``FILTER_WORDS`` words. More keys do not grow it beyond that; they
    only let more false positives through to the downstream join.
    """

    def bit_mask(shift: int) -> Column:
        bit_index = shiftright(key, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    word_index = pmod(shiftright(key, 12), lit(FILTER_WORDS))
    mask = bit_mask(0).bitwiseOR(bit_mask(6))
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")
