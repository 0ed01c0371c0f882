"""Sharded tables: each shard is a plain Parquet directory with the same schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tickloom.sources import files
from tickloom.sources.table import Table


def compute_shard_id(num_shards: int, *key_columns: str) -> Column:
    """Hash the key columns to a deterministic shard id from 0 to ``num_shards - 1``."""
    if num_shards < 1:
        raise ValueError("there has to be at least one shard")
    return pmod(xxhash64(*key_columns), lit(num_shards)).cast("int")


def write_shards(df: DataFrame, path: str, shard_column: str) -> dict[str, str]:
    """Write one table per value of ``shard_column`` in a single pass, omitting that column.

    Returns a mapping of shard name to directory.
    """
    table = Table(df.sparkSession, path, df.schema, shard_column)
    table.replace(df)
    return {name: paths[0] for name, paths in table.partitions().items()}


def read_shards(
    spark: SparkSession, shard_paths: Mapping[str, str], schema: StructType
) -> DataFrame:
    """Union all shards, keeping duplicates, with the source shard's name in ``read_from``.

    Columns are matched by name. A missing shard or a mismatch with ``schema`` raises an error,
    because a report over a subset of shards would be silently incorrect.
    """
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    shard_dfs = []
    for name, path in shard_paths.items():
        if not files.exists(spark, path):
            raise FileNotFoundError(f"shard {name} is missing from {path}")
        shard_df = spark.read.parquet(path)
        if mismatched_columns := sorted(
            set(shard_df.dtypes) ^ set(expected_types.items())
        ):
            raise ValueError(
                f"shard {name} has other columns than expected: {mismatched_columns}"
            )
        shard_dfs.append(shard_df.select(*schema.names, lit(name).alias("read_from")))
    if not shard_dfs:
        return spark.createDataFrame([], schema).withColumn("read_from", lit(""))
    return reduce(DataFrame.unionByName, shard_dfs)
