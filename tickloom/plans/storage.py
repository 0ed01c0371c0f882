"""Jobs that manage, query and audit stored tables."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, explode, lit, map_from_arrays

from tickloom.functions.text import readable_size
from tickloom.operators import inventory
from tickloom.operators.ranking import top_k
from tickloom.operators.trades import with_trade_date
from tickloom.plans.defaults import MONTH_START
from tickloom.schemas import BOOKS, STRING
from tickloom.sources import catalog, warehouse
from tickloom.sources.files import resolve_output_dir
from tickloom.sources.inputs import read_input
from tickloom.sources.json_records import write_json_records
from tickloom.sources.shards import compute_shard_id
from tickloom.sources.table import overwrite_table

SHARD_KEY = ("symbol", "long_timestamp")

DAILY_ACTIVITY = """
    SELECT symbol,
           date_from_unix_date(CAST(floor(unix_seconds(trade_time) / 86400) AS INT)) AS trade_date,
           count(*) AS row_count,
           count(DISTINCT agg_trade_id) AS distinct_trades,
           min(trade_time) AS first_time,
           max(trade_time) AS last_time
    FROM agg_trades
    WHERE endswith(symbol, :suffix) AND trade_time >= :since
    GROUP BY ALL
"""
DAILY_ACTIVITY_PARAMETERS = {"suffix": "USDT", "since": MONTH_START}


def sql_query(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = DAILY_ACTIVITY,
    parameters: Mapping[str, object] = DAILY_ACTIVITY_PARAMETERS,
) -> DataFrame:
    """Run SQL with named parameters over the market tables; defaults to daily trade counts."""
    return catalog.run_sql(spark, data_dir, statement, parameters)


def shard_assign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shards: int = 2,
) -> DataFrame:
    """Shard the book table by symbol and timestamp to avoid skew from hot symbols."""
    snapshots = read_input(spark, data_dir, "book_snapshots")
    sharded_df = snapshots.withColumn("shard", compute_shard_id(shards, *SHARD_KEY))
    written_df = overwrite_table(
        sharded_df, f"{resolve_output_dir(spark, output_dir)}/book_shards", "shard"
    )
    counts = written_df.groupBy(*SHARD_KEY, "shard").agg(count("*").alias("row_count"))
    return counts.select(*SHARD_KEY, "row_count", "shard")


def table_lifecycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Smoke-test the catalog by creating, loading, describing and dropping a scratch book table.

    Create and drop each run twice because deployments rely on both operations being
    idempotent.
    """
    database = f"cn_stock_{uuid.uuid4().hex}"
    table_name = f"{database}.book"
    location = f"{resolve_output_dir(spark, output_dir)}/{database}"

    def create_if_not_exists() -> None:
        catalog.create_database(spark, database, location)
        catalog.create_table(
            spark, table_name, BOOKS, f"{location}/book", ["book_date"]
        )

    create_if_not_exists()
    catalog.append_rows(
        read_input(spark, data_dir, "book_snapshots").select(BOOKS.names), table_name
    )
    create_if_not_exists()
    column_types = catalog.describe_table(spark, table_name)
    row_count = spark.table(table_name).count()
    catalog.drop_table(spark, table_name)
    catalog.drop_table(spark, table_name)
    exists_after_drop = spark.catalog.tableExists(table_name)
    spark.sql(f"DROP DATABASE {database}")

    type_map = map_from_arrays(
        lit(list(column_types)), lit(list(column_types.values()))
    )
    return spark.range(1).select(
        explode(type_map).alias("column_name", "data_type"),
        lit(row_count).cast("long").alias("row_count"),
        lit(exists_after_drop).alias("exists_after_drop"),
    )


def partition_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report rows, files, bytes and last modified time per book and trade table partition."""
    base_dir = resolve_output_dir(spark, output_dir)
    files = overwrite_table(
        _list_stored_files(spark, data_dir, base_dir), f"{base_dir}/file_inventory"
    )
    write_json_records(
        inventory.table_totals(files, "table_name"), f"{base_dir}/table_list"
    )
    return inventory.partition_totals(files)


def recent_parts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int = inventory.RECENT_FILES,
) -> DataFrame:
    """Return the most recently written data files of the book and trade tables."""
    files = _list_stored_files(spark, data_dir, resolve_output_dir(spark, output_dir))
    latest_files = top_k(
        files, [desc("modified_at"), "file_name", "table_name", "partition_id"], limit
    )
    return latest_files.withColumn("readable_size", readable_size(col("byte_count")))


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, row count and modification time range per table in ``storage_files``."""
    files = read_input(spark, data_dir, "storage_files")
    return inventory.table_totals(files, "database_name", "table_name")


def recent_files(
    spark: SparkSession, data_dir: str, *, limit: int = inventory.RECENT_FILES
) -> DataFrame:
    """Return the most recently modified files per database in ``storage_files``."""
    return inventory.most_recent_files(
        read_input(spark, data_dir, "storage_files"), limit
    )


def _list_stored_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """List the data files of the book and trade tables in ``folder``, seeding missing tables."""
    book_table = warehouse.book_table(spark, folder, read_from=STRING)
    book_table.seed(read_input(spark, data_dir, "book_snapshots"))
    trade_table = warehouse.trade_table(spark, folder)
    trade_table.seed(with_trade_date(read_input(spark, data_dir, "agg_trades")))
    book_files = inventory.list_data_files(book_table, "book")
    return book_files.unionByName(inventory.list_data_files(trade_table, "agg_trades"))
