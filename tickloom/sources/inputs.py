"""Read the market tables in a directory by name, in batch or streaming mode.

A table called ``name`` is resolved in this order:

* ``name.parquet``, a Parquet file or directory;
* ``name.jsonl``, a JSON Lines file or directory;
* ``name``, a warehouse table written by another job, which lets jobs be chained;
* for batch reads of ticker polls, ``ticker_polls.json``, a directory of saved exchange responses.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from tickloom import schemas
from tickloom.functions.times import epoch_ms_to_date, epoch_ms
from tickloom.schemas import INPUT_SCHEMAS
from tickloom.sources import files, warehouse
from tickloom.sources.table import Table
from tickloom.sources.ticker_files import read_ticker_files

MAX_BYTES_PER_TRIGGER = 16 * 2**30

# By default a file stream silently skips files more than a week older than its latest file.
MAX_FILE_AGE = "36500d"

FORMATS_BY_EXTENSION = {"parquet": "parquet", "jsonl": "json"}

WAREHOUSE_TABLES = {
    "agg_trades": warehouse.trade_table,
    "book_snapshots": lambda *args: warehouse.book_table(
        *args, read_from=schemas.STRING
    ),
    "stream_log": warehouse.log_table,
    "log_acks": warehouse.ack_table,
    "app_users": warehouse.user_table,
}


def read_input(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read a table with its declared schema. A missing table raises, or is empty if ``optional``."""
    return _read_with_partition_columns(spark, data_dir, name, optional).select(
        INPUT_SCHEMAS[name].names
    )


def read_trades_since(spark: SparkSession, data_dir: str, since: datetime) -> DataFrame:
    """Read trades, pruning any date partitions before ``since``. Earlier trades may still appear."""
    trades_df = _read_with_partition_columns(spark, data_dir, "agg_trades")
    if "trade_date" in trades_df.columns:
        trades_df = trades_df.filter(
            col("trade_date") >= epoch_ms_to_date(epoch_ms(since))
        )
    return trades_df.select(schemas.TRADES.names)


def read_latest_partitions(
    spark: SparkSession,
    data_dir: str,
    name: str,
    limit: int,
    predicate: Column | None = None,
) -> DataFrame:
    """Read enough of the latest date partitions to contain ``limit`` rows matching ``predicate``.

    Partitions are scanned newest first, doubling the batch size each time. The full table is
    returned if it has too few matching rows or is not partitioned by date.
    """
    table = (
        None
        if _find_raw_files(spark, data_dir, name)
        else _find_warehouse_table(spark, data_dir, name)
    )
    if not table:
        return read_input(spark, data_dir, name)
    partitions = sorted(table.partitions(), reverse=True)
    num_scanned = match_count = 0
    while num_scanned < len(partitions) and match_count < limit:
        batch_df = table.read(partitions[num_scanned : 2 * num_scanned + 1])
        match_count += (
            (batch_df if predicate is None else batch_df.filter(predicate))
            .limit(limit)
            .count()
        )
        num_scanned = 2 * num_scanned + 1
    df = _conform_to_input_schema(table.read(partitions[:num_scanned]), name)
    if num_scanned < len(partitions):
        df = df.filter(col(table.partition_by) > partitions[num_scanned])
    return df.select(INPUT_SCHEMAS[name].names)


def stream_input(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream a table oldest first, with batches capped by ``max_files`` or ``MAX_BYTES_PER_TRIGGER``."""
    if raw_source := _find_raw_files(spark, data_dir, name):
        path, file_format = raw_source
        if files.is_file(spark, path):
            # A file stream requires a directory or a glob, so match a single file with a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = spark.readStream.options(**_stream_options(max_files), timeZone="UTC")
        return reader.load(path, file_format, INPUT_SCHEMAS[name]).select(
            INPUT_SCHEMAS[name].names
        )
    if table := _find_warehouse_table(spark, data_dir, name):
        return _conform_to_input_schema(stream_table(table, max_files), name).select(
            INPUT_SCHEMAS[name].names
        )
    raise FileNotFoundError(f"no table {name} in {data_dir}")


def stream_table(table: Table, max_files: int | None = None) -> DataFrame:
    """Stream past and future appends to a warehouse table, batched as in ``stream_input``."""
    return table.stream(**_stream_options(max_files))


def _stream_options(max_files: int | None) -> dict[str, object]:
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": MAX_BYTES_PER_TRIGGER}
    )
    return rate_limit | {"maxFileAge": MAX_FILE_AGE}


def _conform_to_input_schema(df: DataFrame, name: str) -> DataFrame:
    if name == "book_snapshots":
        # A snapshot with no source shard is attributed to the host that wrote it.
        return df.withColumn("read_from", coalesce("read_from", "host_name"))
    return df


def _read_with_partition_columns(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    if raw_source := _find_raw_files(spark, data_dir, name):
        return spark.read.load(*raw_source, schema=INPUT_SCHEMAS[name], timeZone="UTC")
    if table := _find_warehouse_table(spark, data_dir, name):
        return _conform_to_input_schema(table.read(), name)
    if name == "ticker_polls" and files.exists(spark, f"{data_dir}/{name}.json"):
        return read_ticker_files(spark, f"{data_dir}/{name}.json")
    if optional:
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet()
    raise FileNotFoundError(f"no table {name} in {data_dir}")


def _find_raw_files(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[str, str] | None:
    for extension, file_format in FORMATS_BY_EXTENSION.items():
        path = f"{data_dir}/{name}.{extension}"
        if files.exists(spark, path):
            return path, file_format
    return None


def _find_warehouse_table(
    spark: SparkSession, data_dir: str, name: str
) -> Table | None:
    if name in WAREHOUSE_TABLES and files.exists(spark, f"{data_dir}/{name}/_staging"):
        return WAREHOUSE_TABLES[name](spark, data_dir)
    return None
