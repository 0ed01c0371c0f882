"""Paths, schemas and partitioning of the warehouse tables that several jobs share."""

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType

from tickloom import schemas
from tickloom.schemas import schema
from tickloom.sources.message_log import MessageLog
from tickloom.sources.table import Table


def trade_table(spark: SparkSession, folder: str, **extra: DataType) -> Table:
    """Return the trade table, partitioned by UTC date and sorted for data skipping by symbol."""
    table_schema = schema(schemas.TRADES, **extra, trade_date=schemas.DATE)
    sort_cols = ["symbol", "trade_time", "agg_trade_id"]
    return Table(spark, f"{folder}/agg_trades", table_schema, "trade_date", sort_cols)


def book_table(spark: SparkSession, folder: str, **extra: DataType) -> Table:
    """Return the five-level order book table, partitioned by date and sorted by time and symbol."""
    table_schema = schema(schemas.BOOKS, **extra)
    sort_cols = ["date_time_str", "symbol"]
    return Table(
        spark, f"{folder}/book_snapshots", table_schema, "book_date", sort_cols
    )


def log_table(spark: SparkSession, folder: str) -> MessageLog:
    """Return the message log. Entries store their frame id so that no frame is appended twice."""
    table_schema = schema(schemas.LOG, frame_id=schemas.LONG, segment=schemas.STRING)
    return MessageLog(
        spark, f"{folder}/stream_log", table_schema, "segment", ["id_ms", "id_seq"]
    )


def ack_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of acknowledgements for log entries that consumers have stored."""
    return Table(spark, f"{folder}/log_acks", schemas.ACKS)


def user_table(spark: SparkSession, folder: str) -> Table:
    """Return the user table. ``is_new`` marks users created from signup requests."""
    return Table(
        spark, f"{folder}/app_users", schema(schemas.USERS, is_new=schemas.BOOLEAN)
    )


def rejected_signups_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of rejected signup requests and their rejection reasons."""
    table_schema = schema(
        request_id=schemas.LONG, username=schemas.STRING, reason=schemas.STRING
    )
    return Table(spark, f"{folder}/refused_signups", table_schema)


def frame_quarantine_table(spark: SparkSession, folder: str, name: str) -> Table:
    """Return a job's quarantine table of rejected frames, stored in full with a reason."""
    table_schema = schema(schemas.FRAMES, reason=schemas.STRING)
    return Table(spark, f"{folder}/quarantine/{name}", table_schema)


def entry_quarantine_table(spark: SparkSession, folder: str, name: str) -> Table:
    """Return a job's quarantine table of rejected log entries, stored in full with a reason."""
    return Table(
        spark, f"{folder}/quarantine/{name}", schema(schemas.LOG, reason=schemas.STRING)
    )
