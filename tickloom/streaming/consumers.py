"""Consumers: decode the message log into the trade and book tables."""

import socket
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tickloom.operators.books import flatten_books
from tickloom.operators.logs import build_acks, filter_stream
from tickloom.operators.payloads import (
    filter_accepted,
    rejected,
    clear_accepted_payloads,
)
from tickloom.operators.trades import decode_trades
from tickloom.schemas import STOCK_STREAM, TRADE_STREAM
from tickloom.sources import warehouse
from tickloom.sources.reuse import cached
from tickloom.sources.table import Table
from tickloom.streaming.runner import LiveTable, QueryHandle, for_each_batch


def with_host_name(books: DataFrame, host_name: str | None = None) -> DataFrame:
    """Add a ``host_name`` column identifying the writer, by default the host that runs the job."""
    return books.withColumn(
        "host_name", lit(host_name or socket.gethostname() or "localhost")
    )


def start_trade_consumer(
    log: DataFrame, folder: str, follow: bool = False
) -> QueryHandle:
    """Stream valid trades from the log to the trade table, including late and duplicate ones."""
    table = warehouse.trade_table(log.sparkSession, folder)
    entries = filter_stream(log, TRADE_STREAM)
    return _start_consumer(
        "trade_consumer", entries, decode_trades, table, folder, follow
    )


def start_book_consumer(
    log: DataFrame,
    folder: str,
    follow: bool = False,
    host_name: str | None = None,
    zone: str = "UTC",
) -> QueryHandle:
    """Stream valid books from the log to the book table, including late and duplicate ones."""

    def decode(batch_df: DataFrame) -> DataFrame:
        return with_host_name(flatten_books(batch_df, zone), host_name)

    table = warehouse.book_table(log.sparkSession, folder)
    entries = filter_stream(log, STOCK_STREAM)
    return _start_consumer("book_consumer", entries, decode, table, folder, follow)


def start_dead_letter_stream(
    log: DataFrame, folder: str, follow: bool = False
) -> LiveTable:
    """Stream rejected trade and book entries to the dead-letter table, each with its reason."""
    table = warehouse.entry_quarantine_table(log.sparkSession, folder, "dead_letters")

    def write_dead_letters(batch_df: DataFrame, load: str) -> None:
        trades = decode_trades(filter_stream(batch_df, TRADE_STREAM)).select(
            table.schema.names
        )
        books = flatten_books(filter_stream(batch_df, STOCK_STREAM)).select(
            table.schema.names
        )
        table.append(rejected(trades.union(books)), load)

    checkpoint_path = f"{folder}/checkpoints/dead_letters"
    return LiveTable(
        table.read, for_each_batch(log, write_dead_letters, checkpoint_path, follow)
    )


def _start_consumer(
    name: str,
    entries: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    table: Table,
    folder: str,
    follow: bool,
) -> QueryHandle:
    quarantine_table = warehouse.entry_quarantine_table(table.spark, folder, name)
    ack_table = warehouse.ack_table(table.spark, folder)

    def process_batch(batch_df: DataFrame, load: str) -> None:
        with cached(clear_accepted_payloads(decode(batch_df))) as decoded_df:
            table.append(filter_accepted(decoded_df), load)
            quarantine_table.append(rejected(decoded_df), load)
            # Write acks last, so that no entry is acknowledged before its row is stored.
            ack_table.append(build_acks(filter_accepted(decoded_df), name), load)

    return for_each_batch(
        entries, process_batch, f"{folder}/checkpoints/{name}", follow
    )
