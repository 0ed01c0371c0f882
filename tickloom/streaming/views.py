"""Streaming materialized views, maintained by merging each micro-batch into the existing table.

Every merge is associative and commutative, so results do not depend on arrival order or batch
boundaries, and late data is never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    timestamp_millis,
    unix_millis,
)

from tickloom.functions.numbers import is_finite
from tickloom.functions.times import MINUTE_MS, period_start_ms, utc_date
from tickloom.operators.books import current_books, flatten_books, latest_books
from tickloom.operators.futures import final_klines, kline_updates
from tickloom.operators.logs import filter_stream
from tickloom.operators.payloads import filter_accepted
from tickloom.operators.trades import latest_per_symbol
from tickloom.schemas import BOOKS, LEVEL_COLUMNS, STOCK_STREAM
from tickloom.sources.table import Table
from tickloom.streaming.merged import MergeOnReadTable
from tickloom.streaming.runner import LiveTable, for_each_batch


def start_latest_trades_stream(
    trades: DataFrame, path: str, limit: int, follow: bool = False
) -> LiveTable:
    """Maintain the latest ``limit`` trades for each symbol."""
    return _start_top_n_stream(
        trades, lambda df: latest_per_symbol(df, limit), path, follow
    )


def start_current_books_stream(
    log: DataFrame, path: str, follow: bool = False
) -> LiveTable:
    """Maintain the latest valid order book for each stock in the log."""
    books_df = filter_accepted(flatten_books(filter_stream(log, STOCK_STREAM)))
    columns = ["symbol", "long_timestamp", "id_ms", "id_seq", *LEVEL_COLUMNS]
    return _start_top_n_stream(books_df.select(columns), current_books, path, follow)


def start_latest_books_stream(
    log: DataFrame, path: str, limit: int, follow: bool = False
) -> LiveTable:
    """Maintain the latest ``limit`` valid order books in the log, across all stocks."""
    books_df = filter_accepted(flatten_books(filter_stream(log, STOCK_STREAM)))
    columns = [name for name in BOOKS.names if name != "host_name"]
    return _start_top_n_stream(
        books_df.select(columns), lambda df: latest_books(df, limit), path, follow
    )


def start_exchange_bars_stream(
    frames: DataFrame, path: str, follow: bool = False
) -> LiveTable:
    """Maintain the exchange-reported bars, deduplicated to the final kline update for each bar."""
    updates_df = kline_updates(frames)
    table = Table(
        frames.sparkSession,
        path,
        updates_df.schema,
        "bar_date",
        ["symbol", "bar_start"],
    )
    bars_table = MergeOnReadTable(table, final_klines)
    return LiveTable(
        bars_table.read,
        for_each_batch(updates_df, bars_table.add, f"{path}/_checkpoint", follow),
    )


def start_window_statistics_stream(
    trades: DataFrame, path: str, minutes: int, follow: bool = False
) -> LiveTable:
    """Maintain per-symbol trade statistics over ``minutes``-long windows that slide every minute."""
    price = col("price")
    quantity = col("quantity")
    minute_start_ms = period_start_ms("trade_time", MINUTE_MS)
    partial_aggs_df = trades.filter(is_finite(price) & is_finite(quantity)).select(
        "symbol",
        timestamp_millis(minute_start_ms + MINUTE_MS).alias("window_end"),
        price.alias("price_sum"),
        quantity.alias("volume"),
        lit(1).alias("trade_count"),
        price.alias("low_price"),
        price.alias("high_price"),
    )
    schema = _merge_windows(partial_aggs_df).schema
    table = Table(
        trades.sparkSession, path, schema, "window_date", ["symbol", "window_end"]
    )
    windows_table = MergeOnReadTable(table, _merge_windows)

    def upsert_windows(batch_df: DataFrame, load_id: str) -> None:
        # Pre-aggregate by minute to avoid exploding every trade into each overlapping window.
        first_end_ms = unix_millis("window_end")
        window_ends = [
            timestamp_millis(first_end_ms + offset * MINUTE_MS)
            for offset in range(minutes)
        ]
        windows_table.add(
            _merge_windows(batch_df).withColumn(
                "window_end", explode(array(*window_ends))
            ),
            load_id,
        )

    return LiveTable(
        windows_table.read,
        for_each_batch(partial_aggs_df, upsert_windows, f"{path}/_checkpoint", follow),
    )


def _merge_windows(parts: DataFrame) -> DataFrame:
    merged_df = parts.groupBy("symbol", "window_end").agg(
        (F.sum("price_sum") / F.sum("trade_count")).alias("avg_price"),
        *[F.sum(name).alias(name) for name in ("volume", "trade_count")],
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
        F.sum("price_sum").alias("price_sum"),
    )
    return merged_df.withColumn("window_date", utc_date("window_end"))


def _start_top_n_stream(
    stream: DataFrame,
    select_top_n: Callable[[DataFrame], DataFrame],
    path: str,
    follow: bool,
) -> LiveTable:
    """Incrementally maintain the result of ``select_top_n`` over all rows seen so far.

    ``select_top_n`` must be computable from just its previous result and the new micro-batch.
    """
    table = Table(stream.sparkSession, path, select_top_n(stream).schema)

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        table.rewrite(
            lambda existing_df: select_top_n(
                existing_df.select(batch_df.columns).union(batch_df)
            ),
            load=load_id,
        )

    return LiveTable(
        table.read, for_each_batch(stream, merge_batch, f"{path}/_checkpoint", follow)
    )
