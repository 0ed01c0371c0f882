"""The 24-hour volume leaderboard, updated incrementally from the trade stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis

from tickloom.functions.times import DAY_MS, MINUTE_MS, period_start_ms
from tickloom.operators.bars import (
    ORDERING_COLUMNS,
    PRICE_COLUMNS,
    with_bar_columns,
    bar_aggregates,
)
from tickloom.operators.tickers import (
    BOARD_SIZE,
    QUOTE_ASSET,
    exact_value_total,
    quoted_in,
    top_by_exact_value,
    with_exact_value,
)
from tickloom.operators.trades import has_valid_price_and_quantity, traded_between
from tickloom.schemas import TRADE_KEY
from tickloom.sources.table import Table
from tickloom.streaming.counted import DeduplicationStore, time_range_aggs
from tickloom.streaming.merged import MergeOnReadTable, build_clock_update
from tickloom.streaming.runner import LiveTable, for_each_batch


def start_leaderboard_stream(
    trades: DataFrame,
    path: str,
    quote_asset: str = QUOTE_ASSET,
    size: int = BOARD_SIZE,
    follow: bool = False,
) -> LiveTable:
    """Rank the top symbols over a sliding 24-hour window ending with the latest trade's minute.

    Each batch appends one partial aggregate per symbol and minute. Parts entirely outside the
    window are expired, and trades older than the window are filtered out before the shuffle.
    """
    spark = trades.sparkSession
    minute_end = (period_start_ms("trade_time", MINUTE_MS) + MINUTE_MS).alias("end_ms")

    def to_partial_minute_bars(deduplicated_df: DataFrame) -> DataFrame:
        trade_bars_df = with_exact_value(with_bar_columns(deduplicated_df))
        return trade_bars_df.select(
            "symbol", minute_end, *PRICE_COLUMNS, *ORDERING_COLUMNS, "exact_value"
        )

    eligible_df = (
        quoted_in(trades, quote_asset)
        .filter(has_valid_price_and_quantity())
        .drop("event_type", "event_time")
    )
    partials_table = Table(
        spark, f"{path}/_minutes", to_partial_minute_bars(eligible_df).schema
    )
    minutes_table = MergeOnReadTable(
        partials_table, lambda partial_df: _totals(partial_df, "symbol", "end_ms")
    )
    leaderboard_table = Table(
        spark, path, _build_leaderboard(partials_table.read(), 0, size).schema
    )
    dedup_store = DeduplicationStore(
        trades, f"{path}/_counted", TRADE_KEY, "trade_time"
    )

    def process_batch(batch_df: DataFrame, load: str) -> None:
        batch_end_ms, *time_range = batch_df.agg(
            F.max(minute_end), *time_range_aggs("trade_time")
        ).first()
        if batch_end_ms is None:
            return
        clock_update = build_clock_update(partials_table, batch_end_ms)
        start_ms = clock_update["clock_ms"] - DAY_MS
        end_ms = clock_update["clock_ms"]
        with dedup_store.counting(
            batch_df.filter(traded_between(start_ms, end_ms)), time_range, load
        ) as new_df:
            minutes_table.add(
                to_partial_minute_bars(new_df),
                load,
                high=batch_end_ms,
                notes=clock_update,
            )
        partials_table.forget(lambda part: part.high <= start_ms)
        dedup_store.forget_days_before(start_ms)
        in_window_df = partials_table.read().filter(col("end_ms") > start_ms)
        leaderboard_table.replace(_build_leaderboard(in_window_df, end_ms, size), load)

    return LiveTable(
        leaderboard_table.read,
        for_each_batch(eligible_df, process_batch, f"{path}/_checkpoint", follow),
    )


def _totals(partial_df: DataFrame, *keys: str) -> DataFrame:
    return partial_df.groupBy(*keys).agg(
        *bar_aggregates(partial_df), exact_value_total()
    )


def _build_leaderboard(minute_bars: DataFrame, end_ms: int, size: int) -> DataFrame:
    return top_by_exact_value(_totals(minute_bars, "symbol"), size).select(
        "rank",
        "symbol",
        col("close").alias("last_price"),
        "open",
        "high",
        "low",
        "amt",
        timestamp_millis(lit(end_ms)).alias("window_end"),
    )
