"""Live price bars from the trade stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis, when

from tickloom.functions.numbers import floor_to_multiple
from tickloom.functions.times import MINUTE_MS, utc_date
from tickloom.operators.bars import with_bar_columns, get_interval_grid, merge_bars
from tickloom.operators.trades import has_valid_price_and_quantity
from tickloom.schemas import TRADE_KEY, TRADES
from tickloom.sources.table import Table
from tickloom.streaming.counted import DeduplicationStore, time_range_aggs
from tickloom.streaming.merged import MergeOnReadTable, build_clock_update, clock_ms
from tickloom.streaming.runner import LiveTable, for_each_batch

GRACE_PERIOD_MS = MINUTE_MS


def start_bars_stream(
    trades: DataFrame,
    path: str,
    late_path: str,
    interval: str = "1m",
    grace_ms: int = GRACE_PERIOD_MS,
    follow: bool = False,
) -> LiveTable:
    """Stream open and closed fixed-interval bars to ``path``, and late trades to ``late_path``.

    A bar closes ``grace_ms`` after its end, in exchange time. Lateness is determined by each
    trade's own ``event_time``; with a watermark it would depend on micro-batch boundaries. Every
    valid trade is therefore either aggregated or routed to the late table, and as long as trades
    arrive in event-time order, a closed bar never changes.
    """
    spark = trades.sparkSession
    interval_ms, origin_ms = get_interval_grid(interval)
    start_ms = (
        floor_to_multiple(unix_millis("trade_time") - origin_ms, interval_ms)
        + origin_ms
    )
    bucketed_df = trades.withColumn("bar_start", timestamp_millis(start_ms))
    end_ms = unix_millis("bar_start") + interval_ms
    is_late = unix_millis("event_time") >= end_ms + grace_ms

    def merge_partial_bars(partial_df: DataFrame) -> DataFrame:
        return merge_bars(partial_df, "bar_start").withColumn(
            "bar_date", utc_date("bar_start")
        )

    table = Table(
        spark,
        path,
        merge_partial_bars(with_bar_columns(bucketed_df)).schema,
        "bar_date",
        ["symbol", "bar_start"],
    )
    bars_table = MergeOnReadTable(table, merge_partial_bars)
    late_table = Table(spark, late_path, TRADES)
    dedup_store = DeduplicationStore(
        trades, f"{path}/_counted", TRADE_KEY, "trade_time"
    )

    def process_batch(batch_df: DataFrame, load: str) -> None:
        is_eligible = has_valid_price_and_quantity() & ~is_late
        max_event_ms, *time_range = batch_df.agg(
            F.max(unix_millis("event_time")),
            *time_range_aggs(when(is_eligible, col("trade_time"))),
        ).first()
        late_table.append(
            batch_df.filter(has_valid_price_and_quantity() & is_late), load
        )
        on_time_df = batch_df.filter(is_eligible).drop("event_type", "event_time")
        with dedup_store.counting(on_time_df, time_range, load) as new_df:
            bars_table.add(
                with_bar_columns(new_df),
                load,
                notes=build_clock_update(table, max_event_ms),
            )

    def read_bars() -> DataFrame:
        is_closed = end_ms + grace_ms <= lit(clock_ms(table))
        bar_end = timestamp_millis(end_ms)
        return bars_table.read().withColumns(
            {"bar_end": bar_end, "is_closed": is_closed}
        )

    return LiveTable(
        read_bars,
        for_each_batch(bucketed_df, process_batch, f"{path}/_checkpoint", follow),
    )
