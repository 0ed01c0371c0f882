"""Analyses across the event types of the captured futures feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    max_by,
    struct,
    timestamp_millis,
    try_divide,
    unix_micros,
    unix_millis,
    when,
)

from tickloom.functions.numbers import FIXED_POINT_SCALE, to_units
from tickloom.functions.times import MINUTE_MS, utc_date
from tickloom.operators.bars import PRICE_COLUMNS, VOLUME_COLUMNS
from tickloom.operators.event_fields import (
    BOOK_TICKER,
    KLINE,
    LIQUIDATION,
    MARK_PRICE,
    TRADE,
)
from tickloom.operators.events import decode_valid_events
from tickloom.operators.sequences import trailing_totals, with_preceding_aggregates
from tickloom.operators.trades import captured_trades
from tickloom.sources.reuse import materialize, materialize_to_parquet

KLINE_KEY = ["symbol", "bar_interval", "bar_start"]
KLINE_VALUES = ["event_time", *PRICE_COLUMNS, *VOLUME_COLUMNS, "is_closed"]
LIQUIDATION_KEY = ["symbol", "side", "liquidation_time", "price", "quantity"]


def kline_updates(frames: DataFrame) -> DataFrame:
    """Return the exchange's bar updates whose fields all parse, with frame id and UTC date."""
    updates = decode_valid_events(frames, KLINE).withColumn(
        "bar_date", utc_date("bar_start")
    )
    return updates.select(*KLINE_KEY, *KLINE_VALUES, "frame_id", "bar_date")


def final_klines(updates: DataFrame) -> DataFrame:
    """Keep one update per bar, preferring closed, then latest event time, then last captured."""
    value_struct = struct(*[name for name in updates.columns if name not in KLINE_KEY])
    final_update = max_by(
        value_struct, struct("is_closed", "event_time", "frame_id")
    ).alias("winner")
    bars = updates.groupBy("bar_start", "symbol", "bar_interval").agg(final_update)
    return bars.select(*KLINE_KEY, "winner.*")


def forward_trade_totals(
    window_starts: DataFrame, trades: DataFrame, window_ms: int
) -> DataFrame:
    """Aggregate the trades in ``[start_ms, start_ms + window_ms)`` per symbol and ``start_ms``.

    A marker row for the end of each window is unioned with the trades and picks up the trailing
    totals. This avoids a range join, which would emit a row for every window-trade pair.
    """
    sum_cols = ["trades", "fills", "volume", "value"]
    trade_metrics = trades.select(
        "symbol",
        unix_millis("trade_time").alias("ms"),
        lit(1).alias("trades"),
        (col("last_trade_id") - col("first_trade_id") + 1).alias("fills"),
        col("quantity").alias("volume"),
        (col("price") * col("quantity")).alias("value"),
    )
    window_ends = window_starts.select(
        "symbol", "start_ms", (col("start_ms") + window_ms - 1).alias("ms")
    )
    totals_per_ms = (
        trade_metrics.unionByName(window_ends, allowMissingColumns=True)
        .groupBy("symbol", "ms")
        .agg(
            F.max("start_ms").alias("start_ms"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
    )
    totals = trailing_totals(totals_per_ms, ["symbol"], "ms", window_ms, sums=sum_cols)
    return totals.filter(col("start_ms").isNotNull()).drop("ms")


def reconcile_klines(frames: DataFrame) -> DataFrame:
    """Reconcile the exchange's closed one-minute bars against the captured trades."""
    required_cols = [
        "symbol",
        "bar_start",
        "bar_interval",
        "is_closed",
        "trade_count",
        "volume",
    ]
    bars = materialize(
        decode_valid_events(frames, KLINE, required_cols)
        .filter(col("is_closed") & (col("bar_interval") == "1m"))
        .groupBy("symbol", unix_millis("bar_start").alias("start_ms"))
        .agg(
            max_by("trade_count", "frame_id").alias("exchange_trades"),
            max_by("volume", "frame_id").alias("exchange_volume"),
        )
    )
    captured = col("fills")
    expected = col("exchange_trades")
    status = (
        when(captured == expected, "complete")
        .when(captured < expected, "short")
        .otherwise("over")
    )
    trade_totals = forward_trade_totals(bars, captured_trades(frames), MINUTE_MS)
    return bars.join(trade_totals, ["symbol", "start_ms"]).select(
        "symbol",
        timestamp_millis("start_ms").alias("bar_start"),
        expected,
        captured.alias("captured_trades"),
        "exchange_volume",
        col("volume").alias("captured_volume"),
        status.alias("status"),
    )


def filter_liquidation_frames(frames: DataFrame) -> DataFrame:
    """Return the frames that contain a valid forced liquidation, including duplicates."""
    required_cols = ["symbol", "side", "trade_time", "price", "quantity"]
    orders = decode_valid_events(frames, LIQUIDATION, required_cols)
    return orders.withColumnRenamed("trade_time", "liquidation_time")


def trade_stats_around_liquidations(
    frames: DataFrame, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute trade count, volume and VWAP for the windows before and after each liquidation."""
    liquidation_ms = unix_millis("liquidation_time")
    grouped_orders = filter_liquidation_frames(frames).groupBy(LIQUIDATION_KEY)
    deduped_orders = materialize(
        grouped_orders.agg(F.min("frame_id").alias("frame_id"))
    )
    windows = deduped_orders.withColumn(
        "start_ms", explode(array(liquidation_ms - window_ms, liquidation_ms))
    )
    trade_totals = forward_trade_totals(windows, captured_trades(frames), window_ms)
    period_filters = {
        "before": col("start_ms") < liquidation_ms,
        "after": col("start_ms") == liquidation_ms,
    }
    return (
        windows.join(trade_totals, ["symbol", "start_ms"])
        .withColumn("vwap", try_divide("value", "volume"))
        .groupBy("frame_id", *LIQUIDATION_KEY)
        .agg(
            *[
                F.max(when(period_filters[period], col(metric))).alias(
                    f"{metric}_{period}"
                )
                for metric in ("trades", "volume", "vwap")
                for period in period_filters
            ]
        )
    )


def asof_join_quotes(frames: DataFrame, max_age_ms: int = MINUTE_MS) -> DataFrame:
    """As-of join each captured trade to the last valid quote received before it, unless stale."""
    order_cols = ["received_at", "frame_id"]
    trades = decode_valid_events(frames, TRADE).select(
        "symbol", *order_cols, "agg_trade_id", "price"
    )
    quotes = (
        decode_valid_events(frames, BOOK_TICKER, ["symbol", "bid_price", "ask_price"])
        .filter((col("bid_price") > 0) & (col("bid_price") < col("ask_price")))
        .select(
            "symbol",
            *order_cols,
            struct(*order_cols, "bid_price", "ask_price").alias("quote"),
        )
    )
    events = materialize_to_parquet(
        trades.unionByName(quotes, allowMissingColumns=True)
    )
    matched_df = with_preceding_aggregates(
        events, ["symbol"], order_cols, last={"quote": col("quote")}
    )

    quote_age_micros = unix_micros("received_at") - unix_micros("quote.received_at")
    price = col("price")
    bid = col("quote.bid_price")
    ask = col("quote.ask_price")
    placement = (
        when(price >= ask, "ask").when(price <= bid, "bid").when(price > bid, "inside")
    )
    return (
        matched_df.filter(price.isNotNull())
        .withColumn("quote", when(quote_age_micros <= max_age_ms * 1_000, col("quote")))
        .select(
            "frame_id",
            "symbol",
            "agg_trade_id",
            price,
            col("quote.frame_id").alias("quote_frame_id"),
            bid,
            ask,
            (10_000 * (ask - bid) / ((ask + bid) / 2)).alias("spread_bps"),
            placement.alias("placement"),
        )
    )


def funding_rates(frames: DataFrame) -> DataFrame:
    """Return the last announced rate per symbol and funding time, with a per-symbol running sum."""
    required_cols = [
        "symbol",
        "event_time",
        "next_funding_time",
        "mark_price",
        "funding_rate",
    ]
    value_cols = ["funding_rate", "mark_price"]
    updates = (
        decode_valid_events(frames, MARK_PRICE, required_cols)
        .filter(col("event_time") < col("next_funding_time"))
        .groupBy("symbol", col("next_funding_time").alias("funding_time"), "event_time")
        .agg(
            *[max_by(name, "frame_id").alias(name) for name in value_cols],
            F.min("funding_rate").alias("min_rate"),
            F.max("funding_rate").alias("max_rate"),
        )
    )
    funding_periods = updates.groupBy("symbol", "funding_time").agg(
        *[max_by(name, "event_time").alias(name) for name in value_cols],
        F.max("event_time").alias("last_update_time"),
        count("*").alias("update_count"),
        F.min("min_rate").alias("min_rate"),
        F.max("max_rate").alias("max_rate"),
    )
    # Funding occurs a few times a day regardless of trade volume, so window partitions stay small.
    cumulative_window = Window.partitionBy("symbol").orderBy("funding_time")
    total_units = F.sum(to_units(col("funding_rate"))).over(cumulative_window)
    return funding_periods.withColumn(
        "cumulative_rate", total_units.cast("double") / FIXED_POINT_SCALE
    )
