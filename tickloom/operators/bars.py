"""OHLCV price bars. Each trade is a single-trade bar, so one aggregation serves all intervals."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    timestamp_millis,
    trunc,
    unix_date,
    unix_micros,
    unix_millis,
    when,
)

from tickloom.functions.numbers import floor_div, floor_to_multiple, whole
from tickloom.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    date_of_ms,
    epoch_ms,
    period_start_ms,
    utc_date,
)
from tickloom.operators.trades import (
    has_valid_price_and_quantity,
    distinct_valid_trades,
)
from tickloom.schemas import TRADES

# Exchange intervals aligned to the Unix epoch. Weeks and months are calendar-aligned.
GRID_INTERVALS = {
    "1m": MINUTE_MS,
    "3m": 3 * MINUTE_MS,
    "5m": 5 * MINUTE_MS,
    "15m": 15 * MINUTE_MS,
    "30m": 30 * MINUTE_MS,
    "1h": HOUR_MS,
    "2h": 2 * HOUR_MS,
    "4h": 4 * HOUR_MS,
    "6h": 6 * HOUR_MS,
    "8h": 8 * HOUR_MS,
    "12h": 12 * HOUR_MS,
    "1d": DAY_MS,
    "3d": 3 * DAY_MS,
}
WEEK = "1w"
MONTH = "1M"
INTERVALS = (*GRID_INTERVALS, WEEK, MONTH)

FIRST_MONDAY_MS = 4 * DAY_MS

IDS_PER_BUCKET = 4_096

PRICE_COLUMNS = ["open", "high", "low", "close"]
ORDERING_COLUMNS = ["open_order", "close_order"]
VOLUME_COLUMNS = ["volume", "quote_volume", "trade_count"]
TAKER_VOLUME_COLUMNS = ["taker_buy_volume", "taker_buy_quote_volume"]


def trade_sort_key() -> Column:
    """Encode ``(trade_time, agg_trade_id)`` as a single numeric sort key.

    A struct key would force a sort-based aggregation; a numeric key allows hash aggregation.
    """
    micros = unix_micros("trade_time").cast("decimal(19,0)")
    return micros * whole(2**64) + col("agg_trade_id")


def with_bar_columns(trades: DataFrame) -> DataFrame:
    """Add the columns that represent each trade as a single-trade bar for ``bar_aggregates``."""
    notional = col("price") * col("quantity")
    is_taker_buy = ~col("is_buyer_maker")
    sort_key = trade_sort_key()
    return trades.withColumns(
        dict.fromkeys(PRICE_COLUMNS, col("price"))
        | {
            "open_order": sort_key,
            "close_order": sort_key,
            "close_quantity": col("quantity"),
            "volume": col("quantity"),
            "quote_volume": notional,
            "trade_count": col("last_trade_id") - col("first_trade_id") + 1,
            "taker_buy_volume": when(is_taker_buy, col("quantity")).otherwise(0.0),
            "taker_buy_quote_volume": when(is_taker_buy, notional).otherwise(0.0),
            "row_count": lit(1).cast("long"),
        }
    )


def bar_aggregates(bars: DataFrame) -> list[Column]:
    """Return the aggregate expressions that merge the bar columns present in ``bars``."""
    aggregates = {
        "open": min_by("open", "open_order"),
        "high": F.max("high"),
        "low": F.min("low"),
        "close": max_by("close", "close_order"),
        "close_quantity": max_by("close_quantity", "close_order"),
        "open_order": F.min("open_order"),
        "close_order": F.max("close_order"),
        "first_trade_id": F.min("first_trade_id"),
        "last_trade_id": F.max("last_trade_id"),
    } | {
        name: F.sum(name)
        for name in (*VOLUME_COLUMNS, *TAKER_VOLUME_COLUMNS, "row_count")
    }
    return [
        expr.alias(name) for name, expr in aggregates.items() if name in bars.columns
    ]


def merge_bars(bars: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate to one bar per symbol and ``keys``. Spark prunes columns unused downstream."""
    return bars.groupBy("symbol", *keys).agg(*bar_aggregates(bars))


def build_fixed_interval_bars(trades: DataFrame, length_ms: int) -> DataFrame:
    """Aggregate distinct, valid trades into fixed-length bars by ``symbol`` and ``start_ms``."""
    bars = merge_bars(
        with_bar_columns(trades),
        period_start_ms("trade_time", length_ms).alias("start_ms"),
    )
    # Complete bars do not overlap, so the start time works as a much cheaper sort key.
    return bars.withColumns(dict.fromkeys(ORDERING_COLUMNS, col("start_ms")))


def get_interval_grid(interval: str) -> tuple[int, int]:
    """Return an interval's bar length and alignment origin, both in milliseconds."""
    if interval == WEEK:
        return 7 * DAY_MS, FIRST_MONDAY_MS
    if interval not in GRID_INTERVALS:
        raise ValueError(
            f"{interval} is none of the fixed intervals {' '.join(INTERVALS[:-1])}"
        )
    return GRID_INTERVALS[interval], 0


def build_multi_interval_bars(
    trades: DataFrame, intervals: Sequence[str] = INTERVALS
) -> DataFrame:
    """Build bars for several intervals: up to an hour from minute bars, longer from hourly bars.

    The trades are shuffled once. The minute bars are then shuffled once, shared by both rollups.
    """
    hour = floor_to_multiple(col("start_ms"), HOUR_MS)
    minute_bars = (
        _build_partial_minute_bars(trades)
        .withColumn("hour", hour)
        .repartition("symbol", "hour")
    )
    # Any minute identifies its hour. Using the same columns lets both rollups reuse the shuffle.
    first_minute = F.min("start_ms").alias("start_ms")
    hour_bars = minute_bars.groupBy("symbol", "hour").agg(
        first_minute, *bar_aggregates(minute_bars)
    )
    short_intervals = [
        name for name in intervals if GRID_INTERVALS.get(name, DAY_MS) <= HOUR_MS
    ]
    long_intervals = [name for name in intervals if name not in short_intervals]
    rollups = [
        (minute_bars, short_intervals, ["hour"]),
        (hour_bars, long_intervals, []),
    ]
    return reduce(
        DataFrame.union, [_roll_up_bars(*rollup) for rollup in rollups if rollup[1]]
    )


def _build_partial_minute_bars(trades: DataFrame) -> DataFrame:
    """Aggregate distinct, valid trades into partial bars per symbol, minute and ID bucket.

    Duplicates share a time and ID, so one shuffle by bucket serves both deduplication and
    aggregation. ``collect_set`` drops duplicates map-side, so buckets stay small even when
    duplication is heavy.
    """
    value_columns = [
        name
        for name in TRADES.names
        if name not in ("event_type", "event_time", "symbol")
    ]
    keys = {
        "start_ms": period_start_ms("trade_time", MINUTE_MS),
        "bundle": floor_div(col("agg_trade_id"), IDS_PER_BUCKET),
    }
    buckets = (
        trades.filter(has_valid_price_and_quantity())
        .withColumns(keys)
        .groupBy("symbol", *keys)
    )
    deduplicated = buckets.agg(inline(collect_set(struct(*value_columns))))
    return merge_bars(with_bar_columns(deduplicated), *keys)


def _roll_up_bars(
    bars: DataFrame, intervals: Sequence[str], partition_keys: Sequence[str]
) -> DataFrame:
    """Roll up bars by ``start_ms`` into longer intervals. No bar spans ``partition_keys`` groups."""

    def interval_spec(interval: str) -> Column:
        length, origin = (
            (None, None) if interval == MONTH else get_interval_grid(interval)
        )
        return struct(
            lit(interval).alias("bar_interval"),
            lit(length).cast("long").alias("length"),
            lit(origin).cast("long").alias("origin"),
        )

    def month_start(month_offset: int) -> Column:
        first_day = add_months(trunc(date_of_ms(time_ms), "month"), month_offset)
        return unix_date(first_day).cast("long") * DAY_MS

    time_ms = col("start_ms")
    length = col("length")
    start = time_ms - pmod(time_ms - col("origin"), length)
    bounds = {
        "bar_start": timestamp_millis(coalesce(start, month_start(0))),
        "bar_end": timestamp_millis(coalesce(start + length, month_start(1))),
    }
    exploded = bars.select(
        "*", inline(array(*map(interval_spec, dict.fromkeys(intervals))))
    )
    keys = ["bar_interval", *bounds]
    return merge_bars(exploded.withColumns(bounds), *partition_keys, *keys).select(
        "symbol",
        *keys,
        *PRICE_COLUMNS,
        *VOLUME_COLUMNS,
        *TAKER_VOLUME_COLUMNS,
        "first_trade_id",
        "last_trade_id",
    )


def with_hourly_bar_keys(trades: DataFrame) -> DataFrame:
    """Add the ``bar_start`` and ``bar_date`` of each trade's hourly bar."""
    hour = timestamp_millis(period_start_ms("trade_time", HOUR_MS))
    return trades.withColumns({"bar_start": hour, "bar_date": utc_date("trade_time")})


def hourly_bars(keyed_trades: DataFrame) -> DataFrame:
    """Build hourly bars from the output of ``with_hourly_bar_keys``.

    ``change`` is ``unchanged``, ``updated`` or ``inserted`` when none, some or all trades are new.
    """
    dedup_keys = keyed_trades.drop("event_type", "event_time", "is_new").columns
    grouped = keyed_trades.filter(has_valid_price_and_quantity()).groupBy(dedup_keys)
    trade_bars = with_bar_columns(grouped.agg(bool_and("is_new").alias("is_new")))
    change_type = when(bool_and("is_new"), "inserted").when(
        bool_or("is_new"), "updated"
    )
    return (
        trade_bars.groupBy("symbol", "bar_start", "bar_date")
        .agg(
            *bar_aggregates(trade_bars),
            change_type.otherwise("unchanged").alias("change"),
        )
        .select(
            "symbol", "bar_start", *PRICE_COLUMNS, *VOLUME_COLUMNS, "change", "bar_date"
        )
    )


def build_gap_filled_bars(
    trades: DataFrame, start: datetime, bar_count: int, length_ms: int
) -> DataFrame:
    """Build a period's bars from each symbol's first trade on, forward-filling the last close."""
    start_ms = epoch_ms(start)
    end = timestamp_millis(lit(start_ms + bar_count * length_ms))
    # Trades before the period collapse into bar -1, which only seeds the forward fill.
    bar_index = greatest(
        floor((unix_millis("trade_time") - start_ms) / length_ms), lit(-1)
    )
    bars = merge_bars(
        with_bar_columns(distinct_valid_trades(trades.filter(col("trade_time") < end))),
        bar_index.alias("traded"),
    )
    next_index = lead("traded", 1, bar_count).over(
        Window.partitionBy("symbol").orderBy("traded")
    )
    is_filled = col("shown") != col("traded")
    return (
        bars.withColumn("until", next_index)
        .withColumn("shown", explode(sequence("traded", col("until") - 1)))
        .filter(col("shown") >= 0)
        .select(
            "symbol",
            timestamp_millis(col("shown") * length_ms + start_ms).alias("bar_start"),
            *[
                when(is_filled, col("close")).otherwise(col(n)).alias(n)
                for n in PRICE_COLUMNS
            ],
            when(is_filled, 0.0).otherwise(col("volume")).alias("volume"),
            is_filled.alias("is_filled"),
        )
    )


def build_rolling_24h_bars(trades: DataFrame) -> DataFrame:
    """Merge hourly bars into a trailing 24-hour bar per symbol as of each hour boundary."""
    hour_bars = build_fixed_interval_bars(distinct_valid_trades(trades), HOUR_MS)
    start = col("start_ms")
    window_end = explode(sequence(start + HOUR_MS, start + DAY_MS, lit(HOUR_MS)))
    return merge_bars(hour_bars.withColumn("as_of", window_end), "as_of").select(
        "symbol",
        timestamp_millis("as_of").alias("as_of"),
        *PRICE_COLUMNS,
        *VOLUME_COLUMNS,
        (col("quote_volume") / col("volume")).alias("vwap"),
    )
