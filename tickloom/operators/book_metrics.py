"""Spreads, mid-price bars and data quality metrics for stored stock order books."""

from functools import reduce
from itertools import pairwise
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    timestamp_millis,
    try_subtract,
    when,
)

from tickloom.functions.numbers import (
    floor_div,
    floor_to_multiple,
    is_finite,
    is_positive,
)
from tickloom.functions.times import EXCHANGE_ZONE, MAX_EPOCH_MS, MINUTE_MS, date_of_ms
from tickloom.operators.sequences import with_next_within
from tickloom.schemas import LEVEL_COLUMNS, LEVELS

MAX_QUOTE_DURATION_MS = MINUTE_MS

# The trading sessions 09:30-11:30 and 13:00-15:00, in minutes of the day at UTC+8.
TRADING_SESSIONS = ((9 * 60 + 30, 11 * 60 + 30), (13 * 60, 15 * 60))
EXCHANGE_OFFSET_MINUTES = 8 * 60
MINUTES_PER_DAY = 24 * 60


def has_valid_spread() -> Column:
    """Check that the best bid and ask are finite, positive and neither locked nor crossed."""
    bid = col("bid_price1")
    ask = col("ask_price1")
    return is_positive(bid) & is_positive(ask) & (bid < ask)


def has_valid_sizes() -> Column:
    """Check that the best bid and ask sizes are finite and positive."""
    return is_positive(col("bid_size1")) & is_positive(col("ask_size1"))


def mid_price() -> Column:
    """Return the mean of the best bid and ask."""
    return (col("bid_price1") + col("ask_price1")) / 2


def spread_bps() -> Column:
    """Return the bid-ask spread in basis points of the mid price."""
    return 10_000 * (col("ask_price1") - col("bid_price1")) / mid_price()


def _deduplicate_quotes(books: DataFrame, priority: Column) -> DataFrame:
    """Return the fields of the maximum ``priority`` struct per symbol and millisecond."""
    valid_books = books.filter(
        col("long_timestamp").between(1, MAX_EPOCH_MS) & has_valid_spread()
    )
    deduplicated = valid_books.groupBy("long_timestamp", "symbol").agg(
        F.max(priority).alias("quote")
    )
    return deduplicated.select("symbol", "long_timestamp", "quote.*")


def compute_daily_spreads(books: DataFrame) -> DataFrame:
    """Compute time-weighted spreads per stock and trading day."""
    priority = struct(
        "bid_price1", (-col("ask_price1")).alias("lowest_ask"), "ask_price1"
    )
    time_ms = col("long_timestamp")
    quotes = with_next_within(
        _deduplicate_quotes(books, priority),
        ["symbol"],
        "long_timestamp",
        MAX_QUOTE_DURATION_MS,
        {"next_ms": time_ms},
    )
    duration_ms = coalesce(col("next_ms") - time_ms, lit(MAX_QUOTE_DURATION_MS))
    spread = col("ask_price1") - col("bid_price1")
    return quotes.groupBy(
        "symbol", date_of_ms(time_ms, EXCHANGE_ZONE).alias("trading_date")
    ).agg(
        count("*").alias("quote_count"),
        F.sum(duration_ms).alias("held_ms"),
        (F.sum(spread * duration_ms) / F.sum(duration_ms)).alias("avg_spread"),
        (F.sum(spread_bps() * duration_ms) / F.sum(duration_ms)).alias(
            "avg_spread_bps"
        ),
        F.max(spread).alias("max_spread"),
    )


def build_mid_price_bars(books: DataFrame) -> DataFrame:
    """Build one-minute mid-price bars with the average bid size share and microprice."""
    priority = struct("bid_price1", "ask_price1", "bid_size1", "ask_size1")
    bid_share = col("bid_size1") / (col("bid_size1") + col("ask_size1"))
    microprice = bid_share * col("ask_price1") + (1 - bid_share) * col("bid_price1")
    minute = timestamp_millis(floor_to_multiple(col("long_timestamp"), MINUTE_MS))
    return (
        _deduplicate_quotes(books.filter(has_valid_sizes()), priority)
        .withColumn("mid", mid_price())
        .groupBy("symbol", minute.alias("bar_start"))
        .agg(
            min_by("mid", "long_timestamp").alias("open"),
            F.max("mid").alias("high"),
            F.min("mid").alias("low"),
            max_by("mid", "long_timestamp").alias("close"),
            count("*").alias("quote_count"),
            avg(bid_share).alias("avg_bid_share"),
            avg(microprice).alias("avg_microprice"),
        )
    )


def audit_book_quality(books: DataFrame) -> DataFrame:
    """Report duplicate timestamps, defects and the longest in-session gap per day and stock.

    Rows are aggregated per millisecond, then per minute, then per day, so no group or window
    partition exceeds 60,000 rows (one per millisecond of a minute).
    """
    keys = ["book_date", "symbol"]
    defects = _defect_conditions()
    count_columns = ["row_count", *defects]
    time_ms = col("long_timestamp")

    timestamp_stats = books.groupBy(*keys, time_ms).agg(
        count("*").alias("row_count"),
        *[count_if(cond).alias(n) for n, cond in defects.items()],
    )
    minute_window = Window.partitionBy("minute", *keys).orderBy(time_ms)
    minute_stats = (
        timestamp_stats.withColumn("minute", floor_div(time_ms, MINUTE_MS))
        .withColumn("step", time_ms - lag(time_ms).over(minute_window))
        .groupBy("minute", *keys)
        .agg(
            *[F.sum(name).alias(name) for name in count_columns],
            count("*").alias("distinct_times"),
            F.min(time_ms).alias("first_ms"),
            F.max(time_ms).alias("last_ms"),
            F.max("step").alias("step"),
        )
    )
    session_window = Window.partitionBy(*keys, "session").orderBy("minute")
    cross_minute_gap = try_subtract("first_ms", lag("last_ms").over(session_window))
    is_in_session = col("session").isNotNull()
    return (
        minute_stats.withColumn("session", _session_start(col("minute")))
        .withColumn("gap", greatest("step", cross_minute_gap))
        .groupBy(keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(col("row_count") - col("distinct_times")).alias("repeated_times"),
            *[F.sum(name).alias(name) for name in defects],
            F.sum(when(is_in_session, 0).otherwise(col("row_count"))).alias(
                "off_session"
            ),
            F.max(when(is_in_session, col("gap"))).alias("longest_gap_ms"),
        )
    )


def _defect_conditions() -> dict[str, Column]:
    bids = [col(f"bid_price{level}") for level in LEVELS]
    asks = [col(f"ask_price{level}") for level in LEVELS]

    def is_out_of_order(lower: Column, higher: Column) -> Column:
        return is_positive(lower) & is_positive(higher) & (lower >= higher)

    ascending_pairs = [*pairwise(reversed(bids)), *pairwise(asks)]
    return {
        "incomplete": ~reduce(and_, (is_finite(col(name)) for name in LEVEL_COLUMNS)),
        "one_sided": ~(is_positive(bids[0]) & is_positive(asks[0])),
        "crossed": is_out_of_order(bids[0], asks[0]),
        "unsorted": reduce(or_, (is_out_of_order(*pair) for pair in ascending_pairs)),
    }


def _session_start(epoch_minute: Column) -> Column:
    """Return the start of a minute's session in local epoch minutes, or null outside sessions."""
    minute_of_day = pmod(epoch_minute + EXCHANGE_OFFSET_MINUTES, lit(MINUTES_PER_DAY))
    return coalesce(
        *[
            when(
                minute_of_day.between(start, end - 1),
                epoch_minute - minute_of_day + start,
            )
            for start, end in TRADING_SESSIONS
        ]
    )
