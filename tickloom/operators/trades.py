"""Decode, filter, merge and aggregate futures trades."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    lit,
    min_by,
    struct,
    timestamp_millis,
    unix_date,
    upper,
    when,
)

from tickloom.functions.numbers import (
    FIXED_POINT_SCALE,
    INTEGER_DECIMAL_TYPE,
    floor_div,
    is_finite,
    is_positive,
    rounded_quotient,
    strict_sum,
    to_units,
)
from tickloom.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    epoch_ms,
    period_start_ms,
    utc_date,
)
from tickloom.operators.event_fields import EVENT_FIELDS, EVENT_TYPE, TRADE
from tickloom.operators.events import decode_valid_events
from tickloom.operators.payloads import (
    BAD_VALUE,
    MALFORMED,
    MISSING_FIELD,
    all_present,
    all_non_null,
    parse_fields,
)
from tickloom.operators.ranking import (
    filter_latest_candidates,
    latest_period_bounds,
    top_k,
    top_k_per_group,
)
from tickloom.schemas import TRADE_KEY, TRADES
from tickloom.sources.reuse import broadcast_if_small

TRADE_FIELDS = (EVENT_TYPE, *EVENT_FIELDS[TRADE])
TRADE_NON_KEY_COLUMNS = [name for name in TRADES.names if name not in TRADE_KEY]
LATEST_TRADES_LIMIT = 100


def decode_trades(rows: DataFrame) -> DataFrame:
    """Add the ten trade columns, ``trade_date``, and a rejection ``reason`` for invalid payloads."""
    reason = (
        when((col("event_type") == TRADE) & all_non_null(TRADE_FIELDS), lit(None))
        .when(~col("is_object"), MALFORMED)
        .when(~all_present(TRADE_FIELDS), MISSING_FIELD)
        .otherwise(BAD_VALUE)
    )
    decoded = parse_fields(rows, TRADE_FIELDS).withColumn("reason", reason)
    return with_trade_date(decoded.drop("is_object"))


def decode_trade_frames(frames: DataFrame) -> DataFrame:
    """Apply ``decode_trades`` to the mixed feed, skipping frames of other event types."""
    is_trade_or_malformed = (col("event_type") == TRADE) | (
        col("event_type").isNull() & (col("reason") == MALFORMED)
    )
    return decode_trades(frames).filter(is_trade_or_malformed)


def with_trade_date(trades: DataFrame) -> DataFrame:
    """Add the UTC date by which trade tables are partitioned."""
    return trades.withColumn("trade_date", utc_date("trade_time"))


def has_valid_price_and_quantity() -> Column:
    """Return whether a trade has a finite, positive price and quantity."""
    return is_positive(col("price")) & is_positive(col("quantity"))


def matches_symbol(symbol: str) -> Column:
    """Return whether a trade's symbol equals the upper-cased ``symbol``."""
    return col("symbol") == symbol.upper()


def traded_between(start_ms: int, end_ms: int) -> Column:
    """Return a filter for ``trade_time`` in ``[start_ms, end_ms)`` that supports pushdown."""
    start, end = (timestamp_millis(lit(bound)) for bound in (start_ms, end_ms))
    return (col("trade_time") >= start) & (col("trade_time") < end)


def distinct_valid_trades(trades: DataFrame) -> DataFrame:
    """Deduplicate trades with a valid price and quantity. Retried inserts leave exact duplicates.

    Apply filters before this step, not after it, so that they are pushed down to the scan.
    """
    return trades.filter(has_valid_price_and_quantity()).dropDuplicates(TRADE_KEY)


def captured_trades(frames: DataFrame) -> DataFrame:
    """Decode the raw feed's valid trades and deduplicate them, keeping the earliest frame."""
    trades = decode_valid_events(frames, TRADE).filter(has_valid_price_and_quantity())
    return trades.groupBy(TRADE_KEY).agg(
        *[min_by(n, "frame_id").alias(n) for n in TRADE_NON_KEY_COLUMNS]
    )


def exclude_stored_trades(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the candidates whose symbol and id are not in ``stored``.

    ``candidates`` is read twice. Only stored ids within each symbol's candidate id range are
    shuffled, so a small batch is cheap to check against a long history.
    """
    id_ranges = candidates.groupBy("symbol").agg(
        F.min("agg_trade_id").alias("least"), F.max("agg_trade_id").alias("greatest")
    )
    existing_keys = (
        stored.select(TRADE_KEY)
        .join(broadcast_if_small(id_ranges), "symbol")
        .filter(col("agg_trade_id").between(col("least"), col("greatest")))
        .dropDuplicates(TRADE_KEY)
    )
    return candidates.join(existing_keys, TRADE_KEY, "left_anti")


def find_missing_trades(logged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the logged trades missing from ``stored``, keeping each one's earliest log entry."""
    earliest = min_by(struct(*TRADE_NON_KEY_COLUMNS), struct("id_ms", "id_seq")).alias(
        "trade"
    )
    missing = exclude_stored_trades(logged, stored).groupBy(TRADE_KEY).agg(earliest)
    return missing.select(*TRADE_KEY, "trade.*").select(TRADES.names)


def newest_first() -> list[Column]:
    """The order of the latest-trades lists. The other columns only break ties."""
    tie_breakers = [name for name in TRADE_NON_KEY_COLUMNS if name != "trade_time"]
    return [desc("trade_time"), desc("agg_trade_id"), *map(asc, tie_breakers)]


def latest_for_symbol(
    trades: DataFrame, symbol: str, limit: int = LATEST_TRADES_LIMIT
) -> DataFrame:
    """Return the latest trades for one symbol. The ``symbol`` argument is case-insensitive."""
    symbol_trades = trades.filter(matches_symbol(symbol))
    return top_k(
        filter_latest_candidates(symbol_trades, "trade_time", limit),
        newest_first(),
        limit,
    )


def latest_per_symbol(trades: DataFrame, limit: int = LATEST_TRADES_LIMIT) -> DataFrame:
    """Return the latest trades for each symbol, with their 1-based ``position``."""
    ranked = top_k_per_group(trades, ["symbol"], newest_first(), limit)
    return ranked.select("position", *trades.columns)


def latest_per_symbol_pruned(
    trades: DataFrame, limit: int = LATEST_TRADES_LIMIT
) -> DataFrame:
    """Run ``latest_per_symbol`` on a large table, adding each symbol's row count as ``symbol_rows``.

    Rows are first counted by symbol and hour. If the table is partitioned by ``trade_date``, full
    rows are then read only from the partitions that some symbol's latest trades span.
    """
    hour = period_start_ms("trade_time", HOUR_MS)
    symbol_bounds = broadcast_if_small(
        latest_period_bounds(trades, ["symbol"], hour, limit)
    )
    if "trade_date" in trades.columns:
        trades = trades.filter(_trade_date_pruning_filter(symbol_bounds))
    recent = trades.join(symbol_bounds, "symbol").filter(hour >= col("reach"))
    row_count = col("group_rows").alias("symbol_rows")
    return latest_per_symbol(recent.select(*TRADES.names, row_count), limit)


def _trade_date_pruning_filter(symbol_bounds: DataFrame) -> Column:
    """Return a partition filter for dates between any symbol's ``reach`` and its last trade.

    Ranges that start on the same day are merged, so there is at most one range per day.
    """
    first_day, last_day = (
        floor_div(col(name), DAY_MS) for name in ("reach", "last_period")
    )
    day_ranges = (
        symbol_bounds.dropna().groupBy(first_day).agg(F.max(last_day)).collect()
    )
    ranges_literal = lit([list(row) for row in day_ranges]).cast("array<array<long>>")
    return exists(
        ranges_literal,
        lambda bounds: unix_date("trade_date").between(bounds[0], bounds[1]),
    )


def trailing_statistics(
    trades: DataFrame,
    now: datetime,
    intervals: Sequence[int],
    symbols: Sequence[str] | DataFrame,
) -> DataFrame:
    """Compute mean price, volume, count and price range since ``intervals`` minutes before ``now``.

    ``symbols`` is a sequence of names or a DataFrame with a ``symbol`` column, and is upper-cased.
    Each symbol gets one row per interval, even if it has no trades. Means and volumes are summed
    exactly and then rounded half to even, so they do not depend on row order.
    """
    price = col("price")
    quantity = col("quantity")
    interval = explode(lit(sorted(set(intervals)))).alias("interval_minutes")
    if isinstance(symbols, DataFrame):
        distinct_symbols = symbols.select("symbol").distinct()
        requested_symbols = (
            distinct_symbols.groupBy(upper("symbol").alias("symbol"))
            .count()
            .drop("count")
        )
    else:
        symbol_names = sorted({symbol.upper() for symbol in symbols})
        requested_symbols = trades.sparkSession.range(1).select(
            explode(lit(symbol_names)).alias("symbol")
        )
        trades = trades.filter(col("symbol").isin(symbol_names))

    def in_lookback(minutes: Column) -> Column:
        start_ms = lit(epoch_ms(now)) - minutes.cast("long") * MINUTE_MS
        return col("trade_time") >= timestamp_millis(start_ms)

    aggregates = (
        trades.filter(
            in_lookback(lit(max(intervals))) & is_finite(price) & is_finite(quantity)
        )
        .withColumns(
            {"price_units": to_units(price), "quantity_units": to_units(quantity)}
        )
        .select("*", interval)
        .filter(in_lookback(col("interval_minutes")))
        .groupBy("symbol", "interval_minutes")
        .agg(
            strict_sum(col("price_units")).alias("price_units"),
            strict_sum(col("quantity_units")).alias("quantity_units"),
            avg(price).alias("inexact_mean"),
            F.sum(quantity).alias("inexact_volume"),
            F.count("*").alias("trade_count"),
            F.min(price).alias("low_price"),
            F.max(price).alias("high_price"),
        )
    )
    exact_mean = _exact_ratio(col("price_units"), col("trade_count"), 2)
    exact_volume = _exact_ratio(col("quantity_units"), lit(1), 4)
    return (
        requested_symbols.select("symbol", interval)
        .join(aggregates, ["symbol", "interval_minutes"], "left")
        .select(
            "symbol",
            "interval_minutes",
            coalesce(exact_mean, "inexact_mean").alias("avg_price"),
            coalesce(exact_volume, "inexact_volume", lit(0.0)).alias("volume"),
            coalesce("trade_count", lit(0)).alias("trade_count"),
            "low_price",
            "high_price",
        )
    )


def _exact_ratio(units: Column, count: Column, decimals: int) -> Column:
    divisor = count.cast(INTEGER_DECIMAL_TYPE) * (FIXED_POINT_SCALE // 10**decimals)
    return (
        rounded_quotient(units, divisor, half_even=True).cast("double") / 10**decimals
    )
