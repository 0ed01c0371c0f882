"""Detect id gaps and price outliers in the trade table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    sequence,
    when,
)

from tickloom.functions.numbers import floor_div, floor_to_multiple
from tickloom.functions.times import MINUTE_MS, period_start_ms
from tickloom.operators.sequences import with_preceding_aggregates
from tickloom.operators.trades import has_valid_price_and_quantity
from tickloom.schemas import TRADE_KEY
from tickloom.sources.reuse import broadcast_if_small, materialize_to_parquet

OUTLIER_TOLERANCE = 0.01
MIN_TRADES_FOR_OUTLIERS = 3


def find_id_gaps(trades: DataFrame) -> DataFrame:
    """Return the ranges of ids that are missing between each symbol's stored trades."""
    boundaries = _gap_boundaries(trades).withColumn(
        "agg_trade_id", explode(array("below", "above"))
    )
    below, above = col("below"), col("above")

    def trade_time_of(trade_id: Column) -> Column:
        return F.max(when(col("agg_trade_id") == trade_id, col("trade_time")))

    return (
        trades.join(broadcast_if_small(boundaries), TRADE_KEY)
        .groupBy(
            "symbol",
            (below + 1).alias("first_missing_id"),
            (above - 1).alias("last_missing_id"),
            (above - below - 1).alias("missing_count"),
        )
        .agg(
            trade_time_of(below).alias("time_before"),
            trade_time_of(above).alias("time_after"),
        )
    )


def _gap_boundaries(trades: DataFrame) -> DataFrame:
    """Return the stored ids immediately ``below`` and ``above`` each gap.

    Ids are dense, so they are packed into 64-bit bitmaps before the shuffle. This also
    deduplicates them, and only bitmaps that are incomplete or follow a gap are unpacked again.
    """
    base = col("base")
    bits = col("bits")
    offset = col("offset")

    def highest_id(bitmap: Column) -> Column:
        return when(bitmap != 0, base + (length(F.bin(bitmap)) - 1))

    bitmaps = trades.groupBy(
        "symbol", floor_to_multiple(col("agg_trade_id"), 64).alias("base")
    ).agg(expr("bit_or(shiftleft(1L, int(agg_trade_id & 63)))").alias("bits"))
    with_previous_id = with_preceding_aggregates(
        materialize_to_parquet(bitmaps),
        ["symbol"],
        ["base"],
        last={"last": highest_id(bits)},
    )
    lower_bits = expr("bits & ~shiftleft(-1L, offset)")
    return (
        with_previous_id.filter((bits != -1) | (col("last") + 1 < base))
        .withColumn("offset", explode(sequence(lit(0), lit(63))))
        .filter(bit_get(expr("bits & ~shiftleft(bits, 1)"), offset) == 1)
        .select(
            "symbol",
            coalesce(highest_id(lower_bits), "last").alias("below"),
            (base + offset).alias("above"),
        )
        .filter(col("below") + 1 < col("above"))
    )


def find_price_outliers(
    trades: DataFrame, tolerance: float = OUTLIER_TOLERANCE
) -> DataFrame:
    """Return trades whose price deviates from their minute's lower median by over ``tolerance``.

    A minute whose whole price range is within the tolerance cannot contain an outlier, so only
    the trades of the few remaining minutes are shuffled and sorted.
    """
    keys = ["minute", "symbol"]
    price = col("price")
    median = col("median_price")
    trade_count = col("minute_trades")
    minute = period_start_ms("trade_time", MINUTE_MS).alias("minute")
    valid_trades = trades.filter(has_valid_price_and_quantity()).select(
        minute, *TRADE_KEY, "trade_time", price
    )
    has_wide_range = F.max(price) - F.min(price) > tolerance * F.min(price)
    volatile_minutes = (
        valid_trades.groupBy(keys)
        .agg(has_wide_range.alias("is_wide"))
        .filter("is_wide")
    )
    candidates = materialize_to_parquet(
        valid_trades.join(
            broadcast_if_small(volatile_minutes), keys, "left_semi"
        ).distinct()
    )

    minute_counts = candidates.groupBy(keys).agg(count("*").alias("minute_trades"))
    medians = (
        with_preceding_aggregates(
            candidates, keys, ["price", "agg_trade_id"], total={"cheaper": lit(1)}
        )
        .join(
            broadcast_if_small(
                minute_counts.filter(trade_count >= MIN_TRADES_FOR_OUTLIERS)
            ),
            keys,
        )
        .filter(col("cheaper") == floor_div(trade_count - 1, 2))
        .select(*keys, price.alias("median_price"), trade_count)
    )
    deviation = (price / median - 1).alias("deviation")
    return (
        candidates.join(broadcast_if_small(medians), keys)
        .filter(F.abs(price - median) > tolerance * median)
        .select(*TRADE_KEY, "trade_time", price, median, deviation, trade_count)
    )
