"""Futures depth updates: level changes, sequence validation and order book reconstruction."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    explode,
    expr,
    get,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from tickloom.functions.numbers import floor_div
from tickloom.functions.parsing import parse_number
from tickloom.functions.times import HOUR_MS
from tickloom.operators.event_fields import DEPTH
from tickloom.operators.events import decode_valid_events
from tickloom.operators.ranking import top_k_per_small_group
from tickloom.operators.sequences import with_preceding_aggregates
from tickloom.schemas import BOOK_DEPTH, SIDES
from tickloom.sources.reuse import materialize_to_parquet

# Enough bits to represent hours since the Unix epoch beyond the year 9999.
HOUR_BITS = 27


def explode_sides(df: DataFrame, limit: Column | int | None = None) -> DataFrame:
    """Explode ``bids`` and ``asks`` into rows with ``side``, ``position`` and ``entry``."""

    def side_entries(side: str) -> Column:
        return col(f"{side}s") if limit is None else F.slice(f"{side}s", 1, limit)

    sides = [
        struct(lit(side).alias("side"), side_entries(side).alias("entries"))
        for side in SIDES
    ]
    other_columns = [name for name in df.columns if name not in ("bids", "asks")]
    return (
        df.select(*other_columns, inline(array(*sides)))
        .select(
            *other_columns, "side", posexplode("entries").alias("position", "entry")
        )
        .withColumn("position", col("position") + 1)
    )


def explode_level_changes(updates: DataFrame, limit: int | None = None) -> DataFrame:
    """Explode decoded updates into level changes with side, position, price and quantity."""
    price, quantity = (parse_number(get("entry", index)) for index in (0, 1))
    changes = explode_sides(updates, limit).withColumns(
        {"price": price, "quantity": quantity}
    )
    return changes.drop("entry")


def find_sequence_breaks(frames: DataFrame) -> DataFrame:
    """Find updates whose ``previous_update_id`` does not match the symbol's preceding update."""
    value_columns = ["previous_update_id", "event_time"]
    updates = (
        decode_valid_events(frames, DEPTH, ["symbol", "last_update_id", *value_columns])
        .groupBy("symbol", "last_update_id")
        .agg(
            *[
                min_by(name, "frame_id").alias(name)
                for name in ("frame_id", *value_columns)
            ]
        )
    )
    actual_id = col("previous_update_id")
    expected_id = col("expected_update_id")
    sequenced = with_preceding_aggregates(
        materialize_to_parquet(updates),
        ["symbol"],
        ["last_update_id"],
        last={"expected_update_id": col("last_update_id")},
    )
    return sequenced.filter(actual_id != expected_id).select(
        "symbol",
        "last_update_id",
        actual_id,
        expected_id,
        "frame_id",
        "event_time",
        when(actual_id > expected_id, "gap").otherwise("overlap").alias("kind"),
    )


def rebuild_hourly_books(frames: DataFrame, depth: int = BOOK_DEPTH) -> DataFrame:
    """Rebuild the top levels of each symbol's book at the end of every hour with an update.

    This avoids replaying a book in a single task. A price's last change in an hour is valid until
    its next change, which gives a validity interval. Exploding each interval by hour would cost
    O(levels * hours), so it is split into aligned blocks of 1, 2, 4, ... hours, as in a segment
    tree. Only each block's top levels are kept, and an hour's book is the top levels across the
    blocks that cover it, one of each size.
    """
    updates = decode_valid_events(
        frames,
        DEPTH,
        ["symbol", "event_time", "last_update_id"],
        optional=["bids", "asks"],
    ).withColumn("hour", floor_div(unix_millis("event_time"), HOUR_MS))
    last_changes = materialize_to_parquet(_last_changes_per_hour(updates))

    price_window = Window.partitionBy("price", "symbol", "side").orderBy("hour")
    intervals = (
        last_changes.filter(col("price").isNotNull())
        .withColumn("until", lead("hour", 1, 2**HOUR_BITS).over(price_window))
        .filter(col("quantity") > 0)
    )
    block_sizes = explode(lit([2**bit for bit in range(HOUR_BITS + 1)])).alias("size")
    block_keys = ["block", "size", "symbol"]
    price_priority = [when(col("side") == "bid", -col("price")).otherwise(col("price"))]
    block_levels = intervals.select("*", block_sizes).filter(
        col("size") <= col("until") - col("hour")
    )
    block_levels = block_levels.select(
        "symbol",
        "size",
        "side",
        "price",
        "quantity",
        explode(_boundary_blocks()).alias("block"),
    ).filter(col("block").isNotNull())
    top_levels = top_k_per_small_group(
        block_levels, [*block_keys, "side"], price_priority, depth, "level"
    )

    hours = last_changes.select("symbol", "hour").distinct().select("*", block_sizes)
    covering_blocks = hours.withColumn("block", expr("hour div size"))
    candidates = covering_blocks.join(top_levels, block_keys)
    books = top_k_per_small_group(
        candidates, ["hour", "symbol", "side"], price_priority, depth, "level"
    )
    hour_start = timestamp_millis(col("hour") * HOUR_MS).alias("hour_start")
    return books.select("symbol", hour_start, "side", "level", "price", "quantity")


def _last_changes_per_hour(updates: DataFrame) -> DataFrame:
    """Return each price's last change per hour. Null-price rows mark hours that had an update."""
    placeholder = array(lit(None).cast("array<string>"))
    has_bids = array_size("bids") > 0
    padded = updates.withColumn(
        "bids", when(has_bids, col("bids")).otherwise(placeholder)
    )
    is_valid = (col("price") > 0) & (col("quantity") >= 0)
    sort_key = struct("event_time", "last_update_id", "frame_id", "position")
    return (
        explode_level_changes(padded)
        .groupBy(when(is_valid, col("price")).alias("price"), "symbol", "side", "hour")
        .agg(max_by("quantity", sort_key).alias("quantity"))
    )


def _boundary_blocks() -> Column:
    """Return up to two blocks of one size that fit in ``[hour, until)`` while their parents don't."""
    first = expr("(hour + size - 1) div size")
    end = expr("until div size")
    return array(
        when((first < end) & (first % 2 == 1), first),
        when((first < end) & (end % 2 == 1), end - 1),
    )
