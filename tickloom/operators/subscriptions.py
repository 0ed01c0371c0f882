"""Derive active stock subscriptions, their validity periods, and the feed data received for them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros, when

from tickloom.functions.numbers import floor_div
from tickloom.functions.parsing import parse_number
from tickloom.operators.books import IS_DATA, LEVEL_LIST, STOCK_SYMBOL
from tickloom.operators.depth import explode_sides
from tickloom.operators.payloads import Field, FieldType, parse_fields
from tickloom.operators.sequences import with_preceding_aggregates
from tickloom.schemas import BOOK_DEPTH
from tickloom.sources.reuse import (
    broadcast_if_small,
    materialize,
    materialize_to_parquet,
)

SUBSCRIBE = "subscribe"
UNSUBSCRIBE = "unsubscribe"
CHANGE_ORDER = ["changed_at", "change_id"]

ALL_LEVELS = FieldType(lambda raw, _: raw, LEVEL_LIST)
FEED_FIELDS = (
    IS_DATA,
    STOCK_SYMBOL,
    Field("bids", "data.bids", ALL_LEVELS),
    Field("asks", "data.asks", ALL_LEVELS),
)


def _valid_changes(changes: DataFrame) -> DataFrame:
    is_known_type = col("change_type").isin(SUBSCRIBE, UNSUBSCRIBE)
    valid = changes.filter(col("symbol").isNotNull() & is_known_type)
    return valid.withColumn("subscribes", col("change_type") == SUBSCRIBE)


def active(changes: DataFrame) -> DataFrame:
    """Return the symbols whose latest change is a subscribe, with that change and its depth."""
    latest_change = F.max(struct(*CHANGE_ORDER, "subscribes", "depth_level")).alias(
        "last"
    )
    depth = when(col("last.depth_level") >= 1, col("last.depth_level")).otherwise(
        BOOK_DEPTH
    )
    return (
        _valid_changes(changes)
        .groupBy("symbol")
        .agg(latest_change)
        .filter("last.subscribes")
        .select(
            "symbol", depth.alias("depth_level"), "last.change_id", "last.changed_at"
        )
    )


def explode_subscribed_levels(frames: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Explode subscribed symbols' frames into one row per level, up to each ``depth_level``."""
    depths = broadcast_if_small(subscriptions.select("symbol", "depth_level"))
    subscribed_frames = (
        parse_fields(frames, FEED_FIELDS).filter("is_data").join(depths, "symbol")
    )
    return explode_sides(subscribed_frames, col("depth_level")).select(
        "frame_id",
        "side",
        col("position").alias("level"),
        "symbol",
        parse_number(col("entry.price")).alias("price"),
        parse_number(col("entry.volume")).alias("volume"),
    )


def subscription_periods(changes: DataFrame) -> DataFrame:
    """Return each symbol's subscription periods. ``valid_to`` is null while a period is open.

    A running count of preceding unsubscribes splits the history into runs, each ended by an
    unsubscribe. The first subscribe in a run opens its period, and later ones are ignored.
    """
    is_subscribe = col("subscribes")
    runs = with_preceding_aggregates(
        _valid_changes(changes),
        ["symbol"],
        CHANGE_ORDER,
        total={"run": (~is_subscribe).cast("int")},
    )
    return (
        runs.groupBy("run", "symbol")
        .agg(
            F.min(when(is_subscribe, struct(*CHANGE_ORDER))).alias("opening"),
            F.max(when(~is_subscribe, col("changed_at"))).alias("valid_to"),
        )
        .filter(col("opening").isNotNull())
        .select(
            "symbol",
            "opening.change_id",
            col("opening.changed_at").alias("valid_from"),
            "valid_to",
        )
    )


def snapshot_coverage(changes: DataFrame, books: DataFrame) -> DataFrame:
    """Return each subscription period with the count and time range of its stored snapshots.

    A symbol's periods never overlap, so a snapshot can only belong to the most recently started
    one. An as-of join finds it; a range join would pair the snapshot with every period of its
    symbol.
    """
    periods = materialize(subscription_periods(changes))
    start_ms = _ceil_to_epoch_ms("valid_from")
    end_ms = _ceil_to_epoch_ms("valid_to")
    period_starts = periods.filter(end_ms.isNull() | (start_ms < end_ms)).select(
        "symbol",
        start_ms.alias("ms"),
        lit(0).cast("long").alias("count"),
        struct("change_id", end_ms.alias("end_ms")).alias("period"),
    )
    snapshot_counts = books.groupBy("symbol", col("long_timestamp").alias("ms")).count()
    timeline = materialize_to_parquet(
        period_starts.unionByName(snapshot_counts, allowMissingColumns=True)
    )
    # A period start has a count of 0, so it sorts before snapshots in the same millisecond.
    order_by = ["ms", "count"]
    matched = with_preceding_aggregates(
        timeline, ["symbol"], order_by, last={"period": col("period")}
    )
    is_in_period = col("period").isNotNull() & coalesce(
        col("ms") < col("period.end_ms"), lit(True)
    )
    snapshot_stats = (
        matched.filter((col("count") > 0) & is_in_period)
        .groupBy("period.change_id")
        .agg(
            F.sum("count").alias("snapshot_count"),
            F.min("ms").alias("first_snapshot_ms"),
            F.max("ms").alias("last_snapshot_ms"),
        )
    )
    coverage = periods.join(snapshot_stats, "change_id", "left").fillna(
        {"snapshot_count": 0}
    )
    return coverage.select(*periods.columns, *snapshot_stats.columns[1:])


def _ceil_to_epoch_ms(timestamp_col: str) -> Column:
    return -floor_div(-unix_micros(timestamp_col), 1_000)
