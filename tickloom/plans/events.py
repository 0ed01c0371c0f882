"""Jobs that route the captured futures feed and decode each event type into a typed table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tickloom.operators import event_fields as feed
from tickloom.operators.depth import explode_level_changes
from tickloom.operators.events import (
    OTHER,
    decode_events,
    route_frames,
    screen_any_frames,
)
from tickloom.operators.payloads import (
    filter_accepted,
    rejected,
    clear_accepted_payloads,
)
from tickloom.schemas import BOOK_DEPTH, FRAMES
from tickloom.sources import warehouse
from tickloom.sources.files import resolve_output_dir
from tickloom.sources.inputs import read_input
from tickloom.sources.json_records import write_json_records
from tickloom.sources.reuse import cached
from tickloom.sources.table import overwrite_table


def feed_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate that each frame in both feeds is a single JSON object, and quarantine the rest."""
    output_root = resolve_output_dir(spark, output_dir)
    scans = []
    for feed_name in ("futures", "stock"):
        validated = screen_any_frames(
            read_input(spark, data_dir, f"{feed_name}_frames")
        )
        scan = overwrite_table(
            clear_accepted_payloads(validated), f"{output_root}/{feed_name}_scan"
        )
        warehouse.frame_quarantine_table(
            spark, output_root, f"{feed_name}_scan"
        ).replace(rejected(scan))
        scans.append(
            scan.select(
                lit(feed_name).alias("feed"), "frame_id", "received_at", "reason"
            )
        )
    return scans[0].unionByName(scans[1])


def route_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write futures frames partitioned by event type route, along with per-route frame counts."""
    output_root = resolve_output_dir(spark, output_dir)
    frames = route_frames(read_input(spark, data_dir, "futures_frames"))
    routed = overwrite_table(
        frames.select(*FRAMES.names, "route"), f"{output_root}/routed_frames", "route"
    )
    counts = routed.groupBy("route").agg(count("*").alias("frame_count"))
    write_json_records(
        counts.coalesce(1).sortWithinPartitions("route"), f"{output_root}/route_counts"
    )
    return routed.select("frame_id", "route")


def decode_mark_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode mark prices and funding rates."""
    return _decode_to_table(spark, data_dir, output_dir, feed.MARK_PRICE, "mark_prices")


def decode_kline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the exchange's kline (bar) updates, one row per update."""
    return _decode_to_table(spark, data_dir, output_dir, feed.KLINE, "kline_updates")


def decode_depth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode depth updates into one row per level change, limited to the first five per side."""

    def explode_first_changes(updates: DataFrame, columns: list[str]) -> DataFrame:
        changes = explode_level_changes(updates.select(columns), BOOK_DEPTH)
        key_columns = ["frame_id", "side", "position"]
        return changes.select(*key_columns, *changes.drop(*key_columns).columns)

    return _decode_to_table(
        spark, data_dir, output_dir, feed.DEPTH, "depth_changes", explode_first_changes
    )


def decode_book_ticker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode best bids and asks, keeping ``received_at`` because they have no event time."""

    def with_received_at(quotes: DataFrame, columns: list[str]) -> DataFrame:
        return quotes.select(columns[0], "received_at", *columns[1:])

    return _decode_to_table(
        spark, data_dir, output_dir, feed.BOOK_TICKER, "book_tickers", with_received_at
    )


def decode_continuous_kline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode kline updates for continuous contracts."""
    return _decode_to_table(
        spark, data_dir, output_dir, feed.CONTINUOUS_KLINE, "continuous_kline_updates"
    )


def decode_mini_ticker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode 24-hour mini tickers."""
    return _decode_to_table(
        spark, data_dir, output_dir, feed.MINI_TICKER, "mini_tickers"
    )


def decode_ticker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode full 24-hour tickers."""
    return _decode_to_table(spark, data_dir, output_dir, feed.TICKER, "tickers")


def decode_liquidation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode forced liquidations."""
    return _decode_to_table(
        spark, data_dir, output_dir, feed.LIQUIDATION, "liquidations"
    )


def decode_composite_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode composite index prices."""
    return _decode_to_table(
        spark, data_dir, output_dir, feed.COMPOSITE_INDEX, "composite_indexes"
    )


def decode_other_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the raw payloads of unknown event types so that feed changes can be investigated."""
    routed = route_frames(read_input(spark, data_dir, "futures_frames"))
    unknown_events = routed.filter(col("route") == OTHER)
    path = f"{resolve_output_dir(spark, output_dir)}/unknown_events"
    return overwrite_table(
        unknown_events.select("frame_id", "received_at", "event_type", "payload"), path
    )


def _decode_to_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    event_type: str,
    table_name: str,
    shape: Callable[[DataFrame, list[str]], DataFrame] = lambda df, columns: df.select(
        columns
    ),
) -> DataFrame:
    """Parse one event type once, write its output and quarantine tables, and return the output."""
    output_root = resolve_output_dir(spark, output_dir)
    columns = ["frame_id", *(field.name for field in feed.EVENT_FIELDS[event_type])]
    decoded = decode_events(read_input(spark, data_dir, "futures_frames"), event_type)
    with cached(clear_accepted_payloads(decoded)) as events:
        warehouse.frame_quarantine_table(spark, output_root, table_name).replace(
            rejected(events)
        )
        return overwrite_table(
            shape(filter_accepted(events), columns), f"{output_root}/{table_name}"
        )
