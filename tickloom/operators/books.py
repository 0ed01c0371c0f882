"""Flatten the stock feed into five-level order books, and report on the book table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    get,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from tickloom.functions.parsing import parse_number
from tickloom.functions.text import server_label
from tickloom.functions.times import format_ms
from tickloom.operators.payloads import (
    BAD_VALUE,
    MALFORMED,
    MILLISECONDS,
    MISSING_FIELD,
    TEXT,
    Field,
    FieldType,
    all_present,
    all_non_null,
    json_type,
    parse_fields,
)
from tickloom.operators.ranking import filter_latest_candidates, top_k
from tickloom.schemas import BOOK_DEPTH, BOOK_SNAPSHOTS, LEVELS, SIDES, STRING, schema

SHORT_BOOK = "short_book"
UNKNOWN_STOCK = "Unknown"
LATEST_BOOK_COUNT = 20
SERVER_COLUMNS = ("read_from", "host_name")

# Command IDs of the feed's subscription and heartbeat responses.
CONTROL_COMMANDS = (22003, 20003)

LEVEL_LIST = ArrayType(schema(price=STRING, volume=STRING))


def _is_data_cmd_id(command: Column, path: str) -> Column:
    """Check that ``cmd_id`` is present (even if null) and is not a numeric control command."""
    return (
        when(command.isNull(), json_type(path).isNotNull())
        .when(
            command.try_cast("double").isin(*CONTROL_COMMANDS),
            json_type(path) == "STRING",
        )
        .otherwise(True)
    )


def _parse_top_levels(levels: Column, _: str) -> Column:
    """Parse the first five levels. A level is null unless both its price and size parse."""

    def parse_level(level: Column) -> Column:
        price = parse_number(level["price"])
        size = parse_number(level["volume"])
        return struct(price.alias("price"), size.alias("size"))

    def null_if_incomplete(level: Column) -> Column:
        return when(level["price"].isNotNull() & level["size"].isNotNull(), level)

    return transform(
        transform(F.slice(levels, 1, BOOK_DEPTH), parse_level), null_if_incomplete
    )


IS_DATA = Field("is_data", "cmd_id", FieldType(_is_data_cmd_id))
STOCK_SYMBOL = Field("symbol", "data.code", TEXT)
BOOK_FIELDS = (
    STOCK_SYMBOL,
    Field("long_timestamp", "data.tick_time", MILLISECONDS),
    Field("bids", "data.bids", FieldType(_parse_top_levels, LEVEL_LIST)),
    Field("asks", "data.asks", FieldType(_parse_top_levels, LEVEL_LIST)),
)


def screen_stock_frames(frames: DataFrame) -> DataFrame:
    """Keep data messages, flag malformed ones with a ``reason`` and drop control responses."""
    return (
        parse_fields(frames, [IS_DATA])
        .filter(~col("is_object") | col("is_data"))
        .select(*frames.columns, when(~col("is_object"), MALFORMED).alias("reason"))
    )


def flatten_books(rows: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add the book table's columns, and a ``reason`` for payloads that are not five-level books.

    Levels keep their payload order, and those after the fifth are ignored. The date and time
    columns are formatted in ``zone``.
    """
    return _flatten_levels(parse_fields(rows, BOOK_FIELDS), zone)


def flatten_book_frames(frames: DataFrame, zone: str = "UTC") -> DataFrame:
    """Flatten the raw feed like ``flatten_books``, dropping control responses."""
    parsed = parse_fields(frames, [IS_DATA, *BOOK_FIELDS])
    return _flatten_levels(
        parsed.filter(~col("is_object") | col("is_data")).drop("is_data"), zone
    )


def _flatten_levels(books: DataFrame, zone: str) -> DataFrame:
    level_columns = {
        f"{side}_{measure}{level}": get(f"{side}s", level - 1)[measure]
        for measure in ("price", "size")
        for side in SIDES
        for level in LEVELS
    }
    # Validate the arrays: filtering on the twenty aliases makes Spark infer 2**20 constraints.
    has_all_levels = array_size(array_compact(concat("bids", "asks"))) == 2 * BOOK_DEPTH
    reason = (
        when(all_non_null(BOOK_FIELDS) & has_all_levels, lit(None))
        .when(~col("is_object"), MALFORMED)
        .when(~all_present(BOOK_FIELDS), MISSING_FIELD)
        .when(least(array_size("bids"), array_size("asks")) < BOOK_DEPTH, SHORT_BOOK)
        .otherwise(BAD_VALUE)
    )
    time_ms = col("long_timestamp")
    time_columns = {
        "book_date": format_ms(time_ms, "yyyy-MM-dd", zone),
        "date_time_str": format_ms(time_ms, "yyyy-MM-dd HH:mm:ss.SSS", zone),
    }
    flattened = books.withColumns(time_columns | level_columns).withColumn(
        "reason", reason
    )
    return flattened.drop("is_object", "bids", "asks")


def with_stock_names(books: DataFrame, stock_names: DataFrame) -> DataFrame:
    """Add ``stock_name``. Spark auto-broadcasts the lookup table as long as its files are small."""
    stock_name = coalesce("stock_name", lit(UNKNOWN_STOCK)).alias("stock_name")
    return books.join(stock_names, "symbol", "left").select(*books.columns, stock_name)


def with_server_labels(books: DataFrame) -> DataFrame:
    """Format the inserting and storing servers as shard and replica labels."""
    return books.withColumns({name: server_label(col(name)) for name in SERVER_COLUMNS})


def latest_books(books: DataFrame, limit: int = LATEST_BOOK_COUNT) -> DataFrame:
    """The newest snapshots across all symbols. The other columns only break ties."""
    tie_breakers = [
        name for name in books.columns if name not in ("date_time_str", "symbol")
    ]
    return top_k(books, [desc("date_time_str"), "symbol", *tie_breakers], limit)


def latest_books_pruned(books: DataFrame, limit: int = LATEST_BOOK_COUNT) -> DataFrame:
    """Return ``latest_books`` for a large table, scanning only one column of its older files."""
    return latest_books(filter_latest_candidates(books, "date_time_str", limit), limit)


def current_books(books: DataFrame) -> DataFrame:
    """Return the latest logged book per symbol, breaking ties by the later log entry."""
    value_columns = [name for name in books.columns if name != "symbol"]
    latest = max_by(struct(*value_columns), struct("long_timestamp", "id_ms", "id_seq"))
    return books.groupBy("symbol").agg(latest.alias("book")).select("symbol", "book.*")


def server_statistics(books: DataFrame) -> DataFrame:
    """Return the row count and date range per storing server."""
    # Count per day first so the large step is a hash aggregation; string min/max needs a sort.
    daily_counts = books.groupBy("read_from", "book_date").count()
    partial_stats = daily_counts.select("read_from", "count", "book_date", "book_date")
    return merge_server_statistics(
        partial_stats.toDF("server", "row_count", "min_date", "max_date")
    )


def merge_server_statistics(parts: DataFrame) -> DataFrame:
    """Merge partial ``server_statistics`` results into one row per server."""
    return parts.groupBy("server").agg(
        F.sum("row_count").alias("row_count"),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
    )


def build_report_document(latest: DataFrame, statistics: DataFrame) -> DataFrame:
    """Build one ``{book, stat}`` row with sorted arrays of top-k snapshots and server stats."""
    book = latest.select(struct("*").alias("book"))
    stat = struct("*").alias("stat")
    combined = book.unionByName(statistics.select(stat), allowMissingColumns=True)
    return combined.agg(
        *[sort_array(collect_list(name)).alias(name) for name in combined.columns]
    )


def deduplicate_snapshots(books: DataFrame) -> DataFrame:
    """Deduplicate snapshots across servers, recording the number of merged rows in ``copies``.

    ``books`` has a ``copies`` column from earlier compactions, which is null on rows added since.
    """
    dedup_keys = [name for name in BOOK_SNAPSHOTS.names if name not in SERVER_COLUMNS]
    return (
        # This is a sort-based aggregation, which is fastest with the most selective key first.
        books.groupBy(sorted(dedup_keys, key=lambda name: name != "long_timestamp"))
        .agg(
            F.min(struct(*SERVER_COLUMNS)).alias("holder"),
            F.sum(coalesce("copies", lit(1))).alias("copies"),
        )
        .select(*dedup_keys, "holder.*", "copies")
        .select(*BOOK_SNAPSHOTS.names, "copies")
    )
