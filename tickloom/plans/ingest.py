"""Jobs that ingest captured frames through the message log into the trade and book tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.operators import books, logs, trades
from tickloom.operators.events import screen_any_frames, screen_trade_frames
from tickloom.operators.payloads import (
    filter_accepted,
    rejected,
    clear_accepted_payloads,
)
from tickloom.schemas import (
    BOOKS,
    ENTRY_KEY,
    LOG,
    STOCK_STREAM,
    STRING,
    TRADE_STREAM,
    TRADES,
)
from tickloom.sources import warehouse
from tickloom.sources.files import resolve_output_dir
from tickloom.sources.inputs import read_input, stream_input, stream_table
from tickloom.sources.json_records import publish_report
from tickloom.sources.reuse import cached
from tickloom.sources.table import Table
from tickloom.streaming import consumers
from tickloom.streaming.producers import Producer
from tickloom.streaming.reports import (
    start_book_report_stream,
    start_trade_report_stream,
)
from tickloom.streaming.runner import QueryHandle, await_termination
from tickloom.streaming.strict import consume_strict_batches

BOOK_CONTENT = [name for name in BOOKS.names if name != "host_name"]


def futures_feed_to_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream_name: str = TRADE_STREAM,
    symbols: Sequence[str] = (),
    max_size: int | None = None,
    slack: int = logs.TRIM_SLACK,
    follow: bool = False,
) -> DataFrame:
    """Append captured trades to the log with increasing IDs and return the new entries.

    If ``symbols`` is given, only trades for those symbols are appended. If ``max_size`` is set,
    the stream is trimmed after each load, as in ``log_retain_latest``.
    """

    def validate_frames(frames: DataFrame) -> DataFrame:
        return screen_trade_frames(frames, symbols)

    producer = Producer(
        validate_frames,
        stream_name,
        resolve_output_dir(spark, output_dir),
        max_size,
        slack,
    )
    return _append_feed_to_log(spark, data_dir, "futures_frames", producer, follow)


def stock_feed_to_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream_name: str = STOCK_STREAM,
    max_size: int | None = None,
    slack: int = logs.TRIM_SLACK,
    follow: bool = False,
) -> DataFrame:
    """Append captured stock frames, excluding control frames, to the log and return the entries.

    If ``max_size`` is set, the stream is trimmed after each load, as in ``log_retain_latest``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    producer = Producer(
        books.screen_stock_frames, stream_name, base_dir, max_size, slack
    )
    return _append_feed_to_log(spark, data_dir, "stock_frames", producer, follow)


def log_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    frames: str = "futures_frames",
    stream_name: str = "futures",
    follow: bool = False,
) -> DataFrame:
    """Append every captured JSON object to a log stream, regardless of its content."""
    producer = Producer(
        screen_any_frames, stream_name, resolve_output_dir(spark, output_dir)
    )
    return _append_feed_to_log(spark, data_dir, frames, producer, follow)


def drop_control_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock data frames, filtering out subscription and heartbeat responses."""
    validated_df = books.screen_stock_frames(
        read_input(spark, data_dir, "stock_frames")
    )
    return filter_accepted(validated_df).drop("reason")


def decode_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log's valid trades into typed rows with their entry IDs."""
    entries = logs.filter_stream(
        read_input(spark, data_dir, "stream_log"), TRADE_STREAM
    )
    return filter_accepted(trades.decode_trades(entries)).select(
        "id_ms", "id_seq", *TRADES.names
    )


def flatten_book(spark: SparkSession, data_dir: str, *, zone: str = "UTC") -> DataFrame:
    """Flatten the log's valid order books into five-level rows with their entry IDs."""
    entries = logs.filter_stream(
        read_input(spark, data_dir, "stream_log"), STOCK_STREAM
    )
    return filter_accepted(books.flatten_books(entries, zone)).select(
        "id_ms", "id_seq", *BOOK_CONTENT
    )


def trade_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the trade table directly from futures frames, skipping files already loaded."""
    base_dir = resolve_output_dir(spark, output_dir)
    return _backfill(
        read_input(spark, data_dir, "futures_frames"),
        trades.decode_trade_frames,
        warehouse.trade_table(spark, base_dir),
        warehouse.frame_quarantine_table(spark, base_dir, "trade_backfill"),
    )


def book_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    host_name: str | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Backfill the book table directly from stock frames, skipping files already loaded."""
    base_dir = resolve_output_dir(spark, output_dir)
    return _backfill(
        read_input(spark, data_dir, "stock_frames"),
        lambda frames: consumers.with_host_name(
            books.flatten_book_frames(frames, zone), host_name
        ),
        warehouse.book_table(spark, base_dir),
        warehouse.frame_quarantine_table(spark, base_dir, "book_backfill"),
    )


def stream_trade_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_files: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Consume the trades log into the trade table, acknowledging entries once written."""
    base_dir = resolve_output_dir(spark, output_dir)
    log = stream_input(spark, data_dir, "stream_log", max_files)
    await_termination(consumers.start_trade_consumer(log, base_dir, follow))
    return warehouse.trade_table(spark, base_dir).read().select(TRADES.names)


def stream_book_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    host_name: str | None = None,
    zone: str = "UTC",
    max_files: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Consume the stock log into the book table, acknowledging entries once written."""
    base_dir = resolve_output_dir(spark, output_dir)
    log = stream_input(spark, data_dir, "stream_log", max_files)
    await_termination(
        consumers.start_book_consumer(log, base_dir, follow, host_name, zone)
    )
    return warehouse.book_table(spark, base_dir).read()


def stream_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_files: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Write invalid log entries to a dead-letter table with their rejection reasons."""
    log = stream_input(spark, data_dir, "stream_log", max_files)
    dead_letters = consumers.start_dead_letter_stream(
        log, resolve_output_dir(spark, output_dir), follow
    ).result()
    return dead_letters.select(*ENTRY_KEY, "reason", "payload")


def trade_ingest_strict_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = logs.BATCH_SIZE,
) -> DataFrame:
    """Load the trades log in all-or-nothing batches and return the status of each batch."""
    entries = logs.filter_stream(
        read_input(spark, data_dir, "stream_log"), TRADE_STREAM
    )
    return consume_strict_batches(
        entries, resolve_output_dir(spark, output_dir), batch_size
    )


def trade_feed_to_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int = trades.LATEST_TRADES_LIMIT,
    max_files: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Run the futures producer and consumer, then report the latest trades per symbol.

    If ``follow`` is set, the report is refreshed after every micro-batch.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    table = warehouse.trade_table(spark, base_dir)
    table.seed(trades.with_trade_date(read_input(spark, data_dir, "agg_trades")))
    frames = stream_input(spark, data_dir, "futures_frames", max_files)
    producer = Producer(screen_trade_frames, TRADE_STREAM, base_dir)
    queries = _start_pipeline(
        frames, producer, consumers.start_trade_consumer, max_files, follow
    )
    path = f"{base_dir}/trade_report"
    if follow:
        stream_df = stream_table(table).select(TRADES.names)
        queries.append(start_trade_report_stream(stream_df, path, limit, follow).run)
    await_termination(*queries)
    return publish_report(trades.latest_per_symbol_pruned(table.read(), limit), path)


def book_feed_to_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int = books.LATEST_BOOK_COUNT,
    max_files: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Run the stock producer and consumer, then report the latest snapshots with stock names.

    If ``follow`` is set, the report is refreshed after every micro-batch.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    table = warehouse.book_table(spark, base_dir, read_from=STRING)
    table.seed(read_input(spark, data_dir, "book_snapshots"))
    frames = stream_input(spark, data_dir, "stock_frames", max_files)
    producer = Producer(books.screen_stock_frames, STOCK_STREAM, base_dir)
    stock_names = read_input(spark, data_dir, "stock_names")
    path = f"{base_dir}/book_report"
    queries = _start_pipeline(
        frames, producer, consumers.start_book_consumer, max_files, follow
    )
    if follow:
        stream_df = stream_table(table).select(BOOK_CONTENT)
        queries.append(
            start_book_report_stream(stream_df, stock_names, path, limit, follow).run
        )
    await_termination(*queries)

    snapshots = table.read().select(BOOK_CONTENT)
    enriched_df = books.with_stock_names(
        books.latest_books_pruned(snapshots, limit), stock_names
    )
    report = enriched_df.withColumn("table_rows", lit(snapshots.count()).cast("long"))
    return publish_report(report.orderBy("position").limit(limit), path)


def _append_feed_to_log(
    spark: SparkSession, data_dir: str, frames: str, producer: Producer, follow: bool
) -> DataFrame:
    log = warehouse.log_table(spark, producer.folder)
    log.seed(read_input(spark, data_dir, "stream_log", optional=True))
    if follow:
        await_termination(producer.start(stream_input(spark, data_dir, frames), follow))
    else:
        producer.append(read_input(spark, data_dir, frames))
    appended_df = log.entries_of(producer.stream_name).filter(
        col("frame_id").isNotNull()
    )
    return appended_df.select("frame_id", *LOG.names)


def _backfill(
    source_df: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    table: Table,
    quarantine: Table,
) -> DataFrame:
    frames, new_files = table.unloaded(source_df)
    if new_files:
        with cached(clear_accepted_payloads(decode(frames))) as validated_df:
            quarantine.append_absent(rejected(validated_df), ["frame_id"])
            table.append(filter_accepted(validated_df), sources=new_files)
    return table.read()


def _start_pipeline(
    frames: DataFrame,
    producer: Producer,
    start_consumer: Callable[[DataFrame, str, bool], QueryHandle],
    max_files: int | None,
    follow: bool,
) -> list[QueryHandle]:
    """Start a producer and its log consumer, concurrently if ``follow``, otherwise sequentially."""
    producer_query = producer.start(frames, follow)
    if not follow:
        await_termination(producer_query)
    log = stream_table(
        warehouse.log_table(frames.sparkSession, producer.folder), max_files
    )
    return [producer_query, start_consumer(log, producer.folder, follow)]
