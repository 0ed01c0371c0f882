"""Jobs for storing, displaying, auditing and aggregating stock order book snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tickloom.operators import book_metrics, books, display
from tickloom.schemas import LEVEL_COLUMNS, LONG, STRING
from tickloom.sources import warehouse
from tickloom.sources.files import resolve_output_dir
from tickloom.sources.inputs import read_input, read_latest_partitions, stream_input
from tickloom.sources.json_records import (
    publish_report,
    nullify_non_finite,
    write_json_records,
)
from tickloom.sources.reuse import materialize, spread
from tickloom.streaming.reports import start_book_page_stream
from tickloom.streaming.views import (
    start_current_books_stream,
    start_latest_books_stream,
)


def book_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new flat snapshot files to the book table, partitioned by day and sorted by time."""
    table = warehouse.book_table(spark, resolve_output_dir(spark, output_dir))
    snapshots, new_files = table.unloaded(read_input(spark, data_dir, "book_snapshots"))
    if new_files:
        table.append(snapshots, sources=new_files)
    return table.read()


def book_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the book table and compact it into files with non-overlapping time ranges."""
    output_root = resolve_output_dir(spark, output_dir)
    table = warehouse.book_table(spark, output_root, read_from=STRING, copies=LONG)
    table.seed(read_input(spark, data_dir, "book_snapshots"))
    content_hash = xxhash64(*LEVEL_COLUMNS)
    table.rewrite(
        lambda df: table.clustered(books.deduplicate_snapshots(df), content_hash)
    )
    return table.read()


def latest_book(spark: SparkSession, data_dir: str, *, limit: int = 100) -> DataFrame:
    """Return the latest stored snapshots across all stocks."""
    return books.latest_books_pruned(
        read_latest_partitions(spark, data_dir, "book_snapshots", limit), limit
    )


def enrich_symbol_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each snapshot with its stock name."""
    return books.with_stock_names(*_read_books_and_names(spark, data_dir))


def server_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format both server columns of each snapshot as shard and replica labels."""
    return books.with_server_labels(read_input(spark, data_dir, "book_snapshots"))


def book_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int = books.LATEST_BOOK_COUNT,
) -> DataFrame:
    """Write the book page JSON: the latest snapshots with stock names, and per-server stats."""
    snapshots, stock_names = _read_books_and_names(spark, data_dir)
    labelled = books.with_server_labels(latest_book(spark, data_dir, limit=limit))
    latest = materialize(books.with_stock_names(labelled, stock_names))
    document = books.build_report_document(
        nullify_non_finite(latest), books.server_statistics(snapshots)
    )
    write_json_records(document, f"{resolve_output_dir(spark, output_dir)}/book_page")
    return latest


def data_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the book table's row count and date range per server."""
    server_stats = books.server_statistics(
        read_input(spark, data_dir, "book_snapshots")
    )
    sorted_stats = server_stats.coalesce(1).sortWithinPartitions("server")
    return publish_report(
        sorted_stats, f"{resolve_output_dir(spark, output_dir)}/data_distribution"
    )


def json_records_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all snapshots with their stock names as JSON records, and read the export back."""
    snapshots, stock_names = _read_books_and_names(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/book_export"
    return write_json_records(
        books.with_stock_names(spread(snapshots), stock_names), path
    ).read()


def book_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each snapshot as a display row of ten ``price|size`` cells."""
    snapshots, stock_names = _read_books_and_names(spark, data_dir)
    return display.book_rows(books.with_stock_names(spread(snapshots), stock_names))


def book_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each snapshot into a depth ladder with one row per populated level."""
    return display.ladder_rows(read_input(spark, data_dir, "book_snapshots"))


def book_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, missing values, crossed or unsorted books and gaps per stock and day."""
    return book_metrics.audit_book_quality(
        read_input(spark, data_dir, "book_snapshots")
    )


def book_spread_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted bid-ask spread per stock and trading day."""
    return book_metrics.compute_daily_spreads(
        read_input(spark, data_dir, "book_snapshots")
    )


def book_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute mid-price bars per stock, with microprice and bid-side pressure."""
    return book_metrics.build_mid_price_bars(
        read_input(spark, data_dir, "book_snapshots")
    )


def stream_latest_book(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_files: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Upsert each stock's latest book from the stock log. Late data never replaces a newer book."""
    log_stream = stream_input(spark, data_dir, "stream_log", max_files)
    path = f"{resolve_output_dir(spark, output_dir)}/current_books"
    current_books = start_current_books_stream(log_stream, path, follow).result()
    enriched = books.with_stock_names(
        current_books, read_input(spark, data_dir, "stock_names")
    )
    return enriched.select(
        "symbol", "stock_name", *current_books.drop("symbol").columns
    )


def stream_latest_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int = books.LATEST_BOOK_COUNT,
    max_files: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain a materialized view of the latest snapshots across stocks to avoid page queries."""
    log_stream = stream_input(spark, data_dir, "stream_log", max_files)
    path = f"{resolve_output_dir(spark, output_dir)}/live_latest_books"
    return start_latest_books_stream(log_stream, path, limit, follow).result()


def stream_book_page(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int = books.LATEST_BOOK_COUNT,
    max_files: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update the ``book_report`` document, reading each new snapshot only once."""
    snapshot_stream = stream_input(spark, data_dir, "book_snapshots", max_files)
    stock_names = read_input(spark, data_dir, "stock_names")
    path = f"{resolve_output_dir(spark, output_dir)}/live_book_page"
    return start_book_page_stream(
        snapshot_stream, stock_names, path, limit, follow
    ).result()


def _read_books_and_names(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "book_snapshots"), read_input(
        spark, data_dir, "stock_names"
    )
