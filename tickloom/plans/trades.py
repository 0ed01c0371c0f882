"""Jobs that write, query, validate and aggregate futures trades."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tickloom.operators import (
    display,
    distributions,
    indicators,
    logs,
    trade_checks,
    trades,
)
from tickloom.operators.payloads import (
    filter_accepted,
    rejected,
    clear_accepted_payloads,
)
from tickloom.operators.ranking import PAGE_SIZE, filter_page, with_pagination
from tickloom.plans.defaults import REPORT_TIME
from tickloom.schemas import ENTRY_KEY, STRING, TRADE_KEY, TRADE_STREAM, TRADES
from tickloom.sources import warehouse
from tickloom.sources.files import resolve_output_dir
from tickloom.sources.inputs import (
    read_input,
    read_latest_partitions,
    read_trades_since,
    stream_input,
)
from tickloom.sources.json_records import publish_report
from tickloom.sources.reuse import cached
from tickloom.streaming.views import (
    start_latest_trades_stream,
    start_window_statistics_stream,
)

DEFAULT_SYMBOL = "btcusdt"
STATISTICS_MINUTES = 5


def trades_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append typed trades from new files to the date-partitioned trade table, keeping duplicates."""
    table = warehouse.trade_table(spark, resolve_output_dir(spark, output_dir))
    new_trades_df, new_files = table.unloaded(read_input(spark, data_dir, "agg_trades"))
    if new_files:
        table.append(trades.with_trade_date(new_trades_df), sources=new_files)
    return table.read()


def trade_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the trade table and backfill missing trades from the log.

    Only date partitions that contain duplicates are rewritten, and missing trades are appended.
    Each step is atomic and idempotent.
    """
    output_path = resolve_output_dir(spark, output_dir)
    table = warehouse.trade_table(spark, output_path, origin=STRING)

    def deduplicate(stored_df: DataFrame) -> DataFrame:
        origin = F.max(coalesce("origin", lit("stored"))).alias("origin")
        return table.clustered(
            stored_df.groupBy(*TRADES.names, "trade_date").agg(origin)
        )

    input_df = trades.with_trade_date(
        read_input(spark, data_dir, "agg_trades").distinct()
    )
    if not table.seed(table.clustered(input_df.withColumn("origin", lit("stored")))):
        duplicates_df = (
            table.read()
            .groupBy(*TRADE_KEY, "trade_date")
            .count()
            .filter(col("count") > 1)
        )
        if affected_partitions := table.partitions_of(duplicates_df):
            table.rewrite(deduplicate, affected_partitions)

    entries_df = logs.filter_stream(
        read_input(spark, data_dir, "stream_log"), TRADE_STREAM
    )
    with cached(
        clear_accepted_payloads(trades.decode_trades(entries_df))
    ) as decoded_df:
        quarantine = warehouse.entry_quarantine_table(spark, output_path, "trade_merge")
        quarantine.append_absent(rejected(decoded_df), ENTRY_KEY)
        missing_df = trades.find_missing_trades(
            filter_accepted(decoded_df), table.read()
        )
        backfill_df = trades.with_trade_date(missing_df).withColumn(
            "origin", lit("log")
        )
        table.append(table.clustered(backfill_df))
    return table.read().fillna({"origin": "stored"}).drop("trade_date")


def latest_trades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    symbol: str = DEFAULT_SYMBOL,
    limit: int = trades.LATEST_TRADES_LIMIT,
) -> DataFrame:
    """Report the latest stored trades for one symbol."""
    latest_df = _read_latest_trades(spark, data_dir, symbol, limit)
    return publish_report(
        latest_df, f"{resolve_output_dir(spark, output_dir)}/latest_trades"
    )


def paginate(
    spark: SparkSession,
    data_dir: str,
    *,
    symbol: str = DEFAULT_SYMBOL,
    limit: int = trades.LATEST_TRADES_LIMIT,
    page: int = 1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of a symbol's latest trades, with the total page count."""
    latest_df = _read_latest_trades(spark, data_dir, symbol, limit)
    return filter_page(
        with_pagination(latest_df, ["symbol"], "position", page_size), page
    )


def latest_trades_from_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int = trades.LATEST_TRADES_LIMIT,
) -> DataFrame:
    """Report the valid trades among the latest log entries. Only those entries are parsed."""
    latest_entries_df = logs.tail(
        read_input(spark, data_dir, "stream_log"), TRADE_STREAM, limit
    )
    columns = ["position", "id_ms", "id_seq", *TRADES.names]
    valid_df = (
        filter_accepted(trades.decode_trades(latest_entries_df))
        .select(columns)
        .orderBy("position")
        .limit(limit)
    )
    path = f"{resolve_output_dir(spark, output_dir)}/latest_logged_trades"
    return publish_report(display.with_http_times(valid_df), path)


def format_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid trades in the log, with timestamps formatted as HTTP dates."""
    entries_df = logs.filter_stream(
        read_input(spark, data_dir, "stream_log"), TRADE_STREAM
    )
    valid_df = filter_accepted(trades.decode_trades(entries_df)).select(
        "id_ms", "id_seq", *TRADES.names
    )
    return display.with_http_times(valid_df)


def trade_display(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = trades.LATEST_TRADES_LIMIT,
    page: int | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Format each symbol's latest trades for display, returning all pages or only ``page``."""
    latest_df = trades.latest_per_symbol_pruned(
        read_input(spark, data_dir, "agg_trades"), limit
    )
    return filter_page(display.trade_rows(latest_df, page_size), page)


def trade_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] = (),
    intervals: Sequence[int] = (STATISTICS_MINUTES, 1_440),
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Compute trailing average price, volume, count and price range for some or all symbols."""
    recent_df = read_trades_since(
        spark, data_dir, now - timedelta(minutes=max(intervals))
    )
    requested_symbols = symbols or read_input(spark, data_dir, "agg_trades")
    return trades.trailing_statistics(recent_df, now, intervals, requested_symbols)


def rolling_trade_statistics(
    spark: SparkSession, data_dir: str, *, minutes: int = STATISTICS_MINUTES
) -> DataFrame:
    """Compute rolling-window statistics as of each trade."""
    return indicators.rolling_statistics(
        read_input(spark, data_dir, "agg_trades"), minutes
    )


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of trade ids that are missing from the table and need backfilling."""
    return trade_checks.find_id_gaps(read_input(spark, data_dir, "agg_trades"))


def price_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = trade_checks.OUTLIER_TOLERANCE,
) -> DataFrame:
    """Find bad ticks: trades priced far from the median for their minute."""
    return trade_checks.find_price_outliers(
        read_input(spark, data_dir, "agg_trades"), tolerance
    )


def trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and overall trade value quantiles per symbol, to identify large trades."""
    return distributions.trade_value_quantiles(
        read_input(spark, data_dir, "agg_trades")
    )


def busiest_price_levels(
    spark: SparkSession,
    data_dir: str,
    *,
    least_share: float = distributions.MIN_VOLUME_SHARE,
) -> DataFrame:
    """Find the price levels that account for at least ``least_share`` of a symbol's volume."""
    return distributions.high_volume_prices(
        read_input(spark, data_dir, "agg_trades"), least_share
    )


def stream_latest_trades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int = trades.LATEST_TRADES_LIMIT,
    max_files: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain the latest trades for each symbol as new trades arrive."""
    stream_df = stream_input(spark, data_dir, "agg_trades", max_files)
    path = f"{resolve_output_dir(spark, output_dir)}/live_latest_trades"
    return start_latest_trades_stream(stream_df, path, limit, follow).result()


def stream_trade_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    minutes: int = STATISTICS_MINUTES,
    max_files: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain trailing statistics per symbol and minute. Late trades update their windows."""
    stream_df = stream_input(spark, data_dir, "agg_trades", max_files)
    path = f"{resolve_output_dir(spark, output_dir)}/live_trade_statistics"
    windows_df = start_window_statistics_stream(
        stream_df, path, minutes, follow
    ).result()
    return windows_df.drop("price_sum", "window_date")


def _read_latest_trades(
    spark: SparkSession, data_dir: str, symbol: str, limit: int
) -> DataFrame:
    recent_df = read_latest_partitions(
        spark, data_dir, "agg_trades", limit, trades.matches_symbol(symbol)
    )
    return trades.latest_for_symbol(recent_df, symbol, limit)
