"""Jobs that build price bars from trades, update them incrementally, and derive indicators."""

from collections.abc import Sequence
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.functions.times import MINUTE_MS
from tickloom.operators import bars, correlation, indicators, logs, trades
from tickloom.operators.bars import PRICE_COLUMNS, TAKER_VOLUME_COLUMNS, VOLUME_COLUMNS
from tickloom.operators.payloads import filter_accepted
from tickloom.plans.defaults import HOURS_PER_WEEK, LAST_WEEK_START
from tickloom.schemas import TRADE_KEY, TRADE_STREAM
from tickloom.sources import warehouse
from tickloom.sources.files import resolve_output_dir
from tickloom.sources.inputs import read_input, stream_input
from tickloom.sources.reuse import broadcast_if_small, cached, materialize
from tickloom.sources.table import Table
from tickloom.streaming.bars import GRACE_PERIOD_MS, start_bars_stream

BAR_KEY = ["symbol", "bar_start"]


def kline_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    intervals: Sequence[str] = bars.INTERVALS,
) -> DataFrame:
    """Write every symbol's bars at the exchange's intervals, from one minute to one month."""
    interval_bars = bars.build_multi_interval_bars(
        read_input(spark, data_dir, "agg_trades"), intervals
    )
    # Not partitioned by interval: "1m" and "1M" would collide on case-insensitive file systems.
    path = f"{resolve_output_dir(spark, output_dir)}/kline_bars"
    table = Table(spark, path, interval_bars.schema, sort_by=["bar_interval", *BAR_KEY])
    table.replace(interval_bars)
    return table.read()


def kline_gap_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = LAST_WEEK_START,
    bar_count: int = 4 * HOURS_PER_WEEK,
    bar_minutes: int = 15,
) -> DataFrame:
    """Build a continuous bar series per symbol, forward-filling the last price into empty bars."""
    stored_trades = read_input(spark, data_dir, "agg_trades")
    return bars.build_gap_filled_bars(
        stored_trades, start, bar_count, bar_minutes * MINUTE_MS
    )


def kline_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the hourly bars table with trades that exist only in the log.

    The first run builds the table from the stored trades. Every run then rebuilds only the bars
    affected by logged trades and newly stored files, so the job is idempotent. Logged trades are
    persisted alongside the bars, because the log will be trimmed before the next run.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/hourly_bars"
    stored_trades = read_input(spark, data_dir, "agg_trades")
    base_trades = stored_trades.withColumn("is_new", lit(False))
    initial_bars = bars.hourly_bars(bars.with_hourly_bar_keys(base_trades))
    table = Table(spark, path, initial_bars.schema, "bar_date", BAR_KEY)
    table.seed(table.clustered(initial_bars), sources=stored_trades.inputFiles())
    newly_stored, new_files = table.unloaded(stored_trades)

    log_entries = logs.filter_stream(
        read_input(spark, data_dir, "stream_log"), TRADE_STREAM
    )
    with cached(
        filter_accepted(trades.decode_trades(log_entries)).drop("payload")
    ) as logged_trades:
        new_trades = materialize(
            trades.find_missing_trades(logged_trades, stored_trades).filter(
                trades.has_valid_price_and_quantity()
            )
        )
    archive_table = warehouse.trade_table(spark, f"{path}/_logged")
    archive_table.append_absent(trades.with_trade_date(new_trades), TRADE_KEY)

    archived_trades = archive_table.read().drop("trade_date")
    backfilled_trades = archived_trades.join(newly_stored, TRADE_KEY, "left_semi")
    changed_trades = bars.with_hourly_bar_keys(
        new_trades.unionByName(newly_stored).unionByName(backfilled_trades)
    )
    log_only_trades = trades.exclude_stored_trades(
        archived_trades, stored_trades
    ).withColumn("is_new", lit(True))
    _rebuild_bars(
        table, changed_trades, base_trades.unionByName(log_only_trades), new_files
    )
    return table.read().drop("bar_date")


def kline_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and MACD over each symbol's full minute bar history."""
    return indicators.macd(read_input(spark, data_dir, "agg_trades"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility and maximum drawdown."""
    return indicators.daily_risk(read_input(spark, data_dir, "agg_trades"))


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol's five-minute returns on the taker buy share of volume."""
    return indicators.fit_price_impact(read_input(spark, data_dir, "agg_trades"))


def return_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = LAST_WEEK_START,
    hours: int = HOURS_PER_WEEK,
    peers: int = correlation.DEFAULT_PEER_COUNT,
) -> DataFrame:
    """Find each symbol's most correlated peers by hourly returns."""
    returns = correlation.hourly_returns(
        read_input(spark, data_dir, "agg_trades"), start, hours
    )
    return correlation.top_correlated_peers(returns, peers)


def symbol_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = LAST_WEEK_START,
    hours: int = HOURS_PER_WEEK,
    threshold: float = correlation.CORRELATION_THRESHOLD,
) -> DataFrame:
    """Group symbols into the connected components of their return correlation graph."""
    returns = correlation.hourly_returns(
        read_input(spark, data_dir, "agg_trades"), start, hours
    )
    return correlation.group_correlated_symbols(returns, threshold)


def stream_kline_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    grace_ms: int = GRACE_PERIOD_MS,
    max_files: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Stream one-minute bars that close after a grace period, writing late trades separately."""
    trade_stream = stream_input(spark, data_dir, "agg_trades", max_files)
    output_root = resolve_output_dir(spark, output_dir)
    paths = f"{output_root}/minute_bars", f"{output_root}/late_trades"
    bars_stream = start_bars_stream(trade_stream, *paths, "1m", grace_ms, follow)
    return bars_stream.result().select(
        *BAR_KEY, *PRICE_COLUMNS, *VOLUME_COLUMNS, "taker_buy_volume", "is_closed"
    )


def stream_closed_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str = "1h",
    patience: str = "4 hours",
    max_files: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Stream bars of one interval, close each after a grace period, and return the closed bars.

    ``patience`` is the grace period. Trades that the exchange sent more than that long after
    their bar ended are written to a separate table.
    """
    trade_stream = stream_input(spark, data_dir, "agg_trades", max_files)
    output_root = resolve_output_dir(spark, output_dir)
    paths = (
        f"{output_root}/closed_bars_{interval}",
        f"{output_root}/late_trades_{interval}",
    )
    grace_ms = pd.Timedelta(patience) // pd.Timedelta(milliseconds=1)
    closed_bars = (
        start_bars_stream(trade_stream, *paths, interval, grace_ms, follow)
        .result()
        .filter("is_closed")
    )
    return closed_bars.select(
        *BAR_KEY, "bar_end", *PRICE_COLUMNS, *VOLUME_COLUMNS, *TAKER_VOLUME_COLUMNS
    )


def _rebuild_bars(
    table: Table,
    changed_trades: DataFrame,
    all_trades: DataFrame,
    source_files: set[str],
) -> None:
    """Upsert the hourly bars affected by ``changed_trades``, rewriting only their partitions."""
    affected_keys = broadcast_if_small(
        changed_trades.select(*BAR_KEY, "bar_date").distinct()
    )
    partition_dates = table.partitions_of(affected_keys)
    if not partition_dates:
        return
    start_time = datetime.fromisoformat(min(partition_dates)).replace(tzinfo=UTC)
    recent_trades = bars.with_hourly_bar_keys(
        all_trades.filter(col("trade_time") >= start_time)
    )
    rebuilt_bars = bars.hourly_bars(
        recent_trades.join(affected_keys, BAR_KEY, "left_semi")
    )

    def upsert_bars(existing_bars: DataFrame) -> DataFrame:
        return table.clustered(
            existing_bars.join(affected_keys, BAR_KEY, "left_anti").unionByName(
                rebuilt_bars
            )
        )

    table.rewrite(upsert_bars, partition_dates, sources=source_files)
