"""Jobs that analyse the captured futures feed: depth, quotes, funding, liquidations and latency."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import MINUTE_MS
from tickloom.operators import depth, distributions, futures
from tickloom.operators.cascades import MAX_CASCADE_GAP_MS
from tickloom.schemas import BOOK_DEPTH
from tickloom.sources.files import resolve_output_dir
from tickloom.sources.inputs import read_input, stream_input
from tickloom.streaming.cascades import start_cascades_stream
from tickloom.streaming.views import start_exchange_bars_stream


def kline_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_files: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Upsert each micro-batch of frames into a table with one row per exchange bar."""
    frames = stream_input(spark, data_dir, "futures_frames", max_files)
    path = f"{resolve_output_dir(spark, output_dir)}/exchange_bars"
    return (
        start_exchange_bars_stream(frames, path, follow)
        .result()
        .drop("frame_id", "bar_date")
    )


def kline_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile captured trades with the exchange's closed minute bars to detect missing trades."""
    return futures.reconcile_klines(read_input(spark, data_dir, "futures_frames"))


def depth_sequence_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequence breaks in each symbol's depth updates, which make a rebuilt book unreliable."""
    return depth.find_sequence_breaks(read_input(spark, data_dir, "futures_frames"))


def depth_book_rebuild(
    spark: SparkSession, data_dir: str, *, levels: int = BOOK_DEPTH
) -> DataFrame:
    """Rebuild the top levels of each futures book as of the end of every hour with an update."""
    return depth.rebuild_hourly_books(
        read_input(spark, data_dir, "futures_frames"), levels
    )


def trade_quote_asof(
    spark: SparkSession, data_dir: str, *, max_age_ms: int = MINUTE_MS
) -> DataFrame:
    """As-of join each captured trade to the best bid and ask at its arrival time."""
    return futures.asof_join_quotes(
        read_input(spark, data_dir, "futures_frames"), max_age_ms
    )


def funding_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funding rate and its running total per symbol and funding time."""
    return futures.funding_rates(read_input(spark, data_dir, "futures_frames"))


def liquidation_impact(
    spark: SparkSession, data_dir: str, *, span_ms: int = MINUTE_MS
) -> DataFrame:
    """Aggregate trades in the ``span_ms`` windows before and after each forced liquidation."""
    frames = read_input(spark, data_dir, "futures_frames")
    return futures.trade_stats_around_liquidations(frames, span_ms)


def feed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exchange-to-capture latency quantiles per event type and hour."""
    return distributions.latency_quantiles(
        read_input(spark, data_dir, "futures_frames")
    )


def stream_liquidation_cascades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pause_ms: int = MAX_CASCADE_GAP_MS,
    max_files: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Sessionize each symbol's stream of forced liquidations into cascades."""
    frames = stream_input(spark, data_dir, "futures_frames", max_files)
    path = f"{resolve_output_dir(spark, output_dir)}/liquidation_cascades"
    return (
        start_cascades_stream(frames, path, pause_ms, follow).result().drop("end_date")
    )
