"""Sessionize each symbol's forced liquidations into cascades, split by an inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_millis

from tickloom.functions.times import MINUTE_MS, period_start_ms, utc_date

MAX_CASCADE_GAP_MS = MINUTE_MS


def aggregate_partial_cascades(
    liquidations: DataFrame, max_gap_ms: int = MAX_CASCADE_GAP_MS
) -> DataFrame:
    """Pre-aggregate distinct liquidations into tumbling windows of ``max_gap_ms``.

    A gap within a window cannot exceed ``max_gap_ms``, so each window belongs to one cascade.
    """
    liquidation_time = col("liquidation_time")
    single_order_cascades = liquidations.select(
        "symbol",
        liquidation_time.alias("start_time"),
        liquidation_time.alias("end_time"),
        lit(1).alias("order_count"),
        (col("side") == "SELL").cast("int").alias("sell_count"),
        (col("price") * col("quantity")).alias("notional"),
        col("price").alias("low_price"),
        col("price").alias("high_price"),
    )
    return _aggregate_cascades(
        single_order_cascades, period_start_ms("start_time", max_gap_ms)
    )


def merge_cascades(
    partial_cascades: DataFrame, max_gap_ms: int = MAX_CASCADE_GAP_MS
) -> DataFrame:
    """Merge partial and existing cascades that overlap or are at most ``max_gap_ms`` apart.

    A symbol has at most one of each per tumbling window, regardless of its liquidation count.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("start_time", "end_time")
    preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    max_end_ms = F.max(unix_millis("end_time")).over(preceding_window)
    flagged = partial_cascades.withColumn(
        "opens", unix_millis("start_time") - max_end_ms > max_gap_ms
    )
    cumulative_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _aggregate_cascades(flagged, count_if("opens").over(cumulative_window))


def _aggregate_cascades(partial_cascades: DataFrame, cascade_id: Column) -> DataFrame:
    return (
        partial_cascades.withColumn("cascade", cascade_id)
        .groupBy("symbol", "cascade")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *[
                F.sum(name).alias(name)
                for name in ("order_count", "sell_count", "notional")
            ],
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
        )
        .withColumn("end_date", utc_date("end_time"))
        .drop("cascade")
    )
