"""Distributions of feed latency, trade value and volume by price."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    timestamp_millis,
    unix_millis,
)

from tickloom.functions.times import HOUR_MS, period_start_ms, utc_date
from tickloom.operators.event_fields import EVENT_TIME, EVENT_TYPE
from tickloom.operators.payloads import all_non_null, parse_fields
from tickloom.operators.trades import distinct_valid_trades
from tickloom.sources.reuse import broadcast_if_small, materialize

# The relative rank error is at most 1 / QUANTILE_ACCURACY. Sketches are mergeable across tasks.
QUANTILE_ACCURACY = 2_000
MIN_VOLUME_SHARE = 0.005


def _approx_quantiles(
    value: Column, probabilities: Mapping[str, float]
) -> list[Column]:
    quantiles = percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def latency_quantiles(frames: DataFrame) -> DataFrame:
    """Compute exchange-to-capture latency quantiles per event type and hour."""
    fields = [EVENT_TYPE, EVENT_TIME]
    latency_ms = unix_millis("received_at") - unix_millis("event_time")
    hour = timestamp_millis(period_start_ms("received_at", HOUR_MS))
    return (
        parse_fields(frames, fields)
        .filter(all_non_null(fields))
        .groupBy("event_type", hour.alias("hour_start"))
        .agg(
            count("*").alias("frame_count"),
            *_approx_quantiles(
                latency_ms, {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
            ),
            F.max(latency_ms).alias("max_ms"),
        )
    )


def trade_value_quantiles(trades: DataFrame) -> DataFrame:
    """Compute each symbol's trade value quantiles per UTC day and overall (period ``all``)."""
    trade_values = distinct_valid_trades(trades).select(
        "symbol",
        utc_date("trade_time").alias("day"),
        (col("price") * col("quantity")).alias("value"),
    )
    stats = trade_values.groupingSets(
        [["symbol", "day"], ["symbol"]], "symbol", "day"
    ).agg(
        count("*").alias("trade_count"),
        *_approx_quantiles(col("value"), {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
        F.max("value").alias("max_value"),
    )
    period = coalesce(col("day").cast("string"), lit("all"))
    return stats.withColumn("day", period).withColumnRenamed("day", "period")


def high_volume_prices(
    trades: DataFrame, min_share: float = MIN_VOLUME_SHARE
) -> DataFrame:
    """Return the prices at which a symbol traded at least ``min_share`` of its volume."""
    by_price = distinct_valid_trades(trades).groupBy("symbol", "price")
    price_volumes = materialize(by_price.agg(F.sum("quantity").alias("volume")))
    totals = price_volumes.groupBy("symbol").agg(F.sum("volume").alias("total"))
    share = col("volume") / col("total")
    # The tolerance keeps floating-point error from dropping a share exactly at the threshold.
    high_volume = price_volumes.join(broadcast_if_small(totals), "symbol").filter(
        share >= min_share - 1e-12
    )
    return high_volume.select("symbol", "price", share.alias("volume_share"))
