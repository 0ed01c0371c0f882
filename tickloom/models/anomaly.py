"""Detect anomalous trading minutes using robust z-scores against per-symbol baselines.

The baseline of each metric is its median and a quantile-based estimate of its standard deviation
(the ``spread``), so the outliers being detected barely affect either. A short history gives a
noisy spread, so each symbol's estimate is shrunk towards the market-wide one.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    timestamp_millis,
    try_divide,
    when,
)

from tickloom.functions.times import HOUR_MS, MINUTE_MS
from tickloom.operators.bars import build_fixed_interval_bars
from tickloom.operators.distributions import QUANTILE_ACCURACY
from tickloom.operators.sequences import with_next_within
from tickloom.operators.trades import distinct_valid_trades
from tickloom.sources.reuse import materialize

ALERT_THRESHOLD = 4.0

# Weight of the market-wide prior on the spread, in minutes of a symbol's own history.
PRIOR_MINUTES = 20

# The metrics and their minimum spreads, so that a near-constant symbol does not alert on noise.
MIN_SPREADS = {"price": 1.0, "volume": 0.1, "flow": 0.5}

TAIL_FRACTION = 0.05


def compute_minute_metrics(trades: DataFrame) -> DataFrame:
    """Compute price, volume and order flow metrics for each symbol and traded minute.

    ``price`` is the largest move from the previous close within an hour, in basis points per square
    root of elapsed minutes. ``volume`` is ln(1 + quote volume). ``flow`` is the net taker buy share
    times the square root of the trade count, since a single trade is always one-sided.
    """
    bars = build_fixed_interval_bars(
        distinct_valid_trades(trades), MINUTE_MS
    ).withColumn("backwards", -col("start_ms"))
    prev_bar_cols = {"last_close": col("close"), "last_ms": col("start_ms")}
    bars = with_next_within(bars, ["symbol"], "backwards", HOUR_MS, prev_bar_cols)

    reference_price = coalesce("last_close", "open")
    high_return = log(col("high") / reference_price)
    low_return = log(col("low") / reference_price)
    elapsed_minutes = coalesce((col("start_ms") - col("last_ms")) / MINUTE_MS, lit(1.0))
    net_buy_share = 2 * col("taker_buy_volume") / col("volume") - 1
    return bars.select(
        "symbol",
        timestamp_millis("start_ms").alias("minute_start"),
        col("row_count").alias("trade_count"),
        (
            10_000
            * when(high_return > -low_return, high_return).otherwise(low_return)
            / sqrt(elapsed_minutes)
        ).alias("price"),
        log1p("quote_volume").alias("volume"),
        (net_buy_share * sqrt("row_count")).alias("flow"),
    )


def fit_baselines(minute_metrics: DataFrame) -> DataFrame:
    """Compute each symbol's minute count and the median and spread of each metric."""

    def robust_stddev(name: str, tail_fraction: float) -> Column:
        """Estimate the standard deviation from two symmetric quantiles, assuming normality."""
        quantiles = percentile_approx(
            name, [tail_fraction, 1 - tail_fraction], QUANTILE_ACCURACY
        )
        return (quantiles[1] - quantiles[0]) / (
            2 * NormalDist().inv_cdf(1 - tail_fraction)
        )

    agg_exprs = [count("*").alias("minutes_seen")]
    for name in MIN_SPREADS:
        agg_exprs.append(
            percentile_approx(name, 0.5, QUANTILE_ACCURACY).alias(f"{name}_centre")
        )
        agg_exprs.append(robust_stddev(name, TAIL_FRACTION).alias(f"{name}_spread"))
        # Use quartiles for the market prior: in a short history, the tails are the anomalies.
        agg_exprs.append(robust_stddev(name, 0.25).alias(name))
    baselines = materialize(minute_metrics.groupBy("symbol").agg(*agg_exprs))

    weight = col("minutes_seen") - 1
    market_spreads = [
        try_divide(F.sum(weight * col(name)), F.sum(weight)) for name in MIN_SPREADS
    ]
    for (name, min_spread), pooled_spread in zip(
        MIN_SPREADS.items(), baselines.agg(*market_spreads).first()
    ):
        weighted_sum = weight * col(f"{name}_spread") + PRIOR_MINUTES * (
            pooled_spread or 0.0
        )
        shrunk_spread = greatest(
            weighted_sum / (weight + PRIOR_MINUTES), lit(min_spread)
        )
        baselines = baselines.withColumn(f"{name}_spread", shrunk_spread)
    return baselines.drop(*MIN_SPREADS)


def score_minutes(
    minute_metrics: DataFrame,
    baselines: DataFrame,
    alert_threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Compute per-minute z-scores. ``score`` is the largest magnitude and ``cause`` its metric.

    A symbol without a baseline gets a null score and is never flagged.
    """

    def z_score(name: str) -> Column:
        return (col(name) - col(f"{name}_centre")) / col(f"{name}_spread")

    score = greatest(*[F.abs(z_score(name)) for name in MIN_SPREADS])
    cause = coalesce(
        *[when(F.abs(z_score(name)) == score, name) for name in MIN_SPREADS]
    )
    return minute_metrics.join(baselines, "symbol", "left").select(
        "symbol",
        "minute_start",
        "trade_count",
        *[z_score(name).alias(f"{name}_z") for name in MIN_SPREADS],
        score.alias("score"),
        cause.alias("cause"),
        coalesce(score >= alert_threshold, lit(False)).alias("is_anomaly"),
    )
