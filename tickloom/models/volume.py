"""Forecast each symbol's quote volume for the next hour, on the scale ln(1 + volume)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    sqrt,
    timestamp_millis,
    unix_millis,
    when,
)

from tickloom.functions.numbers import floor_div
from tickloom.functions.times import HOUR_MS
from tickloom.models.linear import LinearModel, fit_least_squares
from tickloom.operators.trades import distinct_valid_trades
from tickloom.sources.reuse import materialize

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY

# Features are deviations from the trailing 24-hour mean; the model predicts that mean's residual.
SYMBOL_FEATURES = (
    "last_hour",
    "last_3_hours",
    "last_6_hours",
    "same_time_yesterday",
    "last_week",
)
# Daily seasonality is noisy for thinly traded symbols, so two features also get a market average.
MARKET_FEATURES = {
    "market_last_hour": "last_hour",
    "market_yesterday": "same_time_yesterday",
}
FEATURES = (*SYMBOL_FEATURES, *MARKET_FEATURES)


def build_hourly_examples(trades: DataFrame, test_hour: int) -> DataFrame:
    """Build one row per symbol and hour with ``actual``, ``day_mean`` and lagged features.

    Features use earlier hours only. Hours are counted from the Unix epoch. Rows cover the 24 hours
    from ``test_hour`` and, before that, each day on which a symbol traded and the following day.
    """
    end_time = timestamp_millis(lit((test_hour + HOURS_PER_DAY) * HOUR_MS))
    hour = col("hour")
    hourly_volume = materialize(
        distinct_valid_trades(trades.filter(col("trade_time") < end_time))
        .groupBy("symbol", floor_div(unix_millis("trade_time"), HOUR_MS).alias("hour"))
        .agg(log1p(F.sum(col("price") * col("quantity"))).alias("actual"))
    )
    day_start = hour - pmod(hour - test_hour, lit(HOURS_PER_DAY))
    symbol_days = hourly_volume.filter(hour < test_hour).select(
        "symbol",
        explode(array(day_start, day_start + HOURS_PER_DAY, lit(test_hour))).alias(
            "start"
        ),
    )
    hour_grid = symbol_days.distinct().select(
        "symbol",
        explode(sequence("start", col("start") + HOURS_PER_DAY - 1)).alias("hour"),
    )
    filled_volume = hour_grid.join(hourly_volume, ["symbol", "hour"], "left").fillna(
        {"actual": 0.0}
    )

    # Each symbol has one row per hour regardless of its trade count; missing hours count as 0.
    symbol_window = Window.partitionBy("symbol").orderBy("hour")
    history_hours = hour - F.min(hour).over(symbol_window)

    def trailing_mean(max_lag: int, min_lag: int = 1) -> Column:
        total = F.sum("actual").over(symbol_window.rangeBetween(-max_lag, -min_lag))
        return coalesce(total, lit(0.0)) / (max_lag - min_lag + 1)

    week_mean = (
        trailing_mean(HOURS_PER_WEEK)
        * HOURS_PER_WEEK
        / greatest(least(history_hours, lit(HOURS_PER_WEEK)), lit(HOURS_PER_DAY))
    )
    lagged_means = (
        trailing_mean(1),
        trailing_mean(3),
        trailing_mean(6),
        trailing_mean(HOURS_PER_DAY + 1, HOURS_PER_DAY - 1),
        week_mean,
    )
    features_df = filled_volume.withColumns(
        {
            "day_mean": trailing_mean(HOURS_PER_DAY),
            "has_history": history_hours >= HOURS_PER_DAY,
        }
        | {
            name: lagged_mean - trailing_mean(HOURS_PER_DAY)
            for name, lagged_mean in zip(SYMBOL_FEATURES, lagged_means)
        }
    )
    market_window = Window.partitionBy("hour")
    return features_df.withColumns(
        {
            name: avg(when(_is_trading(), col(source_col))).over(market_window)
            for name, source_col in MARKET_FEATURES.items()
        }
    )


def train(examples: DataFrame) -> LinearModel:
    """Fit one residual model for all symbols. Fewer examples shrink it further towards zero."""
    train_df = examples.filter(col("has_history") & _is_trading())
    return fit_least_squares(train_df, FEATURES, col("actual") - col("day_mean"))


def with_forecast(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add a non-negative ``forecast`` column, which is 0 after 24 hours without trades."""
    raw_forecast = when(_is_trading(), col("day_mean") + model.value())
    return examples.withColumn("forecast", greatest(raw_forecast, lit(0.0)))


def held_out_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of two naive baselines."""
    predictions = {
        "model": col("forecast"),
        "previous_hour": col("day_mean") + col("last_hour"),
        "previous_day_mean": col("day_mean"),
    }
    return forecasts.agg(
        count("*").alias("examples"),
        *[
            sqrt(avg((predicted - col("actual")) ** 2)).alias(f"{name}_rmse")
            for name, predicted in predictions.items()
        ],
    )


def _is_trading() -> Column:
    return col("day_mean") > 0
