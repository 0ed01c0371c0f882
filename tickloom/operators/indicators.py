"""Technical indicators computed over each symbol's trade history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    lag,
    lit,
    log,
    max_by,
    min_by,
    posexplode,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

from tickloom.functions.numbers import floor_div
from tickloom.functions.times import DAY_MS, MINUTE_MS, date_of_ms, period_start_ms
from tickloom.operators.bars import build_fixed_interval_bars, trade_sort_key
from tickloom.operators.sequences import (
    find_skewed_keys,
    trailing_totals,
    with_preceding_aggregates,
)
from tickloom.operators.trades import (
    has_valid_price_and_quantity,
    distinct_valid_trades,
)
from tickloom.schemas import TRADE_KEY
from tickloom.sources.reuse import (
    broadcast_if_small,
    estimate_sort_tasks,
    materialize_to_parquet,
)

SPANS_PER_BUCKET = 8
BUCKET_KEY = ["stretch", "symbol"]

RETURN_BAR_MS = 5 * MINUTE_MS

FAST_SPAN = 12
SLOW_SPAN = 26
SIGNAL_SPAN = 9

MIN_REGRESSION_BARS = 10


def rolling_statistics(trades: DataFrame, minutes: int) -> DataFrame:
    """Compute per-symbol statistics over the ``minutes`` up to each trade, both ends inclusive.

    Each symbol's history is split into time buckets a few windows long. A bucket also receives
    the trades of the preceding window, so one task can process it after a single shuffle. Skewed
    buckets are pre-aggregated per timestamp and joined back, so that a burst of trades does not
    end up in a single task.
    """
    window_micros = minutes * MINUTE_MS * 1_000 + 1
    bucket_micros = window_micros * SPANS_PER_BUCKET
    primary_bucket = floor_div(col("micros"), bucket_micros)
    is_primary_bucket = col("stretch") == primary_bucket

    def assign_buckets(df: DataFrame) -> DataFrame:
        bucket_ids = sequence(
            primary_bucket, floor_div(col("micros") + window_micros - 1, bucket_micros)
        )
        return df.dropna(subset=["symbol", "micros"]).withColumn(
            "stretch", explode(bucket_ids)
        )

    micros = unix_micros("trade_time").alias("micros")
    deduped_df = materialize_to_parquet(
        distinct_valid_trades(trades).select(*TRADE_KEY, micros, "price", "quantity")
    )
    # Detect skew on the trades as stored: a bucket's rows are co-located there, so partial
    # aggregation reduces them before the shuffle.
    bucketed_source_df = assign_buckets(trades.select("symbol", micros))
    skewed_keys = broadcast_if_small(find_skewed_keys(bucketed_source_df, BUCKET_KEY))
    sum_cols = ["price_sum", "volume", "trade_count"]
    min_max_cols = ["low_price", "high_price"]
    agg_kwargs = {"sums": sum_cols, "lows": ["low_price"], "highs": ["high_price"]}

    unskewed_df = (
        assign_buckets(deduped_df)
        .join(skewed_keys, BUCKET_KEY, "left_anti")
        .repartition(estimate_sort_tasks(deduped_df), *BUCKET_KEY)
        .withColumns(
            dict.fromkeys(min_max_cols, col("price")) | {"trade_count": lit(1)}
        )
        .withColumnsRenamed({"price": "price_sum", "quantity": "volume"})
    )
    unskewed_stats = trailing_totals(
        unskewed_df, BUCKET_KEY, "micros", window_micros, **agg_kwargs, ties_first=True
    )

    skewed_df = assign_buckets(deduped_df).join(skewed_keys, BUCKET_KEY, "left_semi")
    preaggregated_df = skewed_df.groupBy(*BUCKET_KEY, "micros").agg(
        F.sum("price").alias("price_sum"),
        F.sum("quantity").alias("volume"),
        count("*").alias("trade_count"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    )
    totals = trailing_totals(
        preaggregated_df, BUCKET_KEY, "micros", window_micros, **agg_kwargs
    ).filter(is_primary_bucket)
    trade_ids = skewed_df.filter(is_primary_bucket).select(*TRADE_KEY, "micros")
    # Force a sort-merge join: Spark only splits a skewed timestamp across tasks in a shuffle join.
    skewed_stats = trade_ids.join(totals.hint("merge"), ["micros", "symbol"])

    return skewed_stats.unionByName(unskewed_stats.filter(is_primary_bucket)).select(
        *TRADE_KEY,
        timestamp_micros("micros").alias("trade_time"),
        (col("price_sum") / col("trade_count")).alias("avg_price"),
        "volume",
        "trade_count",
        *min_max_cols,
    )


def daily_risk(trades: DataFrame) -> DataFrame:
    """Compute realized volatility over five-minute bars and maximum drawdown per symbol and day.

    A drawdown either lies within one minute, or runs from the high of an earlier minute to the low
    of a later one. Trades therefore only need to be sorted within each minute.
    """
    minute_bars = _minute_drawdowns(trades).withColumn(
        "trade_date", date_of_ms(col("minute"))
    )
    day_window = Window.partitionBy("trade_date", "symbol")
    preceding_window = day_window.orderBy("minute").rowsBetween(
        Window.unboundedPreceding, -1
    )
    drawdown = greatest("fall", 1 - col("low") / F.max("high").over(preceding_window))
    bars = (
        minute_bars.withColumn("fall", drawdown)
        .groupBy(
            "trade_date", "symbol", floor_div(col("minute"), RETURN_BAR_MS).alias("bar")
        )
        .agg(max_by("close", "minute").alias("close"), F.max("fall").alias("fall"))
    )
    log_return = log(col("close") / lag("close").over(day_window.orderBy("bar")))
    return (
        bars.withColumn("change", log_return)
        .groupBy("symbol", "trade_date")
        .agg(
            count("*").cast("int").alias("bar_count"),
            sqrt(F.sum(col("change") * col("change"))).alias("volatility"),
            F.max("fall").alias("max_drawdown"),
        )
    )


def _minute_drawdowns(trades: DataFrame) -> DataFrame:
    """Compute the high, low, close and maximum drawdown within each minute, per symbol."""
    keys = ["minute", "symbol"]
    order_cols = ["trade_time", "agg_trade_id"]
    minute = period_start_ms("trade_time", MINUTE_MS).alias("minute")
    price = col("price")
    valid_df = trades.filter(has_valid_price_and_quantity()).select(
        minute, "symbol", *order_cols, price
    )
    peaks = with_preceding_aggregates(
        materialize_to_parquet(valid_df.distinct()),
        keys,
        order_cols,
        greatest={"peak": price},
    )
    return peaks.groupBy(keys).agg(
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        max_by(price, trade_sort_key()).alias("close"),
        F.max(1 - price / greatest("peak", price)).alias("fall"),
    )


def macd(trades: DataFrame) -> DataFrame:
    """Compute the EMAs, MACD and signal line over each symbol's one-minute closes."""
    # Duplicate trades do not affect the close, so deduplication is unnecessary.
    closes = build_fixed_interval_bars(
        trades.filter(has_valid_price_and_quantity()), MINUTE_MS
    ).select("symbol", "start_ms", "close")
    ema_df = with_exponential_averages(closes, (FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN))
    fast_ema = col(f"ema_{FAST_SPAN}")
    slow_ema = col(f"ema_{SLOW_SPAN}")

    def signal_term(span: int) -> Column:
        """Return the signal-span EMA of ``ema_<span>`` minus the signal-span EMA of the closes.

        By partial fractions, this is a constant multiple of the difference between two EMAs of
        the closes, so the signal line needs no second pass over the series.
        """
        weight = (
            _smoothing_factor(SIGNAL_SPAN)
            * (1 - _smoothing_factor(span))
            / (_smoothing_factor(SIGNAL_SPAN) - _smoothing_factor(span))
        )
        return weight * (col(f"ema_{span}") - col(f"ema_{SIGNAL_SPAN}"))

    return ema_df.select(
        "symbol",
        timestamp_millis("start_ms").alias("bar_start"),
        "close",
        fast_ema,
        slow_ema,
        (fast_ema - slow_ema).alias("macd"),
        (signal_term(FAST_SPAN) - signal_term(SLOW_SPAN)).alias("signal"),
    )


def with_exponential_averages(closes: DataFrame, spans: tuple[int, ...]) -> DataFrame:
    """Add ``ema_<span>`` columns to one-minute closes, seeded with each symbol's first close.

    Spans must be at least 6. Each EMA is a weighted sum of the day's closes so far, plus the
    decayed EMA from the start of the day. The first term is a running sum over at most 1,440 rows,
    and the second is folded once per symbol over one summary row per day.
    """
    day_window = Window.partitionBy("day", "symbol").orderBy("start_ms")
    numbered_df = closes.withColumn(
        "day", floor_div(col("start_ms"), DAY_MS)
    ).withColumn("place", row_number().over(day_window))

    def decay_factor(span: int, num_bars: Column) -> Column:
        return F.pow(lit(1 - _smoothing_factor(span)), num_bars)

    def intraday_term(span: int) -> Column:
        weighted_sum = F.sum(col("close") / decay_factor(span, col("place"))).over(
            day_window
        )
        return _smoothing_factor(span) * decay_factor(span, col("place")) * weighted_sum

    intraday_df = materialize_to_parquet(
        numbered_df.withColumns({f"own_{span}": intraday_term(span) for span in spans})
    )
    daily_summaries = intraday_df.groupBy("day", "symbol").agg(
        struct(
            "day",
            min_by("close", "place").alias("first_close"),
            F.max("place").alias("bars"),
            *[max_by(f"own_{span}", "place").alias(f"own_{span}") for span in spans],
        ).alias("summary")
    )

    def day_start_emas(span: int) -> Column:
        def append_next_ema(acc: Column, day: Column) -> Column:
            decayed_ema = element_at(acc, -1) * decay_factor(span, day["bars"])
            return array_append(acc, decayed_ema + day[f"own_{span}"])

        return aggregate("days", array(col("days")[0]["first_close"]), append_next_ema)

    emas_by_day = arrays_zip(
        "days", *[day_start_emas(span).alias(f"start_{span}") for span in spans]
    )
    day_starts = (
        daily_summaries.groupBy("symbol")
        .agg(sort_array(collect_list("summary")).alias("days"))
        .select("symbol", posexplode(emas_by_day))
        .select(
            "symbol", "col.days.day", (col("pos") == 0).alias("is_first_day"), "col.*"
        )
    )

    def ema(span: int) -> Column:
        decayed_ema = col(f"start_{span}") * decay_factor(span, col("place"))
        is_first_bar = col("is_first_day") & (col("place") == 1)
        return when(is_first_bar, col("close")).otherwise(
            decayed_ema + col(f"own_{span}")
        )

    return intraday_df.join(day_starts, ["day", "symbol"]).select(
        *closes.columns, *[ema(span).alias(f"ema_{span}") for span in spans]
    )


def _smoothing_factor(span: int) -> float:
    return 2 / (span + 1)


def fit_price_impact(trades: DataFrame) -> DataFrame:
    """Regress five-minute log returns (basis points) on the taker buy ratio, per symbol."""
    observations = (
        build_fixed_interval_bars(distinct_valid_trades(trades), RETURN_BAR_MS)
        .filter(col("row_count") >= 2)
        .select(
            "symbol",
            (col("taker_buy_volume") / col("volume")).alias("x"),
            (10_000 * log(col("close") / col("open"))).alias("y"),
        )
    )
    fits = observations.groupBy("symbol").agg(
        count("*").alias("bar_count"),
        regr_slope("y", "x").alias("slope"),
        regr_intercept("y", "x").alias("intercept"),
        when(F.min("y") < F.max("y"), regr_r2("y", "x")).alias("r_squared"),
        (F.max("x") - F.min("x")).alias("x_range"),
    )
    is_valid_fit = (col("bar_count") >= MIN_REGRESSION_BARS) & (col("x_range") > 1e-6)
    return fits.filter(is_valid_fit).drop("x_range")
