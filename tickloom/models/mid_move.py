"""Predict the direction of a stock's next mid-price move from a five-level order book."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    forall,
    lit,
    try_divide,
)

from tickloom.functions.numbers import is_positive
from tickloom.models.linear import LinearModel, fit_logistic
from tickloom.operators.book_metrics import mid_price
from tickloom.operators.sequences import with_next_within, with_preceding_aggregates
from tickloom.schemas import LEVEL_COLUMNS, LEVELS, SIDES
from tickloom.sources.reuse import materialize

HORIZON_MS = 10_000
MIN_PRICE_MOVE = 1e-6
FEATURES = ("bid_share", "top_excess")


def build_move_examples(books: DataFrame) -> DataFrame:
    """Build examples labeled ``went_up`` from complete order book snapshots.

    A snapshot is kept if the next one arrives within ``HORIZON_MS`` and has a different mid price.
    Conflicting snapshots for one symbol and timestamp are dropped, since their order is unknown.
    """
    is_complete = forall(array(*LEVEL_COLUMNS), is_positive)
    has_one_book = array(*map(F.min, LEVEL_COLUMNS)) == array(
        *map(F.max, LEVEL_COLUMNS)
    )
    snapshots = (
        books.filter(is_complete)
        .groupBy("symbol", "long_timestamp")
        .agg(
            has_one_book.alias("has_one_book"),
            *[F.min(c).alias(c) for c in LEVEL_COLUMNS],
        )
        .filter("has_one_book")
        .select(
            "symbol",
            "long_timestamp",
            mid_price().alias("mid"),
            _bid_share(LEVELS).alias("bid_share"),
            (_bid_share(LEVELS[:1]) - _bid_share(LEVELS)).alias("top_excess"),
        )
    )
    with_next_mid = with_next_within(
        snapshots, ["symbol"], "long_timestamp", HORIZON_MS, {"next_mid": col("mid")}
    )
    mid_change = col("next_mid") - col("mid")
    return with_next_mid.filter(F.abs(mid_change) > MIN_PRICE_MOVE).select(
        "symbol", "long_timestamp", (mid_change > 0).alias("went_up"), *FEATURES
    )


def train(examples: DataFrame) -> LinearModel:
    """Fit a logistic regression that predicts an upward move from order book imbalance."""
    return fit_logistic(examples, FEATURES, col("went_up"))


def evaluate_holdout(scored_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error for the model and two baselines.

    The AUC is exact: it counts, for every upward move, the downward moves with a lower score.
    """
    up_rate = train_df.agg(avg(col("went_up").cast("double"))).scalar()
    predictors = [
        col("p_up").alias("model"),
        col("bid_share"),
        coalesce(up_rate, lit(0.5)).alias("training_up_rate"),
    ]
    counts_by_score = (
        scored_df.select("went_up", *predictors)
        .unpivot("went_up", None, "predictor", "score")
        .groupBy("predictor", "score")
        .agg(count_if("went_up").alias("ups"), count_if(~col("went_up")).alias("downs"))
    )
    ups = col("ups").cast("double")
    downs = col("downs").cast("double")
    score = col("score")
    ranked = with_preceding_aggregates(
        materialize(counts_by_score), ["predictor"], ["score"], total={"lower": downs}
    )
    concordant_pairs = F.sum(ups * (col("lower") + downs / 2))
    squared_error = F.sum(ups * (1 - score) ** 2 + downs * score**2)
    return ranked.groupBy("predictor").agg(
        F.sum(col("ups") + col("downs")).alias("examples"),
        try_divide(concordant_pairs, F.sum(ups) * F.sum(downs)).alias("roc_area"),
        (squared_error / F.sum(ups + downs)).alias("mean_squared_error"),
    )


def _bid_share(levels: range) -> Column:
    bid_depth, ask_depth = (
        sum(col(f"{side}_size{level}") for level in levels) for side in SIDES
    )
    return bid_depth / (bid_depth + ask_depth)
