"""Find correlated symbols using the exact Pearson correlation of their hourly returns.

Symbols are hash-partitioned into blocks, and each pair of blocks (a tile) is one matrix product in
one task. A task returns a few rows per symbol, so the full set of pairs is never expanded to rows.
"""

import math
from collections.abc import Callable
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    log,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    try_element_at,
    unix_millis,
    xxhash64,
)

from tickloom.functions.numbers import floor_div
from tickloom.functions.times import HOUR_MS, epoch_ms
from tickloom.operators.bars import with_bar_columns, merge_bars
from tickloom.operators.components import connected_components
from tickloom.operators.ranking import top_k_per_small_group
from tickloom.operators.trades import has_valid_price_and_quantity
from tickloom.sources.reuse import materialize

SYMBOLS_PER_BLOCK = 1_000
DEFAULT_PEER_COUNT = 5
CORRELATION_THRESHOLD = 0.5

# Takes a tile's sorted symbols, the indexes of its two blocks' symbols, and their correlations.
# Reducers are nested functions, which are pickled by value, so executors do not need this package.
TileReducer = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], pd.DataFrame]


def hourly_returns(trades: DataFrame, start: datetime, hours: int) -> DataFrame:
    """Compute an array of log ``returns`` per symbol with a valid trade; 0 if a price is missing."""
    hour = floor_div(unix_millis("trade_time") - epoch_ms(start), HOUR_MS)
    # Clamp trades before the period to index -1, and trades after it to index ``hours``.
    hour_index = least(greatest(hour, lit(-1)), lit(hours)).cast("int")
    bars = merge_bars(
        with_bar_columns(trades.filter(has_valid_price_and_quantity())),
        hour_index.alias("slot"),
    )
    previous_close = lag("close").over(Window.partitionBy("symbol").orderBy("slot"))
    returns_by_hour = map_from_entries(collect_list(struct("slot", "change")))
    series = transform(
        sequence(lit(0), lit(hours - 1)),
        lambda index: coalesce(try_element_at("by_slot", index), lit(0.0)),
    )
    return (
        bars.withColumn("change", log(col("close") / previous_close))
        .groupBy("symbol")
        .agg(returns_by_hour.alias("by_slot"))
        .select("symbol", series.alias("returns"))
    )


def top_correlated_peers(
    returns: DataFrame,
    peer_count: int = DEFAULT_PEER_COUNT,
    block_size: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Return the most correlated peers of each symbol with non-constant returns."""

    def select_top_peers(symbols, left, right, correlations):
        """Return each symbol's most correlated peers in the tile's other block."""
        directions = [(left, right, correlations)]
        if left[0] != right[0]:
            directions.append((right, left, correlations.T))
        results = []
        for symbol_idx, peer_idx, matrix in directions:
            # Take one extra, since a symbol may be paired with itself.
            top_idx = np.argsort(-matrix, axis=1, kind="stable")[:, : peer_count + 1]
            columns = {
                "symbol": symbols[symbol_idx].repeat(top_idx.shape[1]),
                "peer": symbols[peer_idx][top_idx].ravel(),
                "correlation": np.take_along_axis(matrix, top_idx, axis=1).ravel(),
            }
            results.append(pd.DataFrame(columns))
        return pd.concat(results)

    candidates = _reduce_tiles(
        materialize(returns),
        block_size,
        select_top_peers,
        "symbol string, peer string, correlation double",
    ).filter(col("symbol") != col("peer"))
    sort_order = [desc("correlation"), "peer"]
    ranked = top_k_per_small_group(
        candidates, ["symbol"], sort_order, peer_count, "rank"
    )
    return ranked.select("symbol", "rank", "peer", "correlation")


def group_correlated_symbols(
    returns: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
    block_size: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Group symbols into connected components, using correlations >= ``threshold`` as edges."""

    def find_tile_components(symbols, left, right, correlations):
        """Map each symbol to the minimum symbol of its connected component within the tile."""
        adjacency = np.zeros((len(symbols), len(symbols)), dtype=bool)
        adjacency[np.ix_(left, right)] = correlations >= threshold
        adjacency |= adjacency.T
        root = np.full(len(symbols), -1)
        for seed in range(len(symbols)):
            frontier = [seed] if root[seed] < 0 else []
            while len(frontier):
                root[frontier] = seed
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (root < 0))
        return pd.DataFrame({"high": symbols, "low": symbols[root]})

    returns = materialize(returns)
    edges = _reduce_tiles(
        returns, block_size, find_tile_components, "high string, low string"
    )
    roots = connected_components(edges.filter(col("high") != col("low")))
    members = returns.join(
        roots.withColumnRenamed("high", "symbol"), "symbol", "left"
    ).select("symbol", coalesce("low", "symbol").alias("group_symbol"))
    group_sizes = members.groupBy("group_symbol").agg(count("*").alias("group_size"))
    return members.join(group_sizes, "group_symbol").select(
        "symbol", "group_symbol", "group_size"
    )


def _reduce_tiles(
    returns: DataFrame, block_size: int, reduce_tile: TileReducer, schema: str
) -> DataFrame:
    non_constant = returns.filter(array_min("returns") < array_max("returns"))
    block_count = max(1, math.ceil(non_constant.count() / block_size))

    def correlate(tile_key, tile):
        tile = tile.sort_values("symbol")
        left, right = (
            np.flatnonzero(tile["block"].to_numpy() == block) for block in tile_key
        )
        if not len(left) or not len(right):
            return pd.DataFrame()
        series = np.stack(tile["returns"].to_numpy())
        series = series - series.mean(axis=1, keepdims=True)
        series /= np.linalg.norm(series, axis=1, keepdims=True)
        correlations = np.clip(series[left] @ series[right].T, -1.0, 1.0)
        return reduce_tile(tile["symbol"].to_numpy(), left, right, correlations)

    tiles = (
        non_constant.withColumn("block", pmod(xxhash64("symbol"), lit(block_count)))
        .withColumn("other", explode(sequence(lit(0), lit(block_count - 1))))
        .withColumns(
            {"left": least("block", "other"), "right": greatest("block", "other")}
        )
    )
    return tiles.groupBy("left", "right").applyInPandas(correlate, schema)
