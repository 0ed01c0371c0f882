"""Tests that indicators, correlations and quantiles match brute-force references."""

import math
import random
from collections import defaultdict
from itertools import cycle, pairwise

import numpy as np
import pytest

from tests.samples import (
    NOW_MS,
    append_table_files,
    at,
    make_dataframe,
    make_frames,
    collect_records,
    trade,
    values,
)
from tickloom.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms
from tickloom.operators import correlation
from tickloom.operators.components import connected_components
from tickloom.plans import bars, futures, trades
from tickloom.plans.defaults import LAST_WEEK_START
from tickloom.sources.inputs import read_input

WEEK_START_MS = epoch_ms(LAST_WEEK_START)


def with_edge_case_rows(rows):
    """Add duplicate trades and trades with an invalid price or quantity."""
    invalid_fields = cycle(
        [{"price": math.nan}, {"price": 0.0}, {"quantity": math.inf}]
    )
    invalid_rows = [
        row | {"agg_trade_id": -n} | next(invalid_fields)
        for n, row in enumerate(rows[::37], 1)
    ]
    return rows + rows[::11] + invalid_rows


def reference_ema(series, span):
    averages = [series[0]]
    for value in series[1:]:
        averages.append(averages[-1] + 2 / (span + 1) * (value - averages[-1]))
    return averages


def test_macd_matches_reference_for_dense_and_sparse_series(spark, tmp_path):
    rng = random.Random(4)
    minutes = {
        "FULL": range(-5, 2 * 1_440 + 5),
        "SPARSE": sorted(rng.sample(range(40 * 1_440), 60)),
        "ONE": [0],
    }
    closes = {
        symbol: [rng.uniform(1, 50_000) for _ in offsets]
        for symbol, offsets in minutes.items()
    }
    rows = [
        trade(
            2 * minute + 20 + is_last,
            NOW_MS + minute * MINUTE_MS,
            close if is_last else 1,
            1,
            symbol,
        )
        for symbol in minutes
        for minute, close in zip(minutes[symbol], closes[symbol])
        for is_last in (1, 0)
    ]
    result = collect_records(
        bars.kline_macd(
            spark, append_table_files(tmp_path, agg_trades=with_edge_case_rows(rows))
        )
    )
    for symbol, series in closes.items():
        actual = [row for row in result if row["symbol"] == symbol]
        actual.sort(key=lambda row: row["bar_start"])
        fast = reference_ema(series, 12)
        slow = reference_ema(series, 26)
        macd = list(np.subtract(fast, slow))
        expected = {
            "ema_12": fast,
            "ema_26": slow,
            "macd": macd,
            "signal": reference_ema(macd, 9),
        }
        assert [row["close"] for row in actual] == series
        for column, expected_values in expected.items():
            assert [row[column] for row in actual] == pytest.approx(
                expected_values, rel=1e-11, abs=1e-8
            )
        assert (actual[0]["macd"], actual[0]["signal"]) == (0, 0)


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    """Write trades with correlated adjacent symbols; return the directory and hourly returns."""
    rng = np.random.default_rng(5)
    factors = rng.normal(0, 0.01, (40, 171))
    rows, returns = [], {}
    for i in range(24):
        symbol, first_factor = f"S{i * 7 % 24:02d}", i + 4 * (i // 8)
        prices = 100 * np.exp(
            np.cumsum(factors[first_factor : first_factor + 4].sum(axis=0))
        )
        hourly_prices = [
            (hour - 2, price)
            for hour, price in enumerate(prices)
            if rng.random() < 0.95
        ]
        hourly_prices = hourly_prices[30:] if i == 3 else hourly_prices
        rows += [
            trade(h + 9, WEEK_START_MS + h * HOUR_MS, price, 1.0, symbol)
            for h, price in hourly_prices
        ]
        returns[symbol] = np.zeros(168)
        for (_, prev_price), (hour, curr_price) in pairwise(hourly_prices):
            if 0 <= hour < 168:
                returns[symbol][hour] = math.log(curr_price / prev_price)
    rows += [
        trade(hour, WEEK_START_MS + hour * HOUR_MS, symbol="FLAT") for hour in (1, 2)
    ]
    rows += [trade(1, NOW_MS + DAY_MS, symbol="LATER")]
    return (
        append_table_files(
            tmp_path_factory.mktemp("market"), agg_trades=with_edge_case_rows(rows)
        ),
        returns,
    )


def reference_correlations(returns):
    matrix = np.corrcoef(list(returns.values()))
    return {
        symbol: {peer: matrix[i, j] for j, peer in enumerate(returns) if peer != symbol}
        for i, symbol in enumerate(returns)
    }


def load_hourly_returns(spark, data_dir):
    return correlation.hourly_returns(
        read_input(spark, data_dir, "agg_trades"), LAST_WEEK_START, 168
    )


@pytest.mark.parametrize("in_many_blocks", [False, True])
def test_top_correlated_peers_match_reference(spark, market, in_many_blocks):
    data_dir, returns = market
    if in_many_blocks:
        result = correlation.top_correlated_peers(
            load_hourly_returns(spark, data_dir), block_size=2
        )
    else:
        result = bars.return_correlation(spark, data_dir)
    expected = [
        (symbol, rank, peer, pytest.approx(peers[peer]))
        for symbol, peers in sorted(reference_correlations(returns).items())
        for rank, peer in enumerate(sorted(peers, key=peers.get, reverse=True)[:5], 1)
    ]
    assert values(result, "symbol", "rank", "peer", "correlation") == expected


@pytest.mark.parametrize("in_many_blocks", [False, True])
def test_symbol_groups_match_reference(spark, market, in_many_blocks):
    data_dir, returns = market
    if in_many_blocks:
        result = correlation.group_correlated_symbols(
            load_hourly_returns(spark, data_dir), block_size=4
        )
    else:
        result = bars.symbol_groups(spark, data_dir)
    groups = {name: {name} for name in [*returns, "FLAT", "LATER"]}
    for symbol, peers in reference_correlations(returns).items():
        for peer in (peer for peer, value in peers.items() if value >= 0.5):
            merged = groups[symbol] | groups[peer]
            groups |= dict.fromkeys(merged, merged)
    assert max(map(len, groups.values())) > 4
    expected = sorted((name, min(group), len(group)) for name, group in groups.items())
    assert values(result, "symbol", "group_symbol", "group_size") == expected


def test_connected_components_resolves_long_randomly_ordered_chain(spark):
    nodes = random.Random(6).sample(range(150), 150)
    edges = [(max(pair), min(pair)) for pair in pairwise(nodes)] + [(201, 200)]
    roots_df = connected_components(make_dataframe(spark, "high long, low long", edges))
    assert values(roots_df, "high", "low") == [(node, 0) for node in range(1, 150)] + [
        (201, 200)
    ]


def test_id_gaps_across_full_empty_and_negative_bitmaps(spark, tmp_path, as_if_large):
    ids = {*range(-130, 256), *range(320, 447), *range(448, 513), 575, 2**62, 2**63 - 1}
    ids = sorted(
        ids.union(random.Random(11).sample(range(600, 9_000), 300)) - {-64, -1, 63}
    )
    rows = [trade(1, NOW_MS + n % 997, agg_trade_id=n) for n in ids]
    gaps_df = trades.trade_id_gaps(
        spark, append_table_files(tmp_path, agg_trades=rows + rows[::5])
    )
    assert values(gaps_df, *gaps_df.columns[1:]) == [
        (
            low + 1,
            high - 1,
            high - low - 1,
            at(NOW_MS + low % 997),
            at(NOW_MS + high % 997),
        )
        for low, high in pairwise(ids)
        if high - low > 1
    ]


def assert_approx_quantile(sorted_values, quantile, actual):
    min_rank = max(1, math.floor((quantile - 0.001) * len(sorted_values)))
    max_rank = min(
        len(sorted_values), math.ceil((quantile + 0.001) * len(sorted_values))
    )
    assert sorted_values[min_rank - 1] <= actual <= sorted_values[max_rank - 1]


def test_trade_size_quantiles_are_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(7)
    rows = [
        trade(n, NOW_MS - n % 2, rng.lognormvariate(0, 3), 2.0)
        for n in range(1, 30_000)
    ]
    rows.append(trade(1, NOW_MS, symbol="ALONE"))
    groups = defaultdict(list)
    for row in rows:
        for period in ("all", f"{row['trade_time']:%Y-%m-%d}"):
            groups[row["symbol"], period].append(row["price"] * row["quantity"])

    data_dir = append_table_files(tmp_path, agg_trades=with_edge_case_rows(rows))
    result = collect_records(trades.trade_size_quantiles(spark, data_dir))
    assert len(result) == len(groups)
    for row in result:
        sorted_values = sorted(groups[row["symbol"], row["period"]])
        assert (row["trade_count"], row["max_value"]) == (
            len(sorted_values),
            sorted_values[-1],
        )
        for percentile in (50, 90, 99):
            assert_approx_quantile(
                sorted_values, percentile / 100, row[f"p{percentile}"]
            )


def test_latency_quantiles_are_within_rank_tolerance(spark, tmp_path):
    delays = sorted(random.Random(8).choices(range(-50, 9_000), k=9_000))
    valid_events = [{"e": "anything", "E": str(NOW_MS - delay)} for delay in delays]
    invalid_events = [{"e": 5, "E": 1}, {"e": "anything", "E": 1.5}, {"E": 1}, None]
    data_dir = append_table_files(
        tmp_path, futures_frames=make_frames(*valid_events, *invalid_events, step_ms=0)
    )
    [row] = collect_records(futures.feed_latency_quantiles(spark, data_dir))
    assert (row["frame_count"], row["max_ms"]) == (len(delays), delays[-1])
    for percentile in (50, 95, 99):
        assert_approx_quantile(delays, percentile / 100, row[f"p{percentile}_ms"])
