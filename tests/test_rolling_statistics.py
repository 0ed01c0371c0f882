"""Tests for rolling trade statistics: correctness against a Python reference, and skew handling."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id, timestamp_micros

from tests.samples import NOW_MS, make_dataframe, values
from tests.settings import LARGE_INPUT_SETTINGS, settings
from tickloom.functions.times import MINUTE_MS
from tickloom.operators.indicators import rolling_statistics
from tickloom.operators.sequences import SLICE_ROWS_CONF_KEY
from tickloom.plans.trades import rolling_trade_statistics
from tickloom.sources import reuse

SCHEMA = "symbol string, agg_trade_id long, micros long, price double, quantity double"
METRIC_COLUMNS = ["avg_price", "volume", "trade_count", "low_price", "high_price"]

parametrize_skew_settings = pytest.mark.parametrize(
    "crowding", [{}, {SLICE_ROWS_CONF_KEY: "1"}, LARGE_INPUT_SETTINGS]
)


def compute_statistics(spark, rows, minutes=5):
    trades_df = make_dataframe(spark, SCHEMA, rows).withColumn(
        "trade_time", timestamp_micros("micros")
    )
    return rolling_statistics(trades_df.drop("micros"), minutes)


@parametrize_skew_settings
@pytest.mark.parametrize("minutes", [0, 5])
def test_rolling_windows_match_reference_on_sparse_and_dense_data(
    spark, minutes, crowding
):
    rng = random.Random(7)
    window_us = minutes * MINUTE_MS * 1_000
    sparse_times = [
        block * (window_us + 1) + offset
        for block in range(-17, 18)
        for offset in (-1, 0, 1)
    ]
    burst_times = [
        rng.choice(sparse_times[54:66]) + rng.randint(0, 3) for _ in range(150)
    ]
    symbol_times = [
        *[("A", time) for time in sparse_times + burst_times],
        *[("B", time) for time in sparse_times],
    ]
    rows = [
        (symbol, trade_id, time, rng.randint(1, 99) / 4, rng.randint(1, 9) / 2)
        for trade_id, (symbol, time) in enumerate(symbol_times)
    ]
    expected = []
    for symbol, trade_id, time, *_ in rows:
        window_trades = [
            (p, q)
            for s, _, t, p, q in rows
            if s == symbol and 0 <= time - t <= window_us
        ]
        prices, quantities = zip(*window_trades)
        mean = sum(prices) / len(prices)
        expected.append(
            (trade_id, mean, sum(quantities), len(prices), min(prices), max(prices))
        )
    with settings(spark, crowding):
        result = compute_statistics(spark, rows + rows[::9], minutes)
        assert values(result, "agg_trade_id", *METRIC_COLUMNS) == expected


@parametrize_skew_settings
def test_handles_null_keys_duplicate_ids_and_invalid_trades(spark, crowding):
    rows = [
        *[("A", None, 0, 2.0, 1.0)] * 2,
        *[("A", 1, 0, 4.0, 1.0)] * 3,
        ("A", 2, None, 9.0, 1.0),
        *[("A", 3, 0, price, 1.0) for price in (None, 0.0, float("nan"), float("inf"))],
        ("A", 4, 0, 9.0, -1.0),
        ("", None, 0, 5.0, 2.0),
        *[("B", 1, time, 7.0, 1.0) for time in (0, NOW_MS * 1_000)],
        *[(None, trade_id, 0, 9.0, 1.0) for trade_id in range(60)],
    ]
    with settings(spark, crowding):
        assert values(
            compute_statistics(spark, rows), "symbol", "agg_trade_id", *METRIC_COLUMNS
        ) == [
            ("", None, 5.0, 2.0, 1, 5.0, 5.0),
            ("A", None, 3.0, 2.0, 2, 2.0, 4.0),
            ("A", 1, 3.0, 2.0, 2, 2.0, 4.0),
            ("B", 1, 7.0, 1.0, 1, 7.0, 7.0),
        ]


def test_preaggregates_by_timestamp_to_preserve_precision(spark):
    rows = [("A", 1, 0, 1.0, 2.0**53), ("A", 2, 1, 1.0, 1.0), ("A", 3, 1, 1.0, 1.0)]
    assert values(compute_statistics(spark, rows), "volume") == [
        2**53,
        2**53 + 2,
        2**53 + 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert compute_statistics(spark, []).count() == 0


def test_plan_for_distinct_trades_has_one_shuffle_and_no_join(spark, small_market):
    result = rolling_trade_statistics(spark, small_market)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().executedPlan().toString()
    node_counts = {
        node: plan.count(node) for node in ("FileScan", "Exchange", "Sort", "Join")
    }
    assert node_counts == {"FileScan": 1, "Exchange": 1, "Sort": 2, "Join": 0}


def test_skewed_timestamp_is_distributed_across_tasks(spark):
    trades_df = spark.range(20_000).selectExpr(
        "'A' AS symbol",
        "id AS agg_trade_id",
        "timestamp_micros(0) AS trade_time",
        "1d AS price",
        "1d AS quantity",
    )
    small_partition_conf = {
        SLICE_ROWS_CONF_KEY: "10",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with settings(spark, small_partition_conf):
        result = rolling_statistics(trades_df, 5).withColumn(
            "task", spark_partition_id()
        )
        rows_per_task = Counter(values(result, "task", "trade_count"))
    assert {count for _, count in rows_per_task} == {20_000}
    assert max(rows_per_task.values()) < rows_per_task.total() / 3


def test_sort_task_estimate_scales_with_row_count(spark):
    small, medium, large = (
        reuse.estimate_sort_tasks(spark.range(num_rows))
        for num_rows in (10, 10**9, 10**10)
    )
    assert small == 1 and 9 * medium < large
