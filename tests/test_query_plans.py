"""Test physical plan properties that affect scalability, such as shuffles, pushdown and pruning."""

import re

import pytest

from tests.comparison import assert_matches_sql
from tests.samples import NOW_MS, append_table_files, book, trade, values
from tests.settings import settings
from tickloom.functions.times import DAY_MS
from tickloom.operators import trades as trade_operators
from tickloom.operators.bars import build_multi_interval_bars
from tickloom.plans import books, futures, ingest, trades
from tickloom.plans.trades_sql import TRADE_STATISTICS_SQL
from tickloom.sources.inputs import read_input
from tickloom.sources.reuse import spread


def get_executed_plan(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [ingest.decode_trades, ingest.flatten_book, ingest.drop_control_frames]
)
def test_decoding_parses_json_once_without_shuffle(spark, small_market, job):
    plan = get_executed_plan(job(spark, small_market))
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan


def test_only_small_inputs_are_repartitioned(spark):
    should_repartition = spark.sparkContext.defaultParallelism > 2
    assert (
        "Exchange" in get_executed_plan(spread(spark.range(200_000)))
    ) == should_repartition
    assert "Exchange" not in get_executed_plan(spread(spark.range(10**12)))


def test_event_type_filter_is_pushed_down_before_parsing(spark, small_market):
    plan = get_executed_plan(futures.funding_history(spark, small_market))
    assert "StringContains(payload,markPriceUpdate)" in plan


def test_latest_trades_push_down_filter_and_avoid_global_sort(spark, small_market):
    trades_df = read_input(spark, small_market, "agg_trades")
    plan = get_executed_plan(trade_operators.latest_for_symbol(trades_df, "btcusdt"))
    assert "EqualTo(symbol,BTCUSDT)" in plan and "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_trade_statistics_prune_partitions_outside_date_range(spark, small_market, out):
    trades.trades_write(spark, small_market, out)
    statistics_df = trades.trade_statistics(spark, out)
    assert re.search(
        r"PartitionFilters: \[[^]]*trade_date#\d+ >= 2024-03-04",
        get_executed_plan(statistics_df),
    )
    assert_matches_sql(statistics_df, small_market, TRADE_STATISTICS_SQL)


def test_latest_row_queries_scan_only_required_partitions(spark, tmp_path, out):
    timestamps = [NOW_MS - days_ago * DAY_MS for days_ago in range(9)]
    trade_rows = [
        *[trade(ms, ms) for ms in timestamps],
        trade(1, timestamps[-1], symbol="OLD"),
    ]
    data_dir = append_table_files(
        tmp_path,
        agg_trades=trade_rows,
        book_snapshots=[book(ms=ms) for ms in timestamps],
    )
    trades.trades_write(spark, data_dir, out)
    books.book_write(spark, data_dir, out)

    for latest_df in (
        trades.paginate(spark, out, limit=2),
        books.latest_book(spark, out, limit=2),
    ):
        assert re.search(
            r"PartitionFilters: \[[^]]*_date#[^]]* > 2024-03-02",
            get_executed_plan(latest_df),
        )
        assert (len(latest_df.inputFiles()), latest_df.count()) == (3, 2)
    assert (
        values(trades.latest_trades(spark, out, limit=2), "agg_trade_id")
        == timestamps[1::-1]
    )
    assert values(trades.latest_trades(spark, out, symbol="old"), "agg_trade_id") == [1]


def test_bars_shuffle_trades_once_with_map_side_deduplication(spark, small_market):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_executed_plan(
            build_multi_interval_bars(read_input(spark, small_market, "agg_trades"))
        )
    shuffle_keys = re.findall(r"- Exchange hashpartitioning\(symbol#\d+, (\w+)", plan)
    assert sorted(shuffle_keys) == ["bar_interval", "hour", "start_ms"]
    assert plan.count("FileScan") == 1 and "partial_collect_set" in plan


def test_stock_name_join_does_not_shuffle_books(spark, small_market):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        books.book_display(spark, small_market)
    )
