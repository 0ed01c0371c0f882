"""Test bars, tickers and display reports on small inputs with hand-computed expected values."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.samples import (
    NOW_MS,
    append_table_files,
    at,
    book,
    entry,
    collect_records,
    trade,
    trade_event,
    values,
)
from tickloom.functions.times import DAY_MS, MINUTE_MS
from tickloom.operators.bars import INTERVALS
from tickloom.plans import bars, books, trades


def day(month, day_of_month):
    return datetime(2024, month, day_of_month, tzinfo=UTC)


def test_bars_order_trades_by_time_then_id_and_align_to_calendar(spark, tmp_path):
    leap_day_ms = NOW_MS - 5 * DAY_MS
    rows = [
        trade(9, leap_day_ms, 3.0),
        trade(2, leap_day_ms + 1, 5.0, is_buyer_maker=True),
        trade(1, leap_day_ms + 1, 7.0),
    ]
    data_dir = append_table_files(
        tmp_path, agg_trades=[*rows, rows[0], trade(3, leap_day_ms, 0.0)]
    )
    bars_df = bars.kline_bars(spark, data_dir, intervals=["3d", "1w", "1M"])
    assert values(bars_df, "bar_interval", "bar_start", "bar_end") == [
        ("1M", day(2, 1), day(3, 1)),
        ("1w", day(2, 26), day(3, 4)),
        ("3d", day(2, 29), day(3, 3)),
    ]
    aggregates = values(
        bars_df, "open", "high", "close", "trade_count", "taker_buy_quote_volume"
    )
    assert set(aggregates) == {(3.0, 7.0, 5.0, 6, 10.0)}
    with pytest.raises(ValueError, match="2m is none"):
        bars.kline_bars(spark, data_dir, intervals=["2m"])


def test_total_trade_count_matches_across_intervals(spark, small_market):
    bars_df = bars.kline_bars(spark, small_market)
    assert bars_df.filter(
        "low > least(open, close) OR high < greatest(open, close)"
    ).isEmpty()
    totals = values(
        bars_df.groupBy("bar_interval").agg(F.sum("trade_count").alias("fills")),
        "fills",
    )
    assert totals == [totals[0]] * len(INTERVALS)


def test_empty_bars_forward_fill_last_price_including_from_before_start(
    spark, tmp_path
):
    rows = [trade(1, NOW_MS - DAY_MS, 4.0), trade(2, NOW_MS + MINUTE_MS, 6.0)]
    data_dir = append_table_files(
        tmp_path, agg_trades=[*rows, trade(3, NOW_MS + 3 * MINUTE_MS, 99.0)]
    )
    filled_df = bars.kline_gap_fill(
        spark, data_dir, start=at(NOW_MS), bar_count=3, bar_minutes=1
    )
    assert [
        row[1:] for row in values(filled_df, "bar_start", "open", "volume", "is_filled")
    ] == [
        (4.0, 0.0, True),
        (6.0, 1.0, False),
        (6.0, 0.0, True),
    ]


def test_log_limit_is_applied_before_filtering_invalid_entries(spark, tmp_path):
    events = [trade_event(1), trade_event(2, 1_704_067_207_179), "{"]
    data_dir = append_table_files(
        tmp_path, stream_log=[entry(5, seq, e) for seq, e in enumerate(events, 8)]
    )
    latest_df = trades.latest_trades_from_log(spark, data_dir, limit=2)
    assert values(latest_df, "position", "trade_time") == [
        (2, "Mon, 01 Jan 2024 00:00:07 GMT")
    ]


def test_trade_display_formats_requested_page(spark, tmp_path):
    rows = [trade(trade_id, NOW_MS - 2_000 + trade_id, 1.005) for trade_id in range(41)]
    page_df = trades.trade_display(
        spark, append_table_files(tmp_path, agg_trades=rows), page=3
    )
    assert values(page_df, "agg_trade_id", "total_pages", "price", "trade_time") == [
        (0, 3, "1.01", "03/05, 07:59:58 (UTC+8)")
    ]


def test_book_display_and_ladder_handle_empty_levels(spark, tmp_path):
    level_overrides = {
        "ask_price5": 0.0,
        "ask_price4": None,
        "bid_price1": math.nan,
        "ask_size3": 2.5,
    }
    data_dir = append_table_files(
        tmp_path, book_snapshots=[book("", 0, **level_overrides)], stock_names=[]
    )
    [row] = collect_records(books.book_display(spark, data_dir))
    assert (row["stock_name"], row["symbol"], row["shown_time"]) == (
        "Unknown",
        "-",
        "N/A",
    )
    assert (row["ask5"], row["ask4"], row["ask3"], row["bid1"]) == (
        "0|200",
        "-",
        "10.04|2.5",
        "-",
    )

    ladder = values(
        books.book_ladder(spark, data_dir), "position", "side", "level", "size"
    )
    assert len(ladder) == 7
    assert (ladder[0], ladder[3]) == ((1, "ask", 3, 3.0), (4, "bid", 2, 100.0))
