"""Tests for streaming tables: crash recovery between writes, late data and immutability."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql
from tests.faults import crash_at
from tests.samples import (
    NOW_MS,
    make_ack,
    append_table_files,
    at,
    entry,
    make_frames,
    read_json_records,
    collect_records,
    trade,
    values,
)
from tests.test_sql_agreement import SQL_REFERENCES
from tickloom.cli import discover_jobs
from tickloom.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from tickloom.plans import bars, books, futures, logs
from tickloom.schemas import DATE, LONG, STRING, TRADES, schema
from tickloom.sources.table import Table
from tickloom.streaming import merged


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_kline_bars", "_counted"),
        ("stream_closed_bars", "closed_bars_1h"),
        ("stream_book_page", "_totals"),
        ("stream_liquidation_cascades", "_counted"),
        ("stream_ack_timeouts", "ack_alerts"),
        ("stream_trade_statistics", "live_trade_statistics"),
        ("stream_latest_trades", "live_latest_trades"),
        ("stream_latest_book", "current_books"),
        ("stream_dead_letters", "dead_letters"),
        ("stream_log_read", "live/inbox"),
    ],
)
def test_recovers_from_crash_in_second_batch(spark, rough_market, out, name, table):
    job = discover_jobs()[name]
    with crash_at(table, after=1):
        job(spark, rough_market, out, max_files=2)
    assert_matches_sql(
        job(spark, rough_market, out, max_files=2),
        rough_market,
        SQL_REFERENCES[name][0],
    )


def test_closed_bar_is_immutable_and_late_trades_are_quarantined(spark, tmp_path, out):
    bar_start_ms = NOW_MS - MINUTE_MS
    data_dir = append_table_files(tmp_path, agg_trades=[trade(1, bar_start_ms)])
    assert values(bars.stream_kline_bars(spark, data_dir, out), "is_closed") == [False]

    deadline = at(bar_start_ms + 2 * MINUTE_MS)
    append_table_files(
        data_dir,
        agg_trades=[trade(1, bar_start_ms), trade(2, NOW_MS, 0.0, event_time=deadline)],
    )
    [closed_bar] = collect_records(bars.stream_kline_bars(spark, data_dir, out))
    assert (closed_bar["volume"], closed_bar["is_closed"]) == (1.0, True)

    append_table_files(
        data_dir, agg_trades=[trade(3, bar_start_ms + 1, 99.0, event_time=deadline)]
    )
    assert collect_records(bars.stream_kline_bars(spark, data_dir, out)) == [closed_bar]
    assert values(
        Table(spark, f"{out}/late_trades", TRADES).read(), "agg_trade_id"
    ) == [3]


def test_closed_bar_trades_are_aggregated_or_marked_late_in_any_arrival_order(
    spark, tmp_path, out
):
    deadline = at(NOW_MS + 7 * DAY_MS)
    data_dir = append_table_files(
        tmp_path, agg_trades=[trade(1, NOW_MS), trade(2, NOW_MS + 9 * DAY_MS)]
    )
    options = {"interval": "1w", "patience": "1 day"}
    bars.stream_closed_bars(spark, data_dir, out, **options)
    append_table_files(
        data_dir,
        agg_trades=[trade(3, NOW_MS + 1), trade(4, NOW_MS, event_time=deadline)],
    )
    closed_bars_df = bars.stream_closed_bars(spark, data_dir, out, **options)
    assert values(closed_bars_df, "bar_start", "volume") == [(at(NOW_MS - DAY_MS), 2.0)]
    assert values(
        Table(spark, f"{out}/late_trades_1w", TRADES).read(), "agg_trade_id"
    ) == [4]


def test_late_liquidation_merges_two_cascades_across_midnight(spark, tmp_path, out):
    def make_liquidation(ms):
        return {
            "e": "liquidationOrder",
            "o": {"s": "X", "S": "SELL", "T": ms, "p": "2", "q": "1"},
        }

    start_ms = NOW_MS - MINUTE_MS
    end_ms = NOW_MS + MINUTE_MS
    data_dir = append_table_files(
        tmp_path,
        futures_frames=make_frames(
            make_liquidation(start_ms), make_liquidation(end_ms)
        ),
    )
    assert futures.stream_liquidation_cascades(spark, data_dir, out).count() == 2
    append_table_files(
        data_dir,
        futures_frames=make_frames(
            make_liquidation(NOW_MS), make_liquidation(start_ms), first_id=3
        ),
    )
    cascades_df = futures.stream_liquidation_cascades(spark, data_dir, out)
    assert values(cascades_df, "start_time", "end_time", "order_count") == [
        (at(start_ms), at(end_ms), 3)
    ]


def test_alert_fires_after_timeout_and_is_retracted_by_on_time_ack(
    spark, tmp_path, out
):
    entry_ms = NOW_MS - 1
    data_dir = append_table_files(
        tmp_path, stream_log=[entry(entry_ms), entry(entry_ms + MINUTE_MS)], log_acks=[]
    )
    assert logs.stream_ack_timeouts(spark, data_dir, out).count() == 0
    append_table_files(data_dir, stream_log=[entry(entry_ms + MINUTE_MS + 1)])
    assert values(logs.stream_ack_timeouts(spark, data_dir, out), "id_ms") == [entry_ms]
    append_table_files(data_dir, log_acks=[make_ack(entry_ms, after_ms=MINUTE_MS)])
    assert logs.stream_ack_timeouts(spark, data_dir, out).count() == 0


def test_late_update_does_not_reopen_closed_bar(spark, tmp_path, out):
    def make_kline(event_ms, is_closed):
        bar = dict.fromkeys("tTfLochlvnqVQ", 1) | {"s": "X", "i": "1m", "x": is_closed}
        return {"e": "kline", "E": event_ms, "s": "X", "k": bar}

    first_batch = make_frames(make_kline(1, False), make_kline(2, True))
    data_dir = append_table_files(tmp_path, futures_frames=first_batch)
    append_table_files(
        data_dir, futures_frames=make_frames(make_kline(3, False), first_id=3)
    )
    append_table_files(data_dir, futures_frames=first_batch)
    bars_df = futures.kline_upsert(spark, data_dir, out, max_files=1)
    assert values(bars_df, "event_time", "is_closed") == [(at(2), True)]


@pytest.fixture(scope="module")
def steady_day(tmp_path_factory):
    """Write one day of data as eight files per table, each covering 20 distinct minutes."""
    data_dir = tmp_path_factory.mktemp("steady")
    for file_index in range(8):
        times = [
            NOW_MS + file_index * HOUR_MS + 2 * step * MINUTE_MS for step in range(20)
        ]
        bar = dict.fromkeys("TfLochlvnqVQ", 1) | {"s": "X", "i": "1m", "x": True}
        order = {"s": "X", "S": "SELL", "p": "2", "q": "1"}
        events = [
            {"e": "kline", "E": ms, "s": "X", "k": bar | {"t": ms}} for ms in times
        ]
        events += [{"e": "liquidationOrder", "o": order | {"T": ms}} for ms in times]
        append_table_files(
            data_dir,
            agg_trades=[trade(ms, ms) for ms in times],
            futures_frames=make_frames(*events, first_id=100 * file_index),
            stream_log=[entry(ms) for ms in times],
            log_acks=[],
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "table", "rows"),
    [
        ("stream_kline_bars", "minute_bars", 160),
        ("stream_trade_statistics", "live_trade_statistics", 344),
        ("kline_upsert", "exchange_bars", 160),
        ("stream_ack_timeouts", "ack_alerts", 159),
        ("stream_liquidation_cascades", "liquidation_cascades", 160),
    ],
)
def test_micro_batch_writes_only_changed_rows(
    spark, steady_day, out, monkeypatch, name, table, rows
):
    monkeypatch.setattr(merged, "FOLDED_PARTS", 3)
    assert_matches_sql(
        discover_jobs()[name](spark, steady_day, out, max_files=1),
        steady_day,
        SQL_REFERENCES[name][0],
    )
    written_files = Path(out, table).glob("commit=*/**/*.parquet")
    assert (
        rows
        < sum(pq.read_metadata(file).num_rows for file in written_files)
        <= 2 * rows
    )


def test_completed_day_is_compacted_to_one_row_per_bar(spark, tmp_path, out):
    for trade_id, day in enumerate([0, 0, 1, 2]):
        append_table_files(
            tmp_path, agg_trades=[trade(trade_id, NOW_MS + day * DAY_MS)]
        )
    assert values(
        bars.stream_kline_bars(spark, tmp_path, out, max_files=1), "volume"
    ) == [1, 1, 2]
    [compacted_partition] = Path(out).glob(
        "minute_bars/commit=*-rewrite/bar_date=2024-03-05"
    )
    assert values(spark.read.parquet(str(compacted_partition)), "volume") == [2.0]


def test_streaming_book_page_matches_batch_report(spark, rough_market, out):
    books.book_report(spark, rough_market, out)
    books.stream_book_page(spark, rough_market, out, max_files=2)
    assert read_json_records(f"{out}/live_book_page") == read_json_records(
        f"{out}/book_page"
    )
