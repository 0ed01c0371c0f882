"""Edge-case tests for complex jobs, using small synthetic inputs and hand-computed results."""

import math
from datetime import date

import pytest

from tests.samples import (
    NOW_MS,
    append_table_files,
    at,
    book,
    make_frames,
    trade_event,
    values,
)
from tickloom.functions.times import HOUR_MS, MINUTE_MS
from tickloom.plans import books, futures

# 09:30 in the stock exchanges' local time.
MARKET_OPEN_MS = NOW_MS + 90 * MINUTE_MS


@pytest.fixture
def rows_of(spark, tmp_path):
    """Return a helper that runs a job on the given tables and returns its sorted rows."""

    def run_job(job, **tables):
        result = job(spark, append_table_files(tmp_path, **tables))
        return values(result, *result.columns)

    return run_job


def depth(ms, last_id, previous_id=0, bids=(), asks=(), symbol="X"):
    update_ids = {"U": 0, "u": last_id, "pu": previous_id}
    return {
        "e": "depthUpdate",
        "E": ms,
        "s": symbol,
        **update_ids,
        "b": bids,
        "a": asks,
    }


def test_book_rebuild_carries_state_forward_and_allows_readding_levels(rows_of):
    later_ms = NOW_MS + 3 * HOUR_MS
    updates = [
        depth(later_ms + 1, 4, bids=[["1.5", "7"]], asks=[["2", "5"], ["2.0", "0"]]),
        depth(
            NOW_MS, 1, bids=[["1.50", "3"], ["1.4", "1"], ["0", "9"]], asks=[["2", "4"]]
        ),
        depth(
            NOW_MS + HOUR_MS - 1, 2, bids=[["1.5", "0"], ["1.4", "-1"], ["1.4", "x"]]
        ),
        depth(
            later_ms, 3, bids=[[price, "1"] for price in ("1.0", "1.1", "1.2", "1.3")]
        ),
    ]
    assert rows_of(
        futures.depth_book_rebuild, futures_frames=make_frames(*updates)
    ) == [
        ("X", at(NOW_MS), "ask", 1, 2.0, 4.0),
        ("X", at(NOW_MS), "bid", 1, 1.4, 1.0),
        ("X", at(later_ms), "bid", 1, 1.5, 7.0),
        ("X", at(later_ms), "bid", 2, 1.4, 1.0),
        ("X", at(later_ms), "bid", 3, 1.3, 1.0),
        ("X", at(later_ms), "bid", 4, 1.2, 1.0),
        ("X", at(later_ms), "bid", 5, 1.1, 1.0),
    ]


def test_sequence_breaks_use_update_id_order_not_arrival_order(rows_of):
    id_pairs = [(30, 25), (10, 7), (20, 10), (20, 99), (40, 29), (35, "x")]
    updates = [depth(NOW_MS, *ids) for ids in id_pairs] + [
        depth(NOW_MS, 15, 3, symbol="Y")
    ]
    assert rows_of(
        futures.depth_sequence_breaks, futures_frames=make_frames(*updates)
    ) == [
        ("X", 30, 25, 20, 1, at(NOW_MS), "gap"),
        ("X", 40, 29, 30, 5, at(NOW_MS), "overlap"),
    ]


def test_asof_join_matches_only_prior_quotes_within_sixty_seconds(rows_of):
    quote = {"e": "bookTicker", "s": "BTCUSDT", "b": "9", "a": "11"}
    frames = make_frames(trade_event(1), quote, trade_event(2, p="9"), step_ms=0)
    frames += make_frames(
        quote | {"b": "11"}, quote | {"s": "btcusdt"}, trade_event(3), first_id=4
    )
    frames += make_frames(
        trade_event(4, p="11"), trade_event(5), first_id=7, ms=NOW_MS + MINUTE_MS
    )
    assert rows_of(futures.trade_quote_asof, futures_frames=frames) == [
        (1, "BTCUSDT", 1, 10.5, None, None, None, None, None),
        (3, "BTCUSDT", 2, 9.0, 2, 9.0, 11.0, 2000.0, "bid"),
        (6, "BTCUSDT", 3, 10.5, 2, 9.0, 11.0, 2000.0, "inside"),
        (7, "BTCUSDT", 4, 11.0, 2, 9.0, 11.0, 2000.0, "ask"),
        (8, "BTCUSDT", 5, 10.5, None, None, None, None, None),
    ]


def test_liquidation_impact_windows_include_start_and_exclude_end(rows_of):
    order = {"s": "BTCUSDT", "S": "SELL", "T": NOW_MS, "p": "10", "q": "3"}
    orders = [
        {"e": "liquidationOrder", "o": o}
        for o in (order, order, order | {"s": "QUIET"})
    ]
    trades = [(-60_001, 99, 1), (-60_000, 10, 1), (-1, 20, 3)]
    trades += [(0, 8, 2), (1, 0, 5), (60_000, 99, 1)]
    events = [
        trade_event(n, NOW_MS + ms, p=p, q=q) for n, (ms, p, q) in enumerate(trades)
    ]
    frames = make_frames(*orders, *events, trade_event(3, p=77))
    assert rows_of(futures.liquidation_impact, futures_frames=frames) == [
        (1, "BTCUSDT", "SELL", at(NOW_MS), 10.0, 3.0, 2, 1, 4.0, 2.0, 17.5, 8.0),
        (3, "QUIET", "SELL", at(NOW_MS), 10.0, 3.0, 0, 0, 0.0, 0.0, None, None),
    ]


def test_closed_minute_bars_are_reconciled_by_fill_count(rows_of):
    def make_kline(minute, fill_count, **overrides):
        closed_bar = {
            "t": NOW_MS + minute * MINUTE_MS,
            "i": "1m",
            "x": True,
            "n": fill_count,
            "v": "4",
        }
        return {"e": "kline", "s": "BTCUSDT", "k": closed_bar | overrides}

    klines = [
        make_kline(0, 9),
        make_kline(0, 4),
        make_kline(1, 1),
        make_kline(2, 3),
        make_kline(3, 1, x=False),
        make_kline(4, 1, i="1M"),
    ]
    trades = [
        trade_event(n, NOW_MS + ms)
        for n, ms in [(1, 0), (2, 59_999), (2, 5), (3, 60_000)]
    ]
    assert rows_of(
        futures.kline_reconcile, futures_frames=make_frames(*klines, *trades)
    ) == [
        ("BTCUSDT", at(NOW_MS), 4, 4, 4.0, 4.0, "complete"),
        ("BTCUSDT", at(NOW_MS + 60_000), 1, 2, 4.0, 2.0, "over"),
        ("BTCUSDT", at(NOW_MS + 120_000), 3, 0, 4.0, 0.0, "short"),
    ]


def test_funding_rate_uses_latest_update_before_funding_time(rows_of):
    updates = [
        (9, 10, "0.3"),
        (9, 10, "0.1"),
        (8, 10, "-0.5"),
        (10, 10, "7"),
        (11, 20, "0.2"),
    ]
    mark_price_events = [
        {
            "e": "markPriceUpdate",
            "s": "X",
            "E": event_ms,
            "T": funding_ms,
            "p": str(100 + n),
            "r": rate,
        }
        for n, (event_ms, funding_ms, rate) in enumerate([*updates, (12, 20, "")])
    ]
    assert rows_of(
        futures.funding_history, futures_frames=make_frames(*mark_price_events)
    ) == [
        ("X", at(10), 0.1, 101.0, at(9), 2, -0.5, 0.3, 0.1),
        ("X", at(20), 0.2, 104.0, at(11), 1, 0.2, 0.2, 0.3),
    ]


def test_quality_audit_counts_each_defect_and_ignores_lunch_break_gap(rows_of):
    lunch_start_ms = MARKET_OPEN_MS + 2 * HOUR_MS
    lunch_end_ms = MARKET_OPEN_MS + 210 * MINUTE_MS
    snapshots = [
        book(ms=MARKET_OPEN_MS - 1),
        book(ms=MARKET_OPEN_MS, bid_size5=math.nan),
        book(ms=MARKET_OPEN_MS, ask_price1=None),
        book(ms=MARKET_OPEN_MS + 7_000, bid_price1=10.02),
        book(ms=lunch_start_ms, bid_price2=0.0, bid_price3=99.0),
        book(ms=lunch_end_ms, ask_price3=10.03),
    ]
    audit_rows = rows_of(books.book_quality_audit, book_snapshots=snapshots)
    assert audit_rows == [("2024-03-05", "740000.SH", 6, 1, 2, 1, 1, 1, 2, 7_000)]


def test_spread_is_time_weighted_with_one_minute_cap(rows_of):
    midnight_ms = NOW_MS + 16 * HOUR_MS
    quotes = [(-90_000, 9, 11), (-90_000, 9, 12), (-90_000, 8, 9), (-50_000, 5, 5)]
    quotes += [(-20_000, 7, 13), (0, 19, 21)]
    snapshots = [
        book(ms=midnight_ms + ms, bid_price1=bid, ask_price1=ask)
        for ms, bid, ask in quotes
    ]
    assert rows_of(books.book_spread_daily, book_snapshots=snapshots) == [
        ("740000.SH", date(2024, 3, 5), 2, 80_000, 3.0, 3000.0, 6.0),
        ("740000.SH", date(2024, 3, 6), 1, 60_000, 2.0, 1000.0, 2.0),
    ]
