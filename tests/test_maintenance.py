"""Test edge cases, crash recovery and idempotency of merges, refreshes, compaction and retention."""

import math
from pathlib import Path

from tests.faults import crash_at
from tests.samples import (
    NOW_MS,
    make_ack,
    append_table_files,
    at,
    book,
    entry,
    trade,
    trade_event,
    values,
)
from tickloom.functions.times import DAY_MS, HOUR_MS
from tickloom.plans import bars, books, logs, trades, users
from tickloom.sources import warehouse


def test_log_is_trimmed_only_above_max_size_plus_slack(spark, tmp_path, out):
    entries = [entry(5, seq, "{}", "full") for seq in range(3_000)]
    entries += [entry(5, seq, "{}", "over") for seq in range(3_001)]
    data_dir = append_table_files(tmp_path, stream_log=entries)
    with crash_at("stream_log", after=1):
        logs.log_retain_latest(spark, data_dir, out)
    assert warehouse.log_table(spark, out).read().count() == len(entries)

    for _ in range(2):
        logs.log_retain_latest(spark, data_dir, out)
        summary_df = logs.log_summary(spark, out)
        assert values(summary_df, "stream_name", "length", "first_id", "last_id") == [
            ("cn_stock", 0, None, None),
            ("full", 3_000, "5-0", "5-2999"),
            ("over", 2_000, "5-1001", "5-3000"),
            ("trades", 0, None, None),
        ]


def test_log_is_retained_from_oldest_pending_entry(spark, tmp_path, out):
    data_dir = append_table_files(
        tmp_path,
        stream_log=[
            *[entry(5, seq) for seq in (8, 9, 10, 11)],
            entry(1, 0, "{}", "done"),
        ],
        log_acks=[make_ack(5, 8, None), make_ack(5, 11), make_ack(1, 0, 1, "done")],
    )
    for _ in range(2):
        assert values(logs.log_retain_pending(spark, data_dir, out), "id_seq") == [
            0,
            9,
            10,
            11,
        ]


def test_merge_deduplicates_inserts_missing_trades_and_is_idempotent(
    spark, tmp_path, out
):
    existing_trades = [trade(1, NOW_MS), trade(1, NOW_MS), trade(3, NOW_MS - DAY_MS)]
    events = [
        trade_event(1, p="99"),
        *[trade_event(2, p=price) for price in ("?", "7", "8")],
    ]
    data_dir = append_table_files(
        tmp_path,
        agg_trades=existing_trades,
        stream_log=[entry(5, seq, event) for seq, event in enumerate(events, 7)],
    )
    trades.trades_write(spark, data_dir, out)
    unaffected_partition = warehouse.trade_table(spark, out).partitions()["2024-03-04"]
    with crash_at("agg_trades", after=1):
        trades.trade_merge(spark, data_dir, out)

    for _ in range(2):
        assert values(
            trades.trade_merge(spark, data_dir, out), "agg_trade_id", "price", "origin"
        ) == [
            (1, 10.0, "stored"),
            (2, 7.0, "log"),
            (3, 10.0, "stored"),
        ]
    assert (
        warehouse.trade_table(spark, out).partitions()["2024-03-04"]
        == unaffected_partition
    )
    assert values(
        warehouse.entry_quarantine_table(spark, out, "trade_merge").read(), "id_seq"
    ) == [8]


def test_refresh_rewrites_only_affected_partitions_and_retains_trades_from_earlier_logs(
    spark, tmp_path, out
):
    existing_trades = [trade(1, NOW_MS - DAY_MS), trade(2, NOW_MS)]
    first_entries = [
        entry(1, 0, trade_event(3)),
        entry(2, 0, trade_event(4, NOW_MS + HOUR_MS)),
    ]
    data_dir = append_table_files(
        tmp_path / "first", agg_trades=existing_trades, stream_log=first_entries
    )
    expected = [
        (at(NOW_MS - DAY_MS), 1.0, "unchanged"),
        (at(NOW_MS), 3.0, "updated"),
        (at(NOW_MS + HOUR_MS), 2.0, "inserted"),
    ]
    for _ in range(2):
        refreshed_df = bars.kline_refresh(spark, data_dir, out)
        assert values(refreshed_df, "bar_start", "volume", "change") == expected
    assert len(list(Path(out).glob("hourly_bars/commit=*/bar_date=2024-03-04"))) == 1

    later_entries = [entry(3, 0, trade_event(5))]
    later_dir = append_table_files(
        tmp_path / "later", agg_trades=existing_trades, stream_log=later_entries
    )
    assert values(bars.kline_refresh(spark, later_dir, out), "volume") == [
        1.0,
        2.0,
        5.0,
    ]


def test_incremental_refresh_after_ingest_matches_full_rebuild(spark, tmp_path, out):
    entries = [
        entry(1, 0, trade_event(2)),
        entry(2, 0, trade_event(3, NOW_MS + HOUR_MS)),
    ]
    data_dir = append_table_files(
        tmp_path, agg_trades=[trade(1, NOW_MS)], stream_log=entries
    )
    bars.kline_refresh(spark, data_dir, out)
    append_table_files(
        data_dir, agg_trades=[trade(3, NOW_MS), trade(4, NOW_MS - DAY_MS)]
    )
    refreshed_df = bars.kline_refresh(spark, data_dir, out)
    rebuilt_df = bars.kline_refresh(spark, data_dir)
    assert values(refreshed_df, *rebuilt_df.columns) == values(
        rebuilt_df, *rebuilt_df.columns
    )
    assert values(refreshed_df, "volume", "change") == [
        (1.0, "unchanged"),
        (4.0, "updated"),
    ]


def test_compaction_distinguishes_null_from_nan_and_preserves_duplicate_counts_on_rerun(
    spark, tmp_path, out
):
    rows = [
        book(bid_size1=size, read_from=server)
        for size in (None, math.nan)
        for server in "ba"
    ]
    data_dir = append_table_files(tmp_path, book_snapshots=[*rows, book()])
    with crash_at("book_snapshots", after=1):
        books.book_compaction(spark, data_dir, out)
    assert warehouse.book_table(spark, out).read().count() == 5

    for _ in range(2):
        compacted_df = books.book_compaction(spark, data_dir, out)
        assert values(compacted_df, "copies", "read_from") == [
            (1, "store-1-0-0"),
            (2, "a"),
            (2, "a"),
        ]
        assert len(compacted_df.inputFiles()) == 1


def test_signup_load_is_idempotent_and_rejected_rows_omit_password_hash(
    spark, tmp_path, out
):
    # The usernames and password hashes are synthetic test data.
    signups = [
        ("bo", None),
        ("bo", "first"),
        ("bo", "second"),
        ("ana", "x"),
        ("n" * 81, "x"),
    ]
    data_dir = append_table_files(
        tmp_path,
        app_users=[{"user_id": 40, "username": "ana", "password_hash": "old"}],
        signup_requests=[
            {
                "request_id": request_id,
                "username": username,
                "password_hash": password_hash,
            }
            for request_id, (username, password_hash) in enumerate(signups, 1)
        ],
    )
    for _ in range(2):
        users_df = users.user_insert_absent(spark, data_dir, out)
        expected = [(40, "ana", "old", False), (42, "bo", "first", True)]
        assert values(users_df, *users_df.columns) == expected
    rejected_df = spark.read.parquet(f"{out}/refused_signups")
    assert "password_hash" not in rejected_df.columns
    assert values(rejected_df, "request_id", "reason") == [
        (1, "missing_value"),
        (3, "name_taken"),
        (4, "name_taken"),
        (5, "too_long"),
    ]
