"""Test the output, crash recovery and idempotency of producers, consumers and backfills."""

import json
import os
import shutil
import signal
import threading
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.faults import crash_at, failing_commits
from tests.samples import (
    NOW_MS,
    make_ack,
    append_table_files,
    book,
    make_book_event,
    make_dataframe,
    entry,
    make_frames,
    read_json_lines,
    read_json_records,
    trade,
    trade_event,
    values,
)
from tickloom.functions.times import DAY_MS
from tickloom.plans import events, ingest, logs, trades
from tickloom.schemas import LOG
from tickloom.sources import warehouse


def make_trade_log_entries(first_id, last_id):
    return [
        entry(NOW_MS + trade_id, 0, trade_event(trade_id))
        for trade_id in range(first_id, last_id + 1)
    ]


def test_producer_continues_id_sequence_and_rerun_appends_only_new_frames(
    spark, tmp_path, out
):
    payloads = [
        trade_event(1),
        trade_event(2, p=None),
        {"e": "kline"},
        "{",
        trade_event(3, T="x"),
    ]
    data_dir = append_table_files(
        tmp_path,
        futures_frames=make_frames(*payloads, trade_event(4)),
        stream_log=[
            entry(NOW_MS + 1, 9),
            entry(NOW_MS + 1, 10),
            entry(NOW_MS + 99, 0, "{}", "x"),
        ],
    )
    expected = [(1, NOW_MS + 1, 11), (2, NOW_MS + 1, 12), (6, NOW_MS + 5, 0)]
    with crash_at("stream_log", after=1):
        ingest.futures_feed_to_log(spark, data_dir, out)
    appended_df = ingest.futures_feed_to_log(spark, data_dir, out)
    assert values(appended_df, "frame_id", "id_ms", "id_seq") == expected

    append_table_files(data_dir, futures_frames=make_frames(trade_event(5), first_id=7))
    rerun_df = ingest.futures_feed_to_log(spark, data_dir, out)
    assert values(rerun_df, "frame_id", "id_ms", "id_seq") == [
        *expected,
        (7, NOW_MS + 5, 1),
    ]
    assert warehouse.log_table(spark, out).read().count() == 7
    quarantine_df = warehouse.frame_quarantine_table(
        spark, out, "trades_producer"
    ).read()
    assert values(quarantine_df, "frame_id", "reason") == [
        (4, "malformed"),
        (5, "bad_time"),
    ]


def test_frames_are_not_reappended_after_log_trim(spark, tmp_path, out):
    data_dir = append_table_files(
        tmp_path, stock_frames=make_frames(make_book_event(), make_book_event())
    )
    ingest.stock_feed_to_log(spark, data_dir, out)
    logs.log_retain_latest(spark, out, out, max_size=1, slack=0)
    assert values(ingest.stock_feed_to_log(spark, data_dir, out), "frame_id") == [2]


def test_backfill_accounts_for_every_frame_and_recovers_from_crash(
    spark, tmp_path, out
):
    payloads = [
        trade_event(1),
        trade_event(1),
        trade_event(2, q="n/a"),
        None,
        {"e": "kline"},
        {},
    ]
    data_dir = append_table_files(tmp_path, futures_frames=make_frames(*payloads))
    with crash_at("quarantine/trade_backfill"):
        ingest.trade_backfill(spark, data_dir, out)
    assert values(ingest.trade_backfill(spark, data_dir, out), "agg_trade_id") == [1, 1]
    quarantine_df = warehouse.frame_quarantine_table(
        spark, out, "trade_backfill"
    ).read()
    assert values(quarantine_df, "frame_id", "reason") == [
        (3, "bad_value"),
        (4, "malformed"),
    ]


def test_incremental_backfill_loads_only_new_files(spark, tmp_path, out):
    data_dir = append_table_files(tmp_path, futures_frames=make_frames(trade_event(1)))
    ingest.trade_backfill(spark, data_dir, out)
    append_table_files(data_dir, futures_frames=make_frames(trade_event(2), first_id=2))
    assert values(ingest.trade_backfill(spark, data_dir, out), "agg_trade_id") == [1, 2]


def test_book_files_are_partitioned_by_day_and_sorted(spark, tmp_path, out):
    ticks = [("B", NOW_MS + 1), ("B", NOW_MS), ("A", NOW_MS), ("A", NOW_MS - 1)]
    data_dir = append_table_files(
        tmp_path, stock_frames=make_frames(*[make_book_event(*tick) for tick in ticks])
    )
    books_df = ingest.book_backfill(spark, data_dir, out, host_name="w1")
    assert set(values(books_df, "host_name")) == {"w1"}
    [file] = Path(out).glob("book_snapshots/commit=*/book_date=2024-03-05/*.parquet")
    columns = pq.ParquetFile(file).read().to_pydict()
    assert list(zip(columns["symbol"], columns["long_timestamp"])) == [
        ticks[2],
        ticks[1],
        ticks[0],
    ]


def test_failed_write_is_attempted_three_times_and_not_acknowledged(
    spark, tmp_path, out
):
    data_dir = append_table_files(tmp_path, stream_log=make_trade_log_entries(1, 2))
    with failing_commits("agg_trades") as failed_attempts, pytest.raises(
        Exception, match="outage"
    ):
        ingest.stream_trade_ingest(spark, data_dir, out)
    assert len(failed_attempts) == 3
    assert warehouse.ack_table(spark, out).read().count() == 0

    with failing_commits("agg_trades", times=2):
        assert values(
            ingest.stream_trade_ingest(spark, data_dir, out), "agg_trade_id"
        ) == [1, 2]


def test_consumer_writes_each_entry_once_after_crash_before_ack(spark, tmp_path, out):
    data_dir = append_table_files(tmp_path, stream_log=make_trade_log_entries(1, 2))
    append_table_files(
        data_dir, stream_log=[*make_trade_log_entries(3, 3), entry(NOW_MS + 4, 0, "{")]
    )
    with crash_at("log_acks", after=1):
        ingest.stream_trade_ingest(spark, data_dir, out, max_files=1)
    append_table_files(
        data_dir, stream_log=[entry(NOW_MS + 5, 0, trade_event(1, ms=0))]
    )

    trades_df = ingest.stream_trade_ingest(spark, data_dir, out, max_files=1)
    assert values(trades_df, "agg_trade_id") == [1, 1, 2, 3]
    acked_ids = values(warehouse.ack_table(spark, out).read(), "id_ms")
    assert acked_ids == [NOW_MS + offset for offset in (1, 2, 3, 5)]
    quarantine_df = warehouse.entry_quarantine_table(
        spark, out, "trade_consumer"
    ).read()
    assert values(quarantine_df, "id_ms", "reason", "payload") == [
        (NOW_MS + 4, "malformed", "{")
    ]


def run_in_follow_mode(job, *steps):
    """Run a job in follow mode while a background thread executes the given steps.

    Each step is a (condition, action) pair: poll the condition, then run the action. The last
    step is only a condition, after which the job is stopped with SIGTERM.
    """
    conditions_met = []

    def run_steps():
        for condition, action in [*steps[:-1], (steps[-1], lambda: None)]:
            deadline = time.monotonic() + 90
            while not (is_met := condition()) and time.monotonic() < deadline:
                time.sleep(0.1)
            conditions_met.append(is_met)
            action()
        os.kill(os.getpid(), signal.SIGTERM)

    # Ignore SIGTERM so that it cannot kill the test run if the job fails early.
    previous_handler = signal.signal(signal.SIGTERM, signal.SIG_IGN)
    step_thread = threading.Thread(target=run_steps)
    step_thread.start()
    try:
        result = job()
    finally:
        step_thread.join()
        signal.signal(signal.SIGTERM, previous_handler)
    assert all(conditions_met)
    return result


def report_has_values(path, column, expected):
    """Return a predicate that checks that a JSON report exists and has the expected column values."""
    return lambda: any(Path(path).glob("commit=*")) and (
        [record[column] for record in read_json_records(path)] == expected
    )


def test_follow_mode_refreshes_trade_report_and_stops_on_sigterm(spark, tmp_path, out):
    data_dir = append_table_files(
        tmp_path, agg_trades=[], futures_frames=make_frames(trade_event(1))
    )
    new_frames = make_frames(trade_event(2), first_id=2)
    report_path = f"{out}/trade_report"
    report_df = run_in_follow_mode(
        lambda: ingest.trade_feed_to_report(spark, data_dir, out, follow=True),
        (
            report_has_values(report_path, "symbol_rows", [1]),
            lambda: append_table_files(data_dir, futures_frames=new_frames),
        ),
        report_has_values(report_path, "symbol_rows", [2, 2]),
    )
    assert values(report_df, "agg_trade_id") == [1, 2]
    assert not spark.streams.active


def test_follow_mode_refreshes_book_report(spark, tmp_path, out):
    data_dir = append_table_files(
        tmp_path, book_snapshots=[book()], stock_frames=[], stock_names=[]
    )
    new_frames = make_frames(make_book_event(ms=NOW_MS + DAY_MS))
    report_path = f"{out}/book_report"
    run_in_follow_mode(
        lambda: ingest.book_feed_to_report(spark, data_dir, out, follow=True),
        (
            report_has_values(report_path, "table_rows", [1]),
            lambda: append_table_files(data_dir, stock_frames=new_frames),
        ),
        report_has_values(report_path, "book_date", ["2024-03-06", "2024-03-05"]),
    )


def test_follow_mode_producer_filters_symbols_and_bounds_log_size(spark, tmp_path, out):
    data_dir = append_table_files(
        tmp_path, futures_frames=make_frames(*map(trade_event, range(3)))
    )
    new_frames = make_frames(
        trade_event(4), trade_event(5, s="ETHUSDT"), first_id=4, ms=NOW_MS + 9
    )
    log_table = warehouse.log_table(spark, out)

    def log_has_frames(frame_ids):
        return lambda: values(log_table.read(), "frame_id") == frame_ids

    options = {"symbols": ["btcusdt"], "max_size": 2, "slack": 1, "follow": True}
    run_in_follow_mode(
        lambda: ingest.futures_feed_to_log(spark, data_dir, out, **options),
        (
            log_has_frames([1, 2, 3]),
            lambda: append_table_files(data_dir, futures_frames=new_frames),
        ),
        log_has_frames([3, 4]),
    )


def test_producer_does_not_read_existing_log_files(spark, tmp_path, out):
    data_dir = append_table_files(tmp_path, stream_log=[entry(NOW_MS + 5)])
    append_table_files(data_dir, futures_frames=make_frames(trade_event(1)))
    ingest.futures_feed_to_log(spark, data_dir, out)
    for file in Path(out).glob("stream_log/commit=*/*/*.parquet"):
        file.write_text("spoiled for this test, so that reading it would fail")
    append_table_files(data_dir, futures_frames=make_frames(trade_event(2), first_id=2))
    ingest.futures_feed_to_log(spark, data_dir, out)
    assert values(
        warehouse.log_table(spark, out).read(since=2), "frame_id", "id_seq"
    ) == [(2, 2)]


def test_late_file_with_old_mtime_is_ingested_once(spark, tmp_path, out):
    data_dir = append_table_files(tmp_path, stream_log=make_trade_log_entries(1, 1))
    ingest.stream_trade_ingest(spark, data_dir, out)
    append_table_files(data_dir, stream_log=make_trade_log_entries(2, 2))
    os.utime(
        tmp_path / "stream_log.parquet/part-1.parquet",
        ((NOW_MS - 30 * DAY_MS) // 1000,) * 2,
    )
    for _ in range(2):
        assert values(
            ingest.stream_trade_ingest(spark, data_dir, out), "agg_trade_id"
        ) == [1, 2]


@pytest.mark.parametrize(
    ("trim", "options", "kept"),
    [
        (logs.log_retain_latest, {"max_size": 2, "slack": 0}, [3, 4]),
        (logs.log_retain_pending, {}, [3, 4]),
        (logs.log_delete_stream, {"stream_name": "trades"}, []),
    ],
)
def test_new_and_lagging_consumers_read_trimmed_log(
    spark, tmp_path, out, trim, options, kept
):
    timestamps = [NOW_MS - DAY_MS, NOW_MS, NOW_MS + 1, NOW_MS + DAY_MS]
    entries = [
        entry(ms, 0, trade_event(trade_id)) for trade_id, ms in enumerate(timestamps, 1)
    ]
    data_dir = append_table_files(
        tmp_path, stream_log=[], log_acks=[make_ack(ms) for ms in timestamps[:2]]
    )
    log_table = warehouse.log_table(spark, out)
    log_table.append(
        make_dataframe(spark, LOG, [entries[0], entry(0, 0, "{}", "other")])
    )
    ingest.stream_trade_ingest(spark, out, f"{out}/lagging")
    log_table.append(make_dataframe(spark, LOG, entries[1:]))

    files_before_trim = set(Path(log_table.path).glob("commit=*/*/*.parquet"))
    assert trim(spark, data_dir, out, **options).count() == len(kept) + 1
    assert set(Path(log_table.path).glob("commit=*/*/*.parquet")) == files_before_trim
    assert values(ingest.stream_trade_ingest(spark, out), "agg_trade_id") == kept

    assert len(log_table.superseded_folders()) == (1 if kept else 3)
    for folder in log_table.superseded_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    assert values(ingest.stream_trade_ingest(spark, out), "agg_trade_id") == kept
    lagging_df = ingest.stream_trade_ingest(spark, out, f"{out}/lagging")
    assert values(lagging_df, "agg_trade_id") == [1, *kept]


def test_committed_partial_batch_is_not_reprocessed_after_append_or_trim(
    spark, tmp_path, out
):
    data_dir = append_table_files(
        tmp_path / "whole", stream_log=make_trade_log_entries(1, 50)
    )
    ingest.trade_ingest_strict_batches(spark, data_dir, out)
    later_entries = [*make_trade_log_entries(49, 51), entry(NOW_MS + 52, 0, "{")]
    trimmed_dir = append_table_files(tmp_path / "trimmed", stream_log=later_entries)
    for _ in range(2):
        outcomes_df = ingest.trade_ingest_strict_batches(spark, trimmed_dir, out)
        actual = values(outcomes_df, "batch_no", "entry_count", "stored")
        assert actual == [(1, 50, True), (2, 2, False)]
        assert warehouse.trade_table(spark, out).read().count() == 50
        assert warehouse.ack_table(spark, out).read().count() == 50


def test_strict_batches_are_written_atomically(spark, tmp_path, out):
    entries = make_trade_log_entries(1, 7)
    entries[3]["payload"] = entries[4]["payload"] = "{}"
    data_dir = append_table_files(tmp_path, stream_log=entries)
    with crash_at("log_acks"):
        ingest.trade_ingest_strict_batches(spark, data_dir, out, batch_size=3)
    append_table_files(data_dir, stream_log=make_trade_log_entries(8, 8))

    outcomes_df = ingest.trade_ingest_strict_batches(spark, data_dir, out, batch_size=3)
    assert values(outcomes_df, "batch_no", "entry_count", "first_bad_id", "stored") == [
        (1, 3, None, True),
        (2, 3, f"{NOW_MS + 4}-0", False),
        (3, 1, None, True),
        (4, 1, None, True),
    ]
    expected_ids = [1, 2, 3, 7, 8]
    assert (
        values(warehouse.trade_table(spark, out).read(), "agg_trade_id") == expected_ids
    )
    assert values(warehouse.ack_table(spark, out).read(), "id_ms") == [
        NOW_MS + n for n in expected_ids
    ]
    quarantine_df = warehouse.entry_quarantine_table(
        spark, out, "strict_trade_consumer"
    ).read()
    assert values(quarantine_df, "id_ms") == [NOW_MS + 4]


def test_futures_pipeline_resumes_after_crash_and_feeds_downstream_jobs(
    spark, tmp_path, out
):
    data_dir = append_table_files(
        tmp_path,
        agg_trades=[trade(1, 5)],
        futures_frames=make_frames(trade_event(2), "{"),
    )
    append_table_files(
        data_dir,
        futures_frames=make_frames(trade_event(3), trade_event(4, p="?"), first_id=3),
    )
    with crash_at("stream_log", after=1):
        ingest.trade_feed_to_report(spark, data_dir, out, max_files=1)
    with crash_at("log_acks", after=1):
        ingest.trade_feed_to_report(spark, data_dir, out, max_files=1)

    report_df = ingest.trade_feed_to_report(spark, data_dir, out, max_files=1)
    expected = [(1, 3, 3), (2, 2, 3), (3, 1, 3)]
    assert values(report_df, "position", "agg_trade_id", "symbol_rows") == expected
    assert [
        record["agg_trade_id"] for record in read_json_records(f"{out}/trade_report")
    ] == [3, 2, 1]
    assert values(trades.latest_trades(spark, out, limit=1), "agg_trade_id") == [3]
    assert values(trades.stream_latest_trades(spark, out), "agg_trade_id") == [1, 2, 3]
    [pending_payload] = values(logs.log_pending(spark, out), "payload")
    assert json.loads(pending_payload)["p"] == "?"


def test_stock_pipeline_resumes_after_crash_and_writes_names_unescaped(
    spark, tmp_path, out
):
    data_dir = append_table_files(
        tmp_path,
        book_snapshots=[book(ms=NOW_MS - 1)],
        stock_frames=make_frames(
            make_book_event(), {"cmd_id": 20003}, make_book_event(depth=4)
        ),
        stock_names=[{"symbol": "740000.SH", "stock_name": "云岭酒业"}],
    )
    with crash_at("quarantine/book_consumer"):
        ingest.book_feed_to_report(spark, data_dir, out)
    report_df = ingest.book_feed_to_report(spark, data_dir, out)
    expected = [(1, NOW_MS, 2), (2, NOW_MS - 1, 2)]
    assert values(report_df, "position", "long_timestamp", "table_rows") == expected
    assert all("云岭酒业" in line for line in read_json_lines(f"{out}/book_report"))
    quarantine_df = warehouse.entry_quarantine_table(spark, out, "book_consumer").read()
    assert values(quarantine_df, "reason") == ["short_book"]


def test_routing_writes_partitions_and_counts_and_decoder_quarantines_invalid_frames(
    spark, tmp_path, out
):
    index_event = {"e": "compositeIndex", "E": 1, "s": "X", "p": "2"}
    data_dir = append_table_files(
        tmp_path,
        futures_frames=make_frames(index_event, index_event | {"E": "soon"}, " {} "),
    )
    events.route_events(spark, data_dir, out)
    assert read_json_records(f"{out}/route_counts") == [
        {"route": "compositeIndex", "frame_count": 2},
        {"route": "ignored", "frame_count": 1},
    ]
    [ignored_partition] = Path(out).glob("routed_frames/commit=*/route=ignored")
    assert values(spark.read.parquet(str(ignored_partition)), "payload") == [" {} "]

    assert values(events.decode_composite_index(spark, data_dir, out), "frame_id") == [
        1
    ]
    quarantine_df = warehouse.frame_quarantine_table(
        spark, out, "composite_indexes"
    ).read()
    assert values(quarantine_df, "frame_id", "reason") == [(2, "bad_time")]
