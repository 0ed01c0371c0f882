"""Test that read optimizations in the frames-to-trade-report pipeline work and drop no edge-case rows."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit, timestamp_millis

from tests.faults import crash_at
from tests.samples import (
    NOW_MS,
    append_table_files,
    make_dataframe,
    make_frames,
    trade,
    trade_event,
    values,
)
from tests.settings import LARGE_INPUT_SETTINGS, settings
from tickloom.functions.times import DAY_MS, MAX_EPOCH_MS
from tickloom.operators.events import screen_trade_frames
from tickloom.operators.trades import latest_per_symbol_pruned, with_trade_date
from tickloom.plans import ingest
from tickloom.schemas import FRAMES, TRADE_STREAM, TRADES
from tickloom.sources import warehouse
from tickloom.streaming.producers import Producer

CORRUPT_CONTENT = "spoiled for this test, so that reading it would fail"


def stored(trades_df, output_dir):
    table = warehouse.trade_table(trades_df.sparkSession, output_dir)
    table.append(with_trade_date(trades_df))
    return table.read()


@pytest.mark.parametrize("size", [{}, LARGE_INPUT_SETTINGS])
def test_partitions_without_latest_trades_are_counted_then_pruned(spark, out, size):
    daily_trades = [
        trade(days_ago, NOW_MS - days_ago * DAY_MS) for days_ago in range(9)
    ]
    delisted_trade = trade(1, NOW_MS - 7 * DAY_MS, symbol="OLD")
    with settings(spark, size):
        latest_df = latest_per_symbol_pruned(
            stored(make_dataframe(spark, TRADES, [*daily_trades, delisted_trade]), out),
            2,
        )
    for day in ("02-26", "02-28", "02-29", "03-01", "03-02"):
        [file] = Path(out).glob(f"agg_trades/commit=*/trade_date=2024-{day}/*.parquet")
        file.write_text(CORRUPT_CONTENT)
    assert values(latest_df, "symbol", "position", "agg_trade_id", "symbol_rows") == [
        ("BTCUSDT", 1, 0, 9),
        ("BTCUSDT", 2, 1, 9),
        ("OLD", 1, 1, 1),
    ]


def test_latest_trades_handle_nulls_duplicates_and_out_of_range_timestamps(spark, out):
    rows = [
        *[trade(1, NOW_MS - 1)] * 3,
        trade(2, NOW_MS),
        trade(3, 0, trade_time=None),
        trade(4, NOW_MS, symbol=None),
        trade(5, 0, symbol="UNTIMED", trade_time=None),
        trade(6, -1, symbol="", agg_trade_id=None),
    ]
    far_future_df = make_dataframe(spark, TRADES, [trade(7, 0, symbol="")])
    far_future_df = far_future_df.withColumn(
        "trade_time", timestamp_millis(lit(MAX_EPOCH_MS + DAY_MS))
    )
    latest_df = latest_per_symbol_pruned(
        stored(make_dataframe(spark, TRADES, rows).union(far_future_df), out), 3
    )
    assert values(latest_df, "symbol", "position", "agg_trade_id", "symbol_rows") == [
        ("", 1, 7, 2),
        ("", 2, None, 2),
        ("BTCUSDT", 1, 2, 5),
        ("BTCUSDT", 2, 1, 5),
        ("BTCUSDT", 3, 1, 5),
    ]


def test_empty_table_has_no_latest_trades(spark, out):
    assert (
        latest_per_symbol_pruned(stored(make_dataframe(spark, TRADES, []), out)).count()
        == 0
    )


def test_initial_load_reads_each_frame_once(spark, out):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    frames_df = make_dataframe(spark, FRAMES, make_frames(*map(trade_event, range(3))))
    Producer(screen_trade_frames, TRADE_STREAM, out).append(
        frames_df.mapInArrow(count_rows, FRAMES)
    )
    assert values(warehouse.log_table(spark, out).read(), "frame_id") == [1, 2, 3]
    assert rows_read.value == 3


def test_initial_load_keeps_null_and_duplicate_frame_ids(spark, out):
    # The malformed payloads are synthetic test data.
    first, second, *malformed = make_frames(
        trade_event(1), trade_event(2), None, "", "{"
    )
    producer = Producer(screen_trade_frames, TRADE_STREAM, out)
    producer.append(make_dataframe(spark, FRAMES, []))
    producer.append(
        make_dataframe(
            spark, FRAMES, [first, first, second | {"frame_id": None}, *malformed]
        )
    )
    log_entries = values(
        warehouse.log_table(spark, out).read(), "frame_id", "id_ms", "id_seq"
    )
    assert log_entries == [(None, NOW_MS + 1, 0), (1, NOW_MS, 0), (1, NOW_MS, 1)]
    quarantine_df = warehouse.frame_quarantine_table(
        spark, out, "trades_producer"
    ).read()
    assert values(quarantine_df, "frame_id") == [3, 4, 5]


def test_initial_load_is_idempotent_after_crash_following_log_commit(
    spark, tmp_path, out
):
    data_dir = append_table_files(
        tmp_path, futures_frames=make_frames(trade_event(1), trade_event(2))
    )
    with crash_at("quarantine/trades_producer"):
        ingest.futures_feed_to_log(spark, data_dir, out)
    assert values(ingest.futures_feed_to_log(spark, data_dir, out), "frame_id") == [
        1,
        2,
    ]
