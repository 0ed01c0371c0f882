"""Tests for input formats, JSON reports, the catalog, sharding and the file inventory."""

import json
import math
from collections import Counter
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.samples import (
    NOW_MS,
    append_table_files,
    at,
    book,
    make_dataframe,
    read_json_lines,
    read_json_records,
    trade,
    values,
)
from tickloom.plans import books, events, storage
from tickloom.schemas import LONG, STRING, schema
from tickloom.sources import catalog
from tickloom.sources.files import resolve_output_dir, get_shared_dir
from tickloom.sources.inputs import read_input
from tickloom.sources.shards import read_shards, write_shards

NAME_SIZE_SCHEMA = schema(name=STRING, size=LONG)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=Mock()
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))

    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
    )
    assert resolve_output_dir(session, None).startswith("/shared/")
    context.setCheckpointDir.assert_called_once_with("/shared")


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="agg_trades"):
        read_input(spark, str(tmp_path), "agg_trades")


def test_reads_frames_from_json_lines(spark, tmp_path):
    frame = {
        "frame_id": 4,
        "received_at": "2024-03-05 00:00:00",
        "payload": '{"e":"news"}',
    }
    (tmp_path / "futures_frames.jsonl").write_text(json.dumps(frame))
    other_events_df = events.decode_other_events(spark, str(tmp_path))
    assert values(other_events_df, "frame_id", "received_at", "event_type") == [
        (4, at(NOW_MS), "news")
    ]


def test_json_output_is_strict_complete_and_unescaped(spark, tmp_path):
    rows = [
        book(ms=NOW_MS + 1, bid_size1=math.nan, read_from="b"),
        book("", read_from="a"),
    ]
    names = [{"symbol": "740000.SH", "stock_name": "云岭酒业"}]
    data_dir = append_table_files(tmp_path, book_snapshots=rows, stock_names=names)
    output_dir = tmp_path / "out"

    books.json_records_export(spark, data_dir, str(output_dir))
    exported_lines = read_json_lines(output_dir / "book_export")
    assert [len(json.loads(line)) for line in exported_lines] == [27, 27]
    assert '"bid_size1":null' in exported_lines[0] and "云岭酒业" in exported_lines[0]

    books.book_report(spark, data_dir, str(output_dir))
    [document] = read_json_records(output_dir / "book_page")
    assert [(row["stock_name"], row["bid_size1"]) for row in document["book"]] == [
        ("云岭酒业", None),
        ("Unknown", 100.0),
    ]
    books.data_distribution(spark, data_dir, str(output_dir))
    assert document["stat"] == read_json_records(output_dir / "data_distribution")
    assert [row["server"] for row in document["stat"]] == ["a", "b"]


def test_append_resolves_columns_by_name_and_chunked_files_survive_drop(
    spark, tmp_path
):
    location = tmp_path / "it's here"
    catalog.create_database(spark, "appends", str(tmp_path))
    catalog.create_table(spark, "appends.pairs", NAME_SIZE_SCHEMA, str(location))
    catalog.append_rows(
        make_dataframe(spark, "size long, name string", [(1, "a")]), "appends.pairs"
    )
    catalog.append_rows(
        spark.range(2, 7, 1, 1).toDF("size"), "appends.pairs", rows_per_chunk=2
    )
    with pytest.raises(ValueError, match="no column colour"):
        catalog.append_rows(
            make_dataframe(spark, "colour string", [("red",)]), "appends.pairs"
        )

    assert catalog.describe_table(spark, "appends.pairs") == {
        "name": "string",
        "size": "bigint",
    }
    assert values(spark.table("appends.pairs"), "size", "name")[:2] == [
        (1, "a"),
        (2, None),
    ]
    catalog.drop_table(spark, "appends.pairs")
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in location.glob("*.parquet")
    ]
    assert sorted(rows_per_file) == [1, 1, 2, 2]


def test_sql_query_binds_parameters_and_propagates_errors(spark, tmp_path):
    # A synthetic SQL injection payload that is also stored as a symbol.
    payload = "' OR 1=1 --"
    data_dir = append_table_files(
        tmp_path, agg_trades=[trade(1, NOW_MS), trade(2, NOW_MS, symbol=payload)]
    )
    statement = "SELECT agg_trade_id FROM agg_trades WHERE symbol = :symbol"
    result = storage.sql_query(
        spark, data_dir, statement=statement, parameters={"symbol": payload}
    )
    assert values(result, "agg_trade_id") == [2]
    with pytest.raises(AnalysisException):
        storage.sql_query(spark, data_dir, statement="SELECT nothing FROM agg_trades")


def test_sql_query_does_not_reuse_tables_from_previous_input_dir(
    spark, small_market, tmp_path
):
    storage.sql_query(spark, small_market)
    with pytest.raises(AnalysisException):
        storage.sql_query(spark, str(tmp_path))


def test_read_shards_unions_all_shards_or_raises(spark, tmp_path):
    rows = [("a", 1, "s 1"), ("a", 1, "s 1"), ("a", 1, "")]
    df = make_dataframe(spark, schema(NAME_SIZE_SCHEMA, server=STRING), rows)
    shards = write_shards(df, str(tmp_path / "shards"), "server")
    make_dataframe(spark, "size long, name string", [(2, "b")]).write.parquet(
        str(tmp_path / "turned")
    )
    union_df = read_shards(
        spark, shards | {"s3": str(tmp_path / "turned")}, NAME_SIZE_SCHEMA
    )
    assert values(union_df, "name", "size", "read_from") == sorted(
        [*rows, ("b", 2, "s3")]
    )

    with pytest.raises(FileNotFoundError, match="shard lost"):
        read_shards(spark, shards | {"lost": str(tmp_path / "lost")}, NAME_SIZE_SCHEMA)
    with pytest.raises(ValueError, match="other columns"):
        read_shards(spark, shards, schema(NAME_SIZE_SCHEMA, colour=STRING))


def test_hot_symbol_is_sharded_evenly_and_deterministically(spark, tmp_path):
    rows = [book(ms=NOW_MS + 3_000 * i) for i in range(900)]
    full_df = storage.shard_assign(
        spark, append_table_files(tmp_path / "a", book_snapshots=rows), shards=3
    )
    subset_dir = append_table_files(tmp_path / "b", book_snapshots=rows[::-7])
    subset_df = storage.shard_assign(spark, subset_dir, shards=3)
    assignments = values(full_df, "long_timestamp", "shard")
    assert set(values(subset_df, "long_timestamp", "shard")) < set(assignments)
    shard_sizes = Counter(shard for _, shard in assignments)
    assert all(abs(shard_sizes[shard] - 300) < 60 for shard in range(3))


def test_partition_inventory_matches_files_on_disk(spark, small_market, tmp_path):
    inventory_df = storage.partition_inventory(spark, small_market, str(tmp_path))
    partition_globs = {
        "book": "book_snapshots/*/book_date",
        "agg_trades": "agg_trades/*/trade_date",
    }
    columns = ("table_name", "partition_id", "file_count", "byte_count")
    for table, day, file_count, byte_count in values(inventory_df, *columns):
        files = list(tmp_path.glob(f"{partition_globs[table]}={day}/*.parquet"))
        assert (file_count, byte_count) == (
            len(files),
            sum(file.stat().st_size for file in files),
        )
    assert {
        row["table_name"] for row in read_json_records(tmp_path / "table_list")
    } == set(partition_globs)

    data_files = [
        file
        for path in partition_globs.values()
        for file in tmp_path.glob(f"{path}=*/*.parquet")
    ]
    latest_mtimes = sorted(
        at(file.stat().st_mtime_ns // 10**6) for file in data_files
    )[-5:]
    assert (
        values(storage.recent_parts(spark, small_market, str(tmp_path)), "modified_at")
        == latest_mtimes
    )
