"""Helpers for building small synthetic rows and tables and reading test results."""

import json
import os
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.times import EPOCH, epoch_ms
from tickloom.plans.defaults import REPORT_TIME
from tickloom.schemas import INPUT_SCHEMAS, LEVELS

NOW_MS = epoch_ms(REPORT_TIME)


def at(ms):
    """Convert epoch milliseconds to a datetime."""
    return EPOCH + timedelta(milliseconds=ms)


def trade(trade_id, ms, price=10.0, quantity=1.0, symbol="BTCUSDT", **changes):
    """Build an ``agg_trades`` row."""
    return {
        "event_type": "aggTrade",
        "event_time": at(ms + 5),
        "symbol": symbol,
        "agg_trade_id": trade_id,
        "price": price,
        "quantity": quantity,
        "first_trade_id": 3 * trade_id,
        "last_trade_id": 3 * trade_id + 1,
        "trade_time": at(ms),
        "is_buyer_maker": False,
    } | changes


def trade_event(trade_id, ms=NOW_MS, **changes):
    """Build a trade event in the raw feed format."""
    event = {
        "e": "aggTrade",
        "E": ms + 5,
        "s": "BTCUSDT",
        "a": trade_id,
        "p": "10.5",
        "q": "2",
    }
    return (
        event
        | {"f": 3 * trade_id, "l": 3 * trade_id + 1, "T": ms, "m": False}
        | changes
    )


def make_book_event(symbol="740000.SH", ms=NOW_MS, depth=5, **changes):
    """Build an order book event in the raw feed format."""
    bids = [
        {"price": f"{10 - level / 100:.2f}", "volume": 100 + level}
        for level in range(depth)
    ]
    asks = [
        {"price": f"{11 + level / 100:.2f}", "volume": "200"} for level in range(depth)
    ]
    data = {"code": symbol, "tick_time": str(ms), "bids": bids, "asks": asks}
    return {"cmd_id": 22999, "data": data | changes}


def book(symbol="740000.SH", ms=NOW_MS, **changes):
    """Build a ``book_snapshots`` row."""
    row = {
        "host_name": "store-0-1-0",
        "book_date": f"{at(ms):%Y-%m-%d}",
        "date_time_str": f"{at(ms):%Y-%m-%d %H:%M:%S.%f}"[:-3],
        "long_timestamp": ms,
        "symbol": symbol,
        "read_from": "store-1-0-0",
    }
    for level in LEVELS:
        row[f"bid_price{level}"] = (1001 - level) / 100
        row[f"ask_price{level}"] = (1001 + level) / 100
        row |= {f"bid_size{level}": 100.0, f"ask_size{level}": 200.0}
    return row | changes


def to_payload(event):
    """Serialize an event to JSON, passing strings and None through unchanged."""
    return event if event is None or isinstance(event, str) else json.dumps(event)


def make_frames(*events, first_id=1, ms=NOW_MS, step_ms=1):
    """Build one frame row per event, with sequential ids."""
    return [
        {
            "frame_id": first_id + i,
            "received_at": at(ms + i * step_ms),
            "payload": to_payload(event),
        }
        for i, event in enumerate(events)
    ]


def entry(id_ms, id_seq=0, event="{}", stream_name="trades"):
    """Build a ``stream_log`` row."""
    key = {"stream_name": stream_name, "id_ms": id_ms, "id_seq": id_seq}
    return key | {"payload": to_payload(event)}


def make_ack(id_ms, id_seq=0, after_ms=1, stream_name="trades"):
    """Build a ``log_acks`` row."""
    key = {"stream_name": stream_name, "id_ms": id_ms, "id_seq": id_seq}
    return key | {
        "consumer": "c1",
        "acked_at": None if after_ms is None else at(id_ms + after_ms),
    }


def make_dataframe(spark, schema, rows):
    """Create a DataFrame from dicts or tuples, given a StructType or DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def append_table_files(data_dir, **tables):
    """Append one Parquet file to each named table. Streams read the files in the order added."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        temp_path = table_dir / f".part-{part_number}"
        pq.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name])),
            temp_path,
        )
        os.utime(temp_path, (NOW_MS // 1000 + part_number,) * 2)
        temp_path.rename(table_dir / f"part-{part_number}.parquet")
    return str(data_dir)


def collect_records(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect sorted values (nulls first): scalars for one column, tuples for several."""
    rows = [tuple(row.values()) for row in collect_records(df.select(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [row[0] for row in rows]


def read_json_lines(path):
    """Read the raw lines from the latest commit of a JSON table."""
    latest_commit = max(Path(path).glob("commit=*"))
    parts = sorted(latest_commit.glob("part-*"))
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]


def read_json_records(path):
    """Read the parsed records from the latest commit of a JSON table."""
    return [json.loads(line) for line in read_json_lines(path)]
