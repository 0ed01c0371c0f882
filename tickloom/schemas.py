"""Explicit schemas for the market tables. The library never infers a schema from data."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

TRADE_STREAM = "trades"
STOCK_STREAM = "cn_stock"

SIDES = ("bid", "ask")
BOOK_DEPTH = 5
LEVELS = range(1, BOOK_DEPTH + 1)
LEVEL_COLUMNS = [
    f"{side}_{measure}{level}"
    for measure in ("price", "size")
    for side in SIDES
    for level in LEVELS
]

ENTRY_KEY = ["stream_name", "id_ms", "id_seq"]
TRADE_KEY = ["symbol", "agg_trade_id"]


class EntryId(NamedTuple):
    """The id of a message log entry."""

    id_ms: int
    id_seq: int


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


FRAMES = schema(frame_id=LONG, received_at=TIMESTAMP, payload=STRING)

LOG = schema(stream_name=STRING, id_ms=LONG, id_seq=LONG, payload=STRING)

ACKS = schema(
    stream_name=STRING, id_ms=LONG, id_seq=LONG, consumer=STRING, acked_at=TIMESTAMP
)

TRADES = schema(
    event_type=STRING,
    event_time=TIMESTAMP,
    symbol=STRING,
    agg_trade_id=LONG,
    price=DOUBLE,
    quantity=DOUBLE,
    first_trade_id=LONG,
    last_trade_id=LONG,
    trade_time=TIMESTAMP,
    is_buyer_maker=BOOLEAN,
)

BOOKS = schema(
    host_name=STRING,
    book_date=STRING,
    date_time_str=STRING,
    long_timestamp=LONG,
    symbol=STRING,
    **dict.fromkeys(LEVEL_COLUMNS, DOUBLE),
)

BOOK_SNAPSHOTS = schema(BOOKS, read_from=STRING)

TICKER_POLLS = schema(
    fetched_at=TIMESTAMP,
    symbol=STRING,
    price_change=STRING,
    price_change_percent=STRING,
    weighted_avg_price=STRING,
    last_price=STRING,
    last_qty=STRING,
    open_price=STRING,
    high_price=STRING,
    low_price=STRING,
    volume=STRING,
    quote_volume=STRING,
    open_time=LONG,
    close_time=LONG,
    first_id=LONG,
    last_id=LONG,
    trade_count=LONG,
)

STOCK_NAMES = schema(symbol=STRING, stock_name=STRING)

SUBSCRIPTION_CHANGES = schema(
    change_id=LONG,
    changed_at=TIMESTAMP,
    symbol=STRING,
    change_type=STRING,
    depth_level=INT,
)

USERS = schema(user_id=LONG, username=STRING, password_hash=STRING)

SIGNUP_REQUESTS = schema(request_id=LONG, username=STRING, password_hash=STRING)

STORAGE_FILES = schema(
    file_name=STRING,
    server_name=STRING,
    database_name=STRING,
    table_name=STRING,
    partition_id=STRING,
    is_active=BOOLEAN,
    row_count=LONG,
    byte_count=LONG,
    modified_at=TIMESTAMP,
)

INPUT_SCHEMAS = {
    "futures_frames": FRAMES,
    "stock_frames": FRAMES,
    "stream_log": LOG,
    "log_acks": ACKS,
    "agg_trades": TRADES,
    "book_snapshots": BOOK_SNAPSHOTS,
    "ticker_polls": TICKER_POLLS,
    "stock_names": STOCK_NAMES,
    "subscription_changes": SUBSCRIPTION_CHANGES,
    "app_users": USERS,
    "signup_requests": SIGNUP_REQUESTS,
    "storage_files": STORAGE_FILES,
}
