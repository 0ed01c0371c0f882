"""Read raw ticker poll responses from the exchange, stored as one JSON array per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    inline,
    regexp_extract,
    timestamp_millis,
)
from pyspark.sql.types import ArrayType

from tickloom import schemas
from tickloom.functions.parsing import parse_integer, parse_ms

# Maps the sixteen JSON keys of a ticker object to column names.
TICKER_FIELD_MAPPING = {
    "symbol": "symbol",
    "priceChange": "price_change",
    "priceChangePercent": "price_change_percent",
    "weightedAvgPrice": "weighted_avg_price",
    "lastPrice": "last_price",
    "lastQty": "last_qty",
    "openPrice": "open_price",
    "highPrice": "high_price",
    "lowPrice": "low_price",
    "volume": "volume",
    "quoteVolume": "quote_volume",
    "openTime": "open_time",
    "closeTime": "close_time",
    "firstId": "first_id",
    "lastId": "last_id",
    "count": "trade_count",
}


def read_ticker_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per ticker object. Unknown keys are ignored; a malformed file raises an error.

    The poll timestamp is parsed as epoch milliseconds from the file name, as in
    ``poll-1709596800000.json``, or the folder name, as in ``poll=1709596800000``. It falls back to
    the file's modification time.
    """
    raw_schema = ArrayType(
        schemas.schema(**dict.fromkeys(TICKER_FIELD_MAPPING, schemas.STRING))
    )
    path_time_ms = parse_ms(
        regexp_extract("_metadata.file_path", r".*/poll[-=]([0-9]+)", 1)
    )
    fetched_at = coalesce(
        timestamp_millis(path_time_ms), "_metadata.file_modification_time"
    )
    integer_cols = [
        field.name for field in schemas.TICKER_POLLS if field.dataType == schemas.LONG
    ]
    return (
        spark.read.text(path, wholetext=True)
        .select(fetched_at.alias("fetched_at"), "value")
        .select(
            "fetched_at", inline(from_json("value", raw_schema, {"mode": "FAILFAST"}))
        )
        .withColumnsRenamed(TICKER_FIELD_MAPPING)
        .withColumns({name: parse_integer(col(name)) for name in integer_cols})
    )
