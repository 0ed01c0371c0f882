"""DuckDB reference queries for the ingest jobs."""

from tickloom.plans.fragments_sql import (
    BOOK_CONTENT,
    IS_DATA_FRAME,
    LEVELS,
    STOCK_ENTRIES,
    TRADE_COLUMNS,
    TRADE_ENTRIES,
    documents,
    events_of_type,
    has,
    to_epoch_ms,
    join_stock_names,
    read_books,
    read_trades,
    time,
)


def _build_new_entries_query(frames: str, condition: str, stream_name: str) -> str:
    return f"""
    WITH newest AS (SELECT id_ms AS last_ms, id_seq AS last_seq FROM stream_log
                    WHERE stream_name = '{stream_name}' ORDER BY id_ms DESC, id_seq DESC LIMIT 1),
    timed AS (SELECT *, greatest({to_epoch_ms("received_at")}, last_ms) AS id_ms
              FROM {frames} LEFT JOIN newest ON true WHERE {condition})
    SELECT frame_id, '{stream_name}' AS stream_name, id_ms,
           row_number() OVER (PARTITION BY id_ms ORDER BY received_at, frame_id)
               + if(id_ms = last_ms, last_seq, -1) AS id_seq,
           payload
    FROM timed"""


FUTURES_FEED_TO_LOG_SQL = _build_new_entries_query(
    events_of_type("aggTrade"),
    f"{has(*'sapqflm')} AND {time('E')} IS NOT NULL AND {time('T')} IS NOT NULL",
    "trades",
)

STOCK_FEED_TO_LOG_SQL = _build_new_entries_query(
    documents("stock_frames"), IS_DATA_FRAME, "cn_stock"
)

LOG_APPEND_SQL = _build_new_entries_query(
    documents("futures_frames"), "doc IS NOT NULL", "futures"
)

DROP_CONTROL_FRAMES_SQL = f"""
SELECT frame_id, received_at, payload FROM {documents("stock_frames")} WHERE {IS_DATA_FRAME}"""

DECODE_TRADES_SQL = f"""
SELECT id_ms, id_seq, {TRADE_COLUMNS} FROM {read_trades(TRADE_ENTRIES)} WHERE is_valid"""

FLATTEN_BOOK_SQL = f"""
SELECT id_ms, id_seq, {BOOK_CONTENT} FROM {read_books(STOCK_ENTRIES)} WHERE is_valid"""

TRADE_BACKFILL_SQL = f"""
SELECT {TRADE_COLUMNS}, trade_time::DATE AS trade_date
FROM {read_trades("futures_frames")} WHERE is_valid"""

STREAM_TRADE_INGEST_SQL = f"SELECT {TRADE_COLUMNS} FROM ({DECODE_TRADES_SQL})"

# Both book ingest jobs add the writer's host name to each row; these queries omit that column.
CAPTURED_BOOKS_SQL = f"""
SELECT {BOOK_CONTENT} FROM {read_books("stock_frames")} WHERE is_valid AND {IS_DATA_FRAME}"""

LOGGED_BOOKS_SQL = f"SELECT {BOOK_CONTENT} FROM ({FLATTEN_BOOK_SQL})"

_HAS_SHORT_SIDE = " OR ".join(
    f"(json_type(doc, '$.data.{side}') = 'ARRAY' AND json_array_length(doc, '$.data.{side}') < 5)"
    for side in ("bids", "asks")
)

STREAM_DEAD_LETTERS_SQL = f"""
SELECT stream_name, id_ms, id_seq,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN NOT ({has(*"eEsapqflTm")}) THEN 'missing_field'
            ELSE 'bad_value' END AS reason,
       payload
FROM {read_trades(TRADE_ENTRIES)} WHERE NOT is_valid
UNION ALL
SELECT stream_name, id_ms, id_seq,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN NOT ({has("data.code", "data.tick_time", "data.bids", "data.asks")})
                THEN 'missing_field'
            WHEN {_HAS_SHORT_SIDE} THEN 'short_book'
            ELSE 'bad_value' END,
       payload
FROM {read_books(STOCK_ENTRIES)} WHERE NOT is_valid"""

TRADE_INGEST_STRICT_BATCHES_SQL = f"""
SELECT (place - 1) // 100 + 1 AS batch_no, min_by(id, place) AS first_id,
       max_by(id, place) AS last_id, count(*) AS entry_count,
       count(*) FILTER (NOT is_valid) AS bad_count,
       min_by(id, place) FILTER (NOT is_valid) AS first_bad_id, bool_and(is_valid) AS stored
FROM (SELECT row_number() OVER (ORDER BY id_ms, id_seq) AS place, id_ms || '-' || id_seq AS id,
             is_valid
      FROM {read_trades(TRADE_ENTRIES)})
GROUP BY 1"""

TRADE_FEED_TO_REPORT_SQL = f"""
SELECT (row_number() OVER (PARTITION BY symbol
                           ORDER BY trade_time DESC, agg_trade_id DESC, {TRADE_COLUMNS}))::INT
           AS position,
       *, count(*) OVER (PARTITION BY symbol) AS symbol_rows
FROM (SELECT * FROM agg_trades UNION ALL SELECT {TRADE_COLUMNS} FROM ({TRADE_BACKFILL_SQL}))
QUALIFY position <= 100"""

BOOK_FEED_TO_REPORT_SQL = f"""
WITH books AS (SELECT {BOOK_CONTENT} FROM book_snapshots UNION ALL {CAPTURED_BOOKS_SQL})
SELECT (row_number() OVER (ORDER BY date_time_str DESC, symbol, book_date, long_timestamp,
                                    {LEVELS.replace(",", " NULLS FIRST,")} NULLS FIRST))::INT
           AS position,
       *, count(*) OVER () AS table_rows
FROM {join_stock_names("books")} QUALIFY position <= 20"""
