"""DuckDB reference queries for the order book jobs."""

from tickloom.plans.fragments_sql import (
    BOOK_CONTENT,
    LEVEL_NAMES,
    LEVELS,
    STOCK_ENTRIES,
    format_epoch_ms,
    from_epoch_ms,
    join_stock_names,
    read_books,
)

_LEVELS_ASCENDING = ", ".join(f"{name} NULLS FIRST" for name in LEVEL_NAMES)
_LOGGED_BOOKS = f"(SELECT * FROM {read_books(STOCK_ENTRIES)} WHERE is_valid)"


def _is_finite_positive(column: str) -> str:
    return f"coalesce(isfinite({column}) AND {column} > 0, false)"


def _server_label(column: str) -> str:
    shard, replica = (f"string_split({column}, '-')[{index}]" for index in (-3, -2))
    return f"""CASE
        WHEN regexp_full_match({shard}, '[0-9]+') AND regexp_full_match({replica}, '[0-9]+')
        THEN 'shard' || if(ltrim({shard}, '0') = '1', 2, 1)
             || ', replica' || if(ltrim({replica}, '0') = '1', 2, 1)
        ELSE {column} END AS {column}"""


def _display_cell(side: str, level: int) -> str:
    price, size = (
        f"TRY_CAST({side}_{measure}{level}::VARCHAR AS DECIMAL(38, 20))::VARCHAR"
        for measure in ("price", "size")
    )
    cell_expr = (
        f"rtrim(rtrim({price}, '0'), '.') || '|' || rtrim(rtrim({size}, '0'), '.')"
    )
    return f"coalesce({cell_expr}, '-') AS {side}{level}"


_RELABELLED_COLUMNS = (
    f"* REPLACE ({_server_label('host_name')}, {_server_label('read_from')})"
)

BOOK_WRITE_SQL = "SELECT * EXCLUDE (read_from) FROM book_snapshots"

BOOK_COMPACTION_SQL = f"""
SELECT first(host_name ORDER BY read_from, host_name) AS host_name, {BOOK_CONTENT},
       min(read_from) AS read_from, count(*) AS copies
FROM book_snapshots GROUP BY {BOOK_CONTENT}"""

LATEST_BOOK_SQL = f"""
SELECT (row_number() OVER (ORDER BY date_time_str DESC, symbol,
                                    host_name, book_date, long_timestamp,
                                    {_LEVELS_ASCENDING}, read_from))::INT AS position, *
FROM book_snapshots QUALIFY position <= 100"""

ENRICH_SYMBOL_NAMES_SQL = f"SELECT * FROM {join_stock_names('book_snapshots')}"

SERVER_LABELS_SQL = f"SELECT {_RELABELLED_COLUMNS} FROM book_snapshots"

BOOK_REPORT_SQL = f"SELECT {_RELABELLED_COLUMNS} FROM {join_stock_names(f'({LATEST_BOOK_SQL})')} WHERE position <= 20"

STREAM_BOOK_PAGE_SQL = BOOK_REPORT_SQL

DATA_DISTRIBUTION_SQL = """
SELECT read_from AS server, count(*) AS row_count, min(book_date) AS min_date,
       max(book_date) AS max_date
FROM book_snapshots GROUP BY 1"""

JSON_RECORDS_EXPORT_SQL = f"""
SELECT * REPLACE ({", ".join(f"if(isfinite({n}), {n}, NULL) AS {n}" for n in LEVEL_NAMES)})
FROM {join_stock_names("book_snapshots")}"""

BOOK_DISPLAY_SQL = f"""
SELECT coalesce(nullif(stock_name, ''), '-') AS stock_name,
       coalesce(nullif(symbol, ''), '-') AS symbol,
       coalesce({format_epoch_ms("nullif(long_timestamp, 0)", "%m/%d/%Y, %H:%M:%S.%g", 8)}, 'N/A')
           AS shown_time,
       {", ".join(_display_cell("bid", level) for level in (5, 4, 3, 2, 1))},
       {", ".join(_display_cell("ask", level) for level in (1, 2, 3, 4, 5))},
       coalesce(nullif(read_from, ''), '-') AS read_from
FROM {join_stock_names("book_snapshots")}"""

_LADDER_LEVELS = " UNION ALL ".join(
    f"""SELECT snapshot, symbol, long_timestamp, '{side}' AS side, {level} AS level,
               {side}_price{level} AS price, {side}_size{level} AS size FROM numbered"""
    for side in ("ask", "bid")
    for level in range(1, 6)
)

BOOK_LADDER_SQL = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS snapshot, * FROM book_snapshots)
SELECT symbol, long_timestamp,
       (row_number() OVER (PARTITION BY snapshot ORDER BY if(side = 'ask', -level, level)))::INT
           AS position,
       side, level, price::VARCHAR::DECIMAL(18, 2)::DOUBLE AS price,
       TRY_CAST(size::VARCHAR AS DECIMAL(18, 0))::DOUBLE AS size
FROM ({_LADDER_LEVELS}) WHERE {_is_finite_positive("price")}"""

_IS_UNSORTED = " OR ".join(
    f"""({_is_finite_positive(f"{side}_price{level}")} AND {_is_finite_positive(f"{side}_price{level + 1}")}
         AND {side}_price{level} {violation_op} {side}_price{level + 1})"""
    for side, violation_op in (("bid", "<="), ("ask", ">="))
    for level in range(1, 5)
)

BOOK_QUALITY_AUDIT_SQL = f"""
WITH placed AS (
    SELECT *, (long_timestamp + 28800000) // 86400000 AS local_day,
           (long_timestamp + 28800000) % 86400000 // 60000 AS minute,
           CASE WHEN minute >= 570 AND minute < 690 THEN 'morning'
                WHEN minute >= 780 AND minute < 900 THEN 'afternoon' END AS session
    FROM book_snapshots),
stepped AS (
    SELECT *, {_is_finite_positive("bid_price1")} AND {_is_finite_positive("ask_price1")} AS two_sided,
           long_timestamp - lag(long_timestamp)
               OVER (PARTITION BY book_date, symbol, local_day, session ORDER BY long_timestamp)
               AS step
    FROM placed)
SELECT book_date, symbol, count(*) AS row_count,
       count(*) - count(DISTINCT long_timestamp) AS repeated_times,
       count(*) FILTER (({" AND ".join(f"isfinite({name})" for name in LEVEL_NAMES)}) IS NOT true)
           AS incomplete,
       count(*) FILTER (NOT two_sided) AS one_sided,
       count(*) FILTER (two_sided AND bid_price1 >= ask_price1) AS crossed,
       count(*) FILTER ({_IS_UNSORTED}) AS unsorted,
       count(*) FILTER (session IS NULL) AS off_session,
       max(step) FILTER (session IS NOT NULL) AS longest_gap_ms
FROM stepped GROUP BY 1, 2"""

_QUOTES = f"""(
    SELECT *, (bid_price1 + ask_price1) / 2 AS mid, ask_price1 - bid_price1 AS spread
    FROM book_snapshots
    WHERE long_timestamp BETWEEN 1 AND 253402300799999 AND {_is_finite_positive("bid_price1")}
      AND {_is_finite_positive("ask_price1")} AND bid_price1 < ask_price1)"""

BOOK_SPREAD_DAILY_SQL = f"""
WITH quotes AS (
    SELECT * FROM {_QUOTES} QUALIFY row_number()
        OVER (PARTITION BY symbol, long_timestamp ORDER BY bid_price1 DESC, ask_price1) = 1),
timed AS (
    SELECT *, least(lead(long_timestamp) OVER (PARTITION BY symbol ORDER BY long_timestamp)
                    - long_timestamp, 60000) AS held
    FROM quotes)
SELECT symbol, make_timestamp((long_timestamp + 28800000) * 1000)::DATE AS trading_date,
       count(*) AS quote_count, sum(held)::BIGINT AS held_ms,
       sum(spread * held) / sum(held) AS avg_spread,
       sum(10000 * spread / mid * held) / sum(held) AS avg_spread_bps, max(spread) AS max_spread
FROM timed GROUP BY 1, 2"""

BOOK_MINUTE_BARS_SQL = f"""
WITH quotes AS (
    SELECT *, bid_size1 / (bid_size1 + ask_size1) AS share FROM {_QUOTES}
    WHERE {_is_finite_positive("bid_size1")} AND {_is_finite_positive("ask_size1")}
    QUALIFY row_number() OVER (PARTITION BY symbol, long_timestamp
                               ORDER BY [bid_price1, ask_price1, bid_size1, ask_size1] DESC) = 1)
SELECT symbol, {from_epoch_ms("long_timestamp // 60000 * 60000")} AS bar_start,
       min_by(mid, long_timestamp) AS open, max(mid) AS high, min(mid) AS low,
       max_by(mid, long_timestamp) AS close, count(*) AS quote_count, avg(share) AS avg_bid_share,
       avg(share * ask_price1 + (1 - share) * bid_price1) AS avg_microprice
FROM quotes GROUP BY 1, 2"""

STREAM_LATEST_BOOK_SQL = f"""
SELECT symbol, stock_name, long_timestamp, id_ms, id_seq, {LEVELS} FROM {join_stock_names(_LOGGED_BOOKS)}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY [long_timestamp, id_ms, id_seq] DESC) = 1"""

STREAM_LATEST_VIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY date_time_str DESC, symbol, {LEVELS}))::INT AS position,
       {BOOK_CONTENT}
FROM {_LOGGED_BOOKS} QUALIFY position <= 20"""
