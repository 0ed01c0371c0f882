"""DuckDB reference queries for the trade jobs."""

from tickloom.plans.fragments_sql import (
    NOW,
    TRADE_COLUMNS,
    TRADE_ENTRIES,
    UNSTORED_TRADES,
    DISTINCT_VALID_TRADES,
    format_epoch_ms,
    to_epoch_ms,
    floor_timestamp,
    read_trades,
    to_fixed_point,
)

_WITH_HTTP_TIMES = f"""* REPLACE (
    {format_epoch_ms(to_epoch_ms("event_time"), "%a, %d %b %Y %H:%M:%S GMT")} AS event_time,
    {format_epoch_ms(to_epoch_ms("trade_time"), "%a, %d %b %Y %H:%M:%S GMT")} AS trade_time)"""


def _divide_half_even(dividend: str, divisor: str) -> str:
    quotient = f"(abs({dividend}) // ({divisor}))"
    remainder = f"(abs({dividend}) % ({divisor}))"
    round_up = f"(2 * {remainder} + {quotient} % 2 > {divisor})::INT"
    return f"(sign({dividend}) * ({quotient} + {round_up}))::DOUBLE"


TRADES_WRITE_SQL = "SELECT *, trade_time::DATE AS trade_date FROM agg_trades"

TRADE_MERGE_SQL = f"""
SELECT DISTINCT *, 'stored' AS origin FROM agg_trades
UNION ALL SELECT *, 'log' FROM {UNSTORED_TRADES}"""

STREAM_LATEST_TRADES_SQL = """
SELECT (row_number() OVER (PARTITION BY symbol ORDER BY trade_time DESC, agg_trade_id DESC))::INT
           AS position, *
FROM agg_trades QUALIFY position <= 100"""

LATEST_TRADES_SQL = (
    f"SELECT * FROM ({STREAM_LATEST_TRADES_SQL}) WHERE symbol = 'BTCUSDT'"
)

PAGINATE_SQL = f"""
SELECT *, 1 AS page, ceil(count(*) OVER () / 20)::INT AS total_pages
FROM ({LATEST_TRADES_SQL}) QUALIFY position <= 20"""

LATEST_TRADES_FROM_LOG_SQL = f"""
WITH newest AS (SELECT (row_number() OVER (ORDER BY id_ms DESC, id_seq DESC))::INT AS position, *
                FROM {TRADE_ENTRIES} QUALIFY position <= 100)
SELECT {_WITH_HTTP_TIMES}
FROM (SELECT position, id_ms, id_seq, {TRADE_COLUMNS}
      FROM {read_trades("newest")} WHERE is_valid)"""

FORMAT_TRADES_SQL = f"""
SELECT {_WITH_HTTP_TIMES}
FROM (SELECT id_ms, id_seq, {TRADE_COLUMNS} FROM {read_trades(TRADE_ENTRIES)} WHERE is_valid)"""

TRADE_DISPLAY_SQL = f"""
SELECT symbol, position, ceil(position / 20)::INT AS page,
       ceil(count(*) OVER (PARTITION BY symbol) / 20)::INT AS total_pages, event_type,
       {format_epoch_ms(to_epoch_ms("event_time"), "%m/%d, %H:%M:%S (UTC+8)", 8)} AS event_time, agg_trade_id,
       TRY_CAST(price::VARCHAR AS DECIMAL(38, 2))::VARCHAR AS price, quantity, first_trade_id,
       last_trade_id, {format_epoch_ms(to_epoch_ms("trade_time"), "%m/%d, %H:%M:%S (UTC+8)", 8)} AS trade_time,
       is_buyer_maker::VARCHAR AS is_buyer_maker
FROM ({STREAM_LATEST_TRADES_SQL})"""

TRADE_STATISTICS_SQL = f"""
WITH totals AS (
    SELECT asked AS symbol, interval_minutes, count(price) AS trade_count, min(price) AS low_price,
           max(price) AS high_price, sum({to_fixed_point("price")}) AS prices,
           coalesce(sum({to_fixed_point("quantity")}), 0) AS quantities
    FROM (SELECT asked, unnest([5, 1440]) AS interval_minutes
          FROM (SELECT DISTINCT upper(symbol) AS asked FROM agg_trades))
    LEFT JOIN agg_trades ON symbol = asked AND isfinite(price) AND isfinite(quantity)
                        AND trade_time >= {NOW} - to_minutes(interval_minutes)
    GROUP BY 1, 2)
SELECT symbol, interval_minutes,
       {_divide_half_even("prices", "nullif(trade_count, 0) * 1000000")} / 100 AS avg_price,
       {_divide_half_even("quantities", "10000")} / 10000 AS volume, trade_count, low_price, high_price
FROM totals"""

ROLLING_TRADE_STATISTICS_SQL = f"""
SELECT symbol, agg_trade_id, trade_time, avg(price) OVER span AS avg_price,
       sum(quantity) OVER span AS volume, count(*) OVER span AS trade_count,
       min(price) OVER span AS low_price, max(price) OVER span AS high_price
FROM {DISTINCT_VALID_TRADES}
WINDOW span AS (PARTITION BY symbol ORDER BY epoch_us(trade_time) RANGE 300000000 PRECEDING)"""

TRADE_ID_GAPS_SQL = """
SELECT symbol, lag(agg_trade_id) OVER ids + 1 AS first_missing_id,
       agg_trade_id - 1 AS last_missing_id,
       agg_trade_id - lag(agg_trade_id) OVER ids - 1 AS missing_count,
       lag(trade_time) OVER ids AS time_before, trade_time AS time_after
FROM agg_trades WINDOW ids AS (PARTITION BY symbol ORDER BY agg_trade_id)
QUALIFY missing_count > 0"""

PRICE_OUTLIERS_SQL = f"""
WITH timed AS (SELECT *, {floor_timestamp("trade_time", 60_000)} AS minute FROM {DISTINCT_VALID_TRADES}),
minutes AS (SELECT symbol, minute, count(*) AS minute_trades,
                   list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
            FROM timed GROUP BY ALL)
SELECT symbol, agg_trade_id, trade_time, price, median_price, price / median_price - 1 AS deviation,
       minute_trades
FROM timed JOIN minutes USING (symbol, minute)
WHERE minute_trades >= 3 AND abs(price - median_price) > 0.01::DOUBLE * median_price"""

BUSIEST_PRICE_LEVELS_SQL = f"""
SELECT symbol, price, sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY symbol) AS volume_share
FROM {DISTINCT_VALID_TRADES} GROUP BY symbol, price QUALIFY volume_share >= 0.005 - 1e-12"""

STREAM_TRADE_STATISTICS_SQL = f"""
SELECT symbol, {floor_timestamp("trade_time", 60_000)} + to_minutes(ahead) AS window_end,
       avg(price) AS avg_price, sum(quantity) AS volume, count(*) AS trade_count,
       min(price) AS low_price, max(price) AS high_price
FROM (SELECT *, unnest(range(1, 6)) AS ahead FROM agg_trades)
WHERE isfinite(price) AND isfinite(quantity) GROUP BY 1, 2"""
