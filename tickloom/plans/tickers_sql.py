"""DuckDB reference queries for the ticker and leaderboard jobs."""

from tickloom.plans.fragments_sql import (
    BAR_PRICES,
    BAR_VOLUMES,
    NOW,
    DISTINCT_VALID_TRADES,
    format_epoch_ms,
    to_epoch_ms,
    to_finite_double,
    floor_timestamp,
    to_fixed_point,
)

_AMOUNTS = f"""(SELECT DISTINCT *, TRY_CAST(trunc({to_finite_double("quote_volume")}) AS BIGINT) AS amt
                FROM ticker_polls)"""

_RANKED_TICKERS = f"""(
    SELECT *, (row_number() OVER (PARTITION BY fetched_at ORDER BY amt DESC, symbol))::INT AS rank
    FROM {_AMOUNTS} WHERE ends_with(symbol, 'USDT') AND amt IS NOT NULL QUALIFY rank <= 100)"""

_TYPED_COLUMNS = f"""symbol,
    {to_finite_double("last_price")} AS last_price, {to_finite_double("price_change_percent")} AS ret,
    {to_finite_double("weighted_avg_price")} AS vwap, {to_finite_double("open_price")} AS open,
    {to_finite_double("high_price")} AS high, {to_finite_double("low_price")} AS low, amt,
    {format_epoch_ms("open_time", "%Y-%m-%d %H:%M:%S")} AS open_time,
    {format_epoch_ms("close_time", "%Y-%m-%d %H:%M:%S")} AS close_time"""

_EXACT_AMOUNT = f"""
    TRY_CAST(sum({to_fixed_point("price")} * {to_fixed_point("quantity")}) // 10000000000000000 AS BIGINT)"""

_LAST_24H_STATS = f"""(
    SELECT *, {to_fixed_point("close")} - {to_fixed_point("open")} AS change, nullif({to_fixed_point("open")}, 0) AS base,
           (sign(change) * ((abs(change) * 200000 + base) // (2 * base)))::DOUBLE / 1000 AS percent
    FROM (SELECT symbol, {BAR_PRICES}, {BAR_VOLUMES}, {_EXACT_AMOUNT} AS amt,
                 last(quantity ORDER BY trade_time, agg_trade_id) AS last_qty,
                 min(first_trade_id) AS first_id, max(last_trade_id) AS last_id
          FROM {DISTINCT_VALID_TRADES}
          WHERE trade_time >= {NOW} - INTERVAL 24 HOUR AND trade_time < {NOW} GROUP BY symbol))"""


def _format_with_commas(column: str, decimals: int) -> str:
    decimal_expr = f"TRY_CAST(trim({column}) AS DECIMAL(38, {decimals}))"
    return f"""CASE WHEN {to_finite_double(column)} IS NOT NULL THEN
        if({decimal_expr} < 0, '-', '') || format('{{:,}}', trunc(abs({decimal_expr}))::HUGEINT)
        || right({decimal_expr}::VARCHAR, {decimals + 1}) END"""


TOP_TICKERS_SQL = f"SELECT fetched_at, rank, {_TYPED_COLUMNS} FROM {_RANKED_TICKERS}"

NORMALIZE_TICKERS_SQL = f"SELECT fetched_at, {_TYPED_COLUMNS} FROM {_AMOUNTS}"

FILTER_QUOTE_ASSET_SQL = f"{NORMALIZE_TICKERS_SQL} WHERE ends_with(symbol, 'USDT')"

TICKER_DISPLAY_SQL = f"""
SELECT fetched_at, rank, ceil(rank / 20)::INT AS page,
       ceil(count(*) OVER (PARTITION BY fetched_at) / 20)::INT AS total_pages, symbol,
       {_format_with_commas("last_price", 2)} AS last_price, {_format_with_commas("price_change_percent", 3)} AS ret,
       if({to_finite_double("price_change_percent")} >= 0, 'positive', 'negative') AS ret_class,
       {_format_with_commas("weighted_avg_price", 2)} AS vwap, {_format_with_commas("open_price", 2)} AS open,
       {_format_with_commas("high_price", 2)} AS high, {_format_with_commas("low_price", 2)} AS low,
       format('{{:,}}', amt) AS amt, {format_epoch_ms("open_time", "%m/%d, %H:%M:%S", 8)} AS open_time,
       {format_epoch_ms("close_time", "%m/%d, %H:%M:%S", 8)} AS close_time
FROM {_RANKED_TICKERS}"""

LEADERBOARD_MOVES_SQL = f"""
WITH polls AS (SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS earlier
               FROM (SELECT DISTINCT fetched_at FROM ticker_polls) QUALIFY earlier IS NOT NULL),
present AS (SELECT fetched_at, symbol, rank FROM {_RANKED_TICKERS} JOIN polls USING (fetched_at)),
past AS (SELECT polls.fetched_at, symbol, rank AS previous_rank
         FROM {_RANKED_TICKERS} board JOIN polls ON board.fetched_at = earlier)
SELECT *, CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
               WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down'
               ELSE 'same' END AS move
FROM present FULL JOIN past USING (fetched_at, symbol)"""

TICKER_24H_SQL = f"""
SELECT symbol, change::DOUBLE / 1e8 AS price_change, percent AS price_change_percent,
       quote_volume / volume AS weighted_avg_price, close AS last_price, last_qty,
       open AS open_price, high AS high_price, low AS low_price, volume, quote_volume,
       {to_epoch_ms(NOW)} - 86400000 AS open_time, {to_epoch_ms(NOW)} AS close_time, first_id, last_id,
       trade_count
FROM {_LAST_24H_STATS}"""

LEADERBOARD_FROM_TRADES_SQL = f"""
SELECT (row_number() OVER (ORDER BY amt DESC, symbol))::INT AS rank, symbol, close AS last_price,
       percent AS ret, quote_volume / volume AS vwap, open, high, low, amt,
       '2024-03-04 00:00:00' AS open_time, '2024-03-05 00:00:00' AS close_time
FROM {_LAST_24H_STATS} WHERE ends_with(symbol, 'USDT') AND amt IS NOT NULL QUALIFY rank <= 100"""

ROLLING_TICKER_24H_SQL = f"""
SELECT symbol, {floor_timestamp("trade_time", 3_600_000)} + to_hours(ahead) AS as_of, {BAR_PRICES},
       {BAR_VOLUMES}, sum(price * quantity) / sum(quantity) AS vwap
FROM (SELECT *, unnest(range(1, 25)) AS ahead FROM {DISTINCT_VALID_TRADES}) GROUP BY 1, 2"""

STREAM_LEADERBOARD_SQL = f"""
WITH counted AS (
    SELECT *, max({floor_timestamp("trade_time", 60_000)}) OVER () + INTERVAL 1 MINUTE AS window_end
    FROM {DISTINCT_VALID_TRADES} WHERE ends_with(symbol, 'USDT'))
SELECT (row_number() OVER (ORDER BY amt DESC, symbol))::INT AS rank, symbol, close AS last_price,
       open, high, low, amt, window_end
FROM (SELECT symbol, window_end, {BAR_PRICES}, {_EXACT_AMOUNT} AS amt
      FROM counted WHERE trade_time >= window_end - INTERVAL 24 HOUR GROUP BY 1, 2)
WHERE amt IS NOT NULL QUALIFY rank <= 100"""
