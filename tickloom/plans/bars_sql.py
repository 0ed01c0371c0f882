"""DuckDB reference queries for the bar and indicator jobs."""

from tickloom.plans.fragments_sql import (
    BAR_PRICES,
    BAR_VOLUMES,
    FIRST_PRICE,
    HAS_VALID_PRICE_AND_QUANTITY,
    LAST_PRICE,
    TAKER_QUOTE_VOLUME,
    TAKER_VOLUME,
    UNSTORED_TRADES,
    DISTINCT_VALID_TRADES,
    WEEK_START,
    floor_timestamp,
)

_UNIT_MS = {"m": 60_000, "h": 3_600_000, "d": 86_400_000}
_GRID_MS = {
    name: int(name[:-1]) * _UNIT_MS[name[-1]]
    for name in "1m 3m 5m 15m 30m 1h 2h 4h 6h 8h 12h 1d 3d".split()
}
_BAR_STARTS_AND_LENGTHS = {
    **{
        n: (floor_timestamp("trade_time", ms), f"to_milliseconds({ms})")
        for n, ms in _GRID_MS.items()
    },
    "1w": ("date_trunc('week', trade_time)", "INTERVAL 7 DAY"),
    "1M": ("date_trunc('month', trade_time)", "INTERVAL 1 MONTH"),
}
_MINUTE = floor_timestamp("trade_time", 60_000)
_HOUR = floor_timestamp("trade_time", 3_600_000)

KLINE_BARS_SQL = f"WITH usable AS MATERIALIZED {DISTINCT_VALID_TRADES} " + " UNION ALL ".join(
    f"""SELECT symbol, '{name}' AS bar_interval,
               {start} AS bar_start, {start} + {length} AS bar_end,
               {BAR_PRICES}, {BAR_VOLUMES}, {TAKER_VOLUME}, {TAKER_QUOTE_VOLUME},
               min(first_trade_id) AS first_trade_id, max(last_trade_id) AS last_trade_id
        FROM usable GROUP BY 1, 2, 3, 4"""
    for name, (start, length) in _BAR_STARTS_AND_LENGTHS.items()
)

KLINE_GAP_FILL_SQL = f"""
WITH bars AS (SELECT symbol, {floor_timestamp("trade_time", 900_000)} AS traded_start, {BAR_PRICES},
                     sum(quantity) AS volume
              FROM {DISTINCT_VALID_TRADES} GROUP BY 1, 2),
grid AS (SELECT symbol, {WEEK_START} + to_minutes(15 * unnest(range(672))) AS bar_start
         FROM (SELECT DISTINCT symbol FROM bars)),
joined AS (SELECT bars.*, bar_start, traded_start < bar_start AS is_filled
           FROM grid ASOF JOIN bars ON grid.symbol = bars.symbol AND bar_start >= traded_start)
SELECT symbol, bar_start, if(is_filled, close, open) AS open, if(is_filled, close, high) AS high,
       if(is_filled, close, low) AS low, close, if(is_filled, 0, volume) AS volume, is_filled
FROM joined"""

KLINE_REFRESH_SQL = f"""
SELECT symbol, {_HOUR} AS bar_start, {BAR_PRICES}, {BAR_VOLUMES},
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM (SELECT *, false AS is_new FROM {DISTINCT_VALID_TRADES}
      UNION ALL SELECT *, true FROM {UNSTORED_TRADES} WHERE {HAS_VALID_PRICE_AND_QUANTITY})
GROUP BY 1, 2"""

REALIZED_VOLATILITY_SQL = f"""
WITH falls AS (
    SELECT *, trade_time::DATE AS trade_date,
           1 - price / max(price) OVER (PARTITION BY symbol, trade_time::DATE
                                        ORDER BY trade_time, agg_trade_id) AS fall
    FROM {DISTINCT_VALID_TRADES}),
bars AS (SELECT symbol, trade_date, {floor_timestamp("trade_time", 300_000)} AS bar,
                {LAST_PRICE} AS close,
                max(fall) AS fall
         FROM falls GROUP BY 1, 2, 3),
changes AS (SELECT *,
                   ln(close / lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY bar)) AS r
            FROM bars)
SELECT symbol, trade_date, count(*)::INT AS bar_count, sqrt(sum(r * r)) AS volatility,
       max(fall) AS max_drawdown
FROM changes GROUP BY 1, 2"""

PRICE_IMPACT_FIT_SQL = f"""
SELECT symbol, count(*) AS bar_count, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN min(y) < max(y) THEN pow(corr(y, x), 2) END AS r_squared
FROM (SELECT symbol, sum(if(is_buyer_maker, 0, quantity)) / sum(quantity) AS x,
             10000 * ln({LAST_PRICE} / {FIRST_PRICE}) AS y
      FROM {DISTINCT_VALID_TRADES} GROUP BY symbol, {floor_timestamp("trade_time", 300_000)} HAVING count(*) >= 2)
GROUP BY symbol HAVING count(*) >= 10 AND max(x) - min(x) > 1e-6"""

STREAM_KLINE_BARS_SQL = f"""
SELECT *, bar_start + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM agg_trades) AS is_closed
FROM (SELECT symbol, {_MINUTE} AS bar_start, {BAR_PRICES}, {BAR_VOLUMES}, {TAKER_VOLUME}
      FROM {DISTINCT_VALID_TRADES} WHERE event_time < {_MINUTE} + INTERVAL 2 MINUTE GROUP BY 1, 2)"""

STREAM_CLOSED_BARS_SQL = f"""
SELECT symbol, {_HOUR} AS bar_start, {_HOUR} + INTERVAL 1 HOUR AS bar_end, {BAR_PRICES},
       {BAR_VOLUMES}, {TAKER_VOLUME}, {TAKER_QUOTE_VOLUME}
FROM {DISTINCT_VALID_TRADES}
WHERE event_time < {_HOUR} + INTERVAL 5 HOUR
  AND {_HOUR} + INTERVAL 5 HOUR <= (SELECT max(event_time) FROM agg_trades)
GROUP BY 1, 2, 3"""
