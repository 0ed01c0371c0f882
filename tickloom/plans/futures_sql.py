"""DuckDB reference queries for the futures feed analytics jobs."""

from tickloom.plans.events_sql import DECODE_KLINE_SQL
from tickloom.plans.fragments_sql import (
    events_of_type,
    flag,
    integer,
    number,
    to_finite_double,
    floor_timestamp,
    read_trades,
    text,
    time,
    to_fixed_point,
)

_TRADES = f"""(
    SELECT symbol, trade_time, price, quantity, last_trade_id - first_trade_id + 1 AS fills
    FROM {read_trades("futures_frames")} WHERE is_valid AND price > 0 AND quantity > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY frame_id) = 1)"""

_LIQUIDATIONS = f"""(
    SELECT * FROM (SELECT min(frame_id) AS frame_id, {text("o.s")} AS symbol, {text("o.S")} AS side,
                          {time("o.T")} AS liquidation_time, {number("o.p")} AS price,
                          {number("o.q")} AS quantity
                   FROM {events_of_type("liquidationOrder")} GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL)"""

KLINE_UPSERT_SQL = f"""
SELECT symbol, bar_interval, bar_start, event_time, open, high, low, close, volume, quote_volume,
       trade_count, is_closed
FROM ({DECODE_KLINE_SQL}) WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval, bar_start
                           ORDER BY is_closed DESC, event_time DESC, frame_id DESC) = 1"""

KLINE_RECONCILE_SQL = f"""
WITH bars AS (
    SELECT * FROM (SELECT frame_id, {text("s")} AS symbol, {time("k.t")} AS bar_start,
                          {integer("k.n")} AS exchange_trades, {number("k.v")} AS exchange_volume
                   FROM {events_of_type("kline")} WHERE {text("k.i")} = '1m' AND {flag("k.x")})
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_start ORDER BY frame_id DESC) = 1),
compared AS (
    SELECT bars.symbol, bar_start,
           exchange_trades, coalesce(sum(fills), 0)::BIGINT AS captured_trades,
           exchange_volume, coalesce(sum(quantity), 0) AS captured_volume
    FROM bars LEFT JOIN {_TRADES} t ON t.symbol = bars.symbol AND trade_time >= bar_start
                                   AND trade_time < bar_start + INTERVAL 1 MINUTE
    GROUP BY ALL)
SELECT *, ['short', 'complete', 'over'][2 + sign(captured_trades - exchange_trades)] AS status
FROM compared"""

DEPTH_SEQUENCE_BREAKS_SQL = f"""
WITH updates AS (
    SELECT * FROM (SELECT frame_id, {text("s")} AS symbol, {time("E")} AS event_time,
                          {integer("u")} AS last_update_id, {integer("pu")} AS previous_update_id
                   FROM {events_of_type("depthUpdate")})
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, last_update_id ORDER BY frame_id) = 1)
SELECT *, if(previous_update_id > expected_update_id, 'gap', 'overlap') AS kind
FROM (SELECT symbol, last_update_id, previous_update_id,
             lag(last_update_id) OVER (PARTITION BY symbol ORDER BY last_update_id)
                 AS expected_update_id,
             frame_id, event_time
      FROM updates)
WHERE previous_update_id <> expected_update_id"""

_CHANGES = " UNION ALL ".join(
    f"""SELECT * EXCLUDE (doc), '{side}' AS side,
               unnest(json_extract(doc, '$.{side[0]}[*]')) AS pair,
               generate_subscripts(json_extract(doc, '$.{side[0]}[*]'), 1) AS place FROM updates"""
    for side in ("bid", "ask")
)

DEPTH_BOOK_REBUILD_SQL = f"""
WITH updates AS (
    SELECT * FROM (SELECT frame_id, doc, {text("s")} AS symbol, {time("E")} AS sent,
                          {integer("u")} AS update_id
                   FROM {events_of_type("depthUpdate")})
    WHERE COLUMNS(*) IS NOT NULL),
changes AS (SELECT *, {to_finite_double("json_extract_string(pair, '$[0]')")} AS price,
                   {to_finite_double("json_extract_string(pair, '$[1]')")} AS quantity
            FROM ({_CHANGES})),
hours AS (SELECT DISTINCT symbol, {floor_timestamp("sent", 3_600_000)} AS hour_start FROM updates),
books AS (
    SELECT symbol, hour_start, side, price,
           last(quantity ORDER BY sent, update_id, frame_id, place) AS quantity
    FROM hours JOIN changes USING (symbol)
    WHERE sent < hour_start + INTERVAL 1 HOUR AND price > 0 AND quantity >= 0 GROUP BY ALL)
SELECT symbol, hour_start, side,
       (row_number() OVER (PARTITION BY symbol, hour_start, side
                           ORDER BY if(side = 'bid', -price, price)))::INT AS level,
       price, quantity
FROM books WHERE quantity > 0 QUALIFY level <= 5"""

TRADE_QUOTE_ASOF_SQL = f"""
WITH quotes AS (
    SELECT * FROM (SELECT frame_id, received_at, {text("s")} AS symbol, {number("b")} AS bid_price,
                          {number("a")} AS ask_price
                   FROM {events_of_type("bookTicker")})
    WHERE 0 < bid_price AND bid_price < ask_price)
SELECT t.frame_id, t.symbol, agg_trade_id, price,
       q.frame_id AS quote_frame_id, bid_price, ask_price,
       10000 * (ask_price - bid_price) / ((ask_price + bid_price) / 2) AS spread_bps,
       CASE WHEN price >= ask_price THEN 'ask' WHEN price <= bid_price THEN 'bid'
            WHEN q.frame_id IS NOT NULL THEN 'inside' END AS placement
FROM (SELECT * FROM {read_trades("futures_frames")} WHERE is_valid) t
LEFT JOIN quotes q ON q.symbol = t.symbol AND q.received_at >= t.received_at - INTERVAL 60 SECOND
                  AND (q.received_at, q.frame_id) < (t.received_at, t.frame_id)
QUALIFY row_number()
    OVER (PARTITION BY t.frame_id ORDER BY q.received_at DESC, q.frame_id DESC) = 1"""

FUNDING_HISTORY_SQL = f"""
WITH updates AS (
    SELECT * FROM (SELECT frame_id, {text("s")} AS symbol, {time("E")} AS sent,
                          {time("T")} AS funding_time, {number("p")} AS price, {number("r")} AS rate
                   FROM {events_of_type("markPriceUpdate")})
    WHERE COLUMNS(*) IS NOT NULL),
fundings AS (
    SELECT symbol, funding_time, last(rate ORDER BY sent, frame_id) AS funding_rate,
           last(price ORDER BY sent, frame_id) AS mark_price, max(sent) AS last_update_time,
           count(DISTINCT sent) AS update_count, min(rate) AS min_rate, max(rate) AS max_rate
    FROM updates WHERE sent < funding_time GROUP BY ALL)
SELECT *, (sum({to_fixed_point("funding_rate")}) OVER (PARTITION BY symbol ORDER BY funding_time))::DOUBLE
              / 1e8 AS cumulative_rate
FROM fundings"""

LIQUIDATION_IMPACT_SQL = f"""
WITH pairs AS (
    SELECT l.*, t.quantity AS traded, t.price * t.quantity AS value,
           trade_time < liquidation_time AS is_before
    FROM {_LIQUIDATIONS} l
    LEFT JOIN {_TRADES} t ON t.symbol = l.symbol
                         AND trade_time >= liquidation_time - INTERVAL 60 SECOND
                         AND trade_time < liquidation_time + INTERVAL 60 SECOND)
SELECT frame_id, symbol, side, liquidation_time, price, quantity,
       count(*) FILTER (is_before) AS trades_before,
       count(*) FILTER (NOT is_before) AS trades_after,
       coalesce(sum(traded) FILTER (is_before), 0) AS volume_before,
       coalesce(sum(traded) FILTER (NOT is_before), 0) AS volume_after,
       sum(value) FILTER (is_before) / sum(traded) FILTER (is_before) AS vwap_before,
       sum(value) FILTER (NOT is_before) / sum(traded) FILTER (NOT is_before) AS vwap_after
FROM pairs GROUP BY ALL"""

STREAM_LIQUIDATION_CASCADES_SQL = f"""
WITH marked AS (
    SELECT *, liquidation_time > INTERVAL 60 SECOND
                  + lag(liquidation_time) OVER (PARTITION BY symbol ORDER BY liquidation_time)
              AS opens
    FROM {_LIQUIDATIONS}),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY liquidation_time) AS run
    FROM marked)
SELECT symbol, min(liquidation_time) AS start_time, max(liquidation_time) AS end_time,
       count(*) AS order_count, count(*) FILTER (side = 'SELL') AS sell_count,
       sum(price * quantity) AS notional, min(price) AS low_price, max(price) AS high_price
FROM numbered GROUP BY symbol, run"""
