"""DuckDB reference queries for the subscription jobs."""

from tickloom.plans.fragments_sql import (
    IS_DATA_FRAME,
    documents,
    to_finite_double,
    text,
)

_CHANGES = """(SELECT * FROM subscription_changes
               WHERE symbol IS NOT NULL AND change_type IN ('subscribe', 'unsubscribe'))"""

ACTIVE_SUBSCRIPTIONS_SQL = f"""
SELECT symbol, if(depth_level >= 1, depth_level, 5) AS depth_level, change_id, changed_at
FROM {_CHANGES}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type = 'subscribe'"""

_ENTRIES = " UNION ALL ".join(
    f"""SELECT frame_id, '{side}' AS side, {text("data.code")} AS symbol,
               unnest(json_extract(doc, '$.data.{side}s[*]')) AS entry,
               generate_subscripts(json_extract(doc, '$.data.{side}s[*]'), 1)::INT AS level
        FROM {documents("stock_frames")} WHERE {IS_DATA_FRAME}"""
    for side in ("bid", "ask")
)

SUBSCRIBED_FEED_SQL = f"""
SELECT frame_id, side, level, symbol, {to_finite_double("json_extract_string(entry, '$.price')")} AS price,
       {to_finite_double("json_extract_string(entry, '$.volume')")} AS volume
FROM ({_ENTRIES}) JOIN ({ACTIVE_SUBSCRIPTIONS_SQL}) USING (symbol) WHERE level <= depth_level"""

SUBSCRIBED_FUTURES_FEED_SQL = f"""
SELECT * FROM (SELECT frame_id, received_at, payload, {text("e")} AS event_type,
                      if(event_type = 'liquidationOrder', {text("o.s")}, {text("s")}) AS symbol
               FROM {documents("futures_frames")})
WHERE event_type = 'liquidationOrder'
   OR (event_type IN ('aggTrade', 'markPriceUpdate') AND upper(symbol) = 'BTCUSDT')"""

SUBSCRIPTION_COVERAGE_SQL = f"""
WITH switches AS (
    SELECT * FROM {_CHANGES} QUALIFY change_type <> lag(change_type, 1, 'unsubscribe')
        OVER (PARTITION BY symbol ORDER BY changed_at, change_id)),
periods AS (
    SELECT symbol, change_id, changed_at AS valid_from,
           lead(changed_at) OVER (PARTITION BY symbol ORDER BY changed_at, change_id) AS valid_to
    FROM switches QUALIFY change_type = 'subscribe')
SELECT periods.*, count(long_timestamp) AS snapshot_count, min(long_timestamp) AS first_snapshot_ms,
       max(long_timestamp) AS last_snapshot_ms
FROM periods
LEFT JOIN book_snapshots b
    ON b.symbol = periods.symbol AND long_timestamp::HUGEINT * 1000 >= epoch_us(valid_from)
   AND coalesce(long_timestamp::HUGEINT * 1000 < epoch_us(valid_to), true)
GROUP BY ALL"""
