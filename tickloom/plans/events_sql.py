"""DuckDB reference queries for the routing and decoding jobs."""

from collections.abc import Callable

from tickloom.plans.fragments_sql import (
    documents,
    events_of_type,
    flag,
    has,
    integer,
    number,
    text,
    time,
)

KNOWN_TYPES = """('aggTrade', 'markPriceUpdate', 'kline', 'depthUpdate', 'bookTicker',
    'continuous_kline', '24hrMiniTicker', '24hrTicker', 'liquidationOrder', 'compositeIndex')"""


def _build_decode_query(
    event_type: str, leading_columns: str = "frame_id", **columns: tuple[Callable, str]
) -> str:
    select_list = ", ".join(
        f'{extract(path)} AS "{name}"' for name, (extract, path) in columns.items()
    )
    predicates = [
        f"{time(p)} IS NOT NULL" if extract is time else has(p)
        for extract, p in columns.values()
    ]
    return f"SELECT {leading_columns}, {select_list} FROM {events_of_type(event_type)} WHERE {' AND '.join(predicates)}"


FEED_SCAN_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, frame_id, received_at, if(doc IS NULL, 'malformed', NULL) AS reason
        FROM {documents(f"{feed}_frames")}"""
    for feed in ("futures", "stock")
)

ROUTE_EVENTS_SQL = f"""
SELECT frame_id,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN NOT {has("e")} THEN 'ignored'
            WHEN {text("e")} IN {KNOWN_TYPES} THEN {text("e")}
            ELSE 'other' END AS route
FROM {documents("futures_frames")}"""

DECODE_OTHER_EVENTS_SQL = f"""
SELECT frame_id, received_at, {text("e")} AS event_type, payload
FROM {documents("futures_frames")}
WHERE {has("e")} AND coalesce({text("e")}, '') NOT IN {KNOWN_TYPES}"""

DECODE_MARK_PRICE_SQL = _build_decode_query(
    "markPriceUpdate",
    event_time=(time, "E"),
    symbol=(text, "s"),
    mark_price=(number, "p"),
    settlement_price=(number, "i"),
    funding_rate=(number, "r"),
    next_funding_time=(time, "T"),
)

DECODE_KLINE_SQL = _build_decode_query(
    "kline",
    event_time=(time, "E"),
    symbol=(text, "s"),
    bar_start=(time, "k.t"),
    bar_end=(time, "k.T"),
    bar_symbol=(text, "k.s"),
    bar_interval=(text, "k.i"),
    first_trade_id=(integer, "k.f"),
    last_trade_id=(integer, "k.L"),
    open=(number, "k.o"),
    close=(number, "k.c"),
    high=(number, "k.h"),
    low=(number, "k.l"),
    volume=(number, "k.v"),
    trade_count=(integer, "k.n"),
    is_closed=(flag, "k.x"),
    quote_volume=(number, "k.q"),
    taker_buy_volume=(number, "k.V"),
    taker_buy_quote_volume=(number, "k.Q"),
)

_DEPTH_UPDATES = _build_decode_query(
    "depthUpdate",
    "frame_id, doc",
    event_time=(time, "E"),
    symbol=(text, "s"),
    first_update_id=(integer, "U"),
    last_update_id=(integer, "u"),
    previous_update_id=(integer, "pu"),
)

DECODE_DEPTH_SQL = f"WITH updates AS MATERIALIZED ({_DEPTH_UPDATES}) " + " UNION ALL ".join(
    f"""SELECT frame_id, '{side}' AS side, {index + 1} AS position, * EXCLUDE (frame_id, doc),
               {number(f"{side[0]}[{index}][0]")} AS price,
               {number(f"{side[0]}[{index}][1]")} AS quantity
        FROM updates WHERE {has("b", "a", f"{side[0]}[{index}]")}"""
    for side in ("bid", "ask")
    for index in range(5)
)

DECODE_BOOK_TICKER_SQL = _build_decode_query(
    "bookTicker",
    "frame_id, received_at",
    update_id=(integer, "u"),
    symbol=(text, "s"),
    bid_price=(number, "b"),
    bid_size=(number, "B"),
    ask_price=(number, "a"),
    ask_size=(number, "A"),
)

DECODE_CONTINUOUS_KLINE_SQL = _build_decode_query(
    "continuous_kline",
    event_time=(time, "E"),
    pair=(text, "ps"),
    contract_type=(text, "ct"),
    bar_start=(time, "k.t"),
    bar_end=(time, "k.T"),
    bar_interval=(text, "k.i"),
    open=(number, "k.o"),
    close=(number, "k.c"),
    high=(number, "k.h"),
    low=(number, "k.l"),
    volume=(number, "k.v"),
    quote_volume=(number, "k.q"),
)

DECODE_MINI_TICKER_SQL = _build_decode_query(
    "24hrMiniTicker",
    event_time=(time, "E"),
    symbol=(text, "s"),
    close=(number, "c"),
    open=(number, "o"),
    high=(number, "h"),
    low=(number, "l"),
    volume=(number, "v"),
    quote_volume=(number, "q"),
)

DECODE_TICKER_SQL = _build_decode_query(
    "24hrTicker",
    event_time=(time, "E"),
    symbol=(text, "s"),
    price_change=(number, "p"),
    price_change_percent=(number, "P"),
    weighted_avg_price=(number, "w"),
    last_price=(number, "c"),
    last_qty=(number, "Q"),
    open_price=(number, "o"),
    high_price=(number, "h"),
    low_price=(number, "l"),
    volume=(number, "v"),
    quote_volume=(number, "q"),
    open_time=(time, "O"),
    close_time=(time, "C"),
    first_id=(integer, "F"),
    last_id=(integer, "L"),
    trade_count=(integer, "n"),
)

DECODE_LIQUIDATION_SQL = _build_decode_query(
    "liquidationOrder",
    event_time=(time, "E"),
    symbol=(text, "o.s"),
    price=(number, "o.p"),
    quantity=(number, "o.q"),
    side=(text, "o.S"),
    order_type=(text, "o.o"),
    liquidation_type=(text, "o.f"),
    trade_time=(time, "o.T"),
)

DECODE_COMPOSITE_INDEX_SQL = _build_decode_query(
    "compositeIndex",
    event_time=(time, "E"),
    symbol=(text, "s"),
    index_price=(number, "p"),
)
