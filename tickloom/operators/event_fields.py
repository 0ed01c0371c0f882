"""The futures feed's wire format: event type tags and their JSON key-to-column mappings."""

from pyspark.sql.types import ArrayType

from tickloom.operators.payloads import (
    BOOLEAN_FLAG,
    INTEGER,
    NUMBER,
    TEXT,
    TIME,
    Field,
    FieldType,
)
from tickloom.schemas import STRING

TRADE = "aggTrade"
MARK_PRICE = "markPriceUpdate"
KLINE = "kline"
DEPTH = "depthUpdate"
BOOK_TICKER = "bookTicker"
CONTINUOUS_KLINE = "continuous_kline"
MINI_TICKER = "24hrMiniTicker"
TICKER = "24hrTicker"
LIQUIDATION = "liquidationOrder"
COMPOSITE_INDEX = "compositeIndex"

# An array of [price, quantity] changes. It can be large, so values stay strings until needed.
LEVEL_CHANGES = FieldType(lambda raw, _: raw, ArrayType(ArrayType(STRING)))

EVENT_TYPE = Field("event_type", "e", TEXT)
EVENT_TIME = Field("event_time", "E", TIME)
SYMBOL = Field("symbol", "s", TEXT)

EVENT_FIELDS = {
    TRADE: (
        EVENT_TIME,
        SYMBOL,
        Field("agg_trade_id", "a", INTEGER),
        Field("price", "p", NUMBER),
        Field("quantity", "q", NUMBER),
        Field("first_trade_id", "f", INTEGER),
        Field("last_trade_id", "l", INTEGER),
        Field("trade_time", "T", TIME),
        Field("is_buyer_maker", "m", BOOLEAN_FLAG),
    ),
    MARK_PRICE: (
        EVENT_TIME,
        SYMBOL,
        Field("mark_price", "p", NUMBER),
        Field("settlement_price", "i", NUMBER),
        Field("funding_rate", "r", NUMBER),
        Field("next_funding_time", "T", TIME),
    ),
    KLINE: (
        EVENT_TIME,
        SYMBOL,
        Field("bar_start", "k.t", TIME),
        Field("bar_end", "k.T", TIME),
        Field("bar_symbol", "k.s", TEXT),
        Field("bar_interval", "k.i", TEXT),
        Field("first_trade_id", "k.f", INTEGER),
        Field("last_trade_id", "k.L", INTEGER),
        Field("open", "k.o", NUMBER),
        Field("close", "k.c", NUMBER),
        Field("high", "k.h", NUMBER),
        Field("low", "k.l", NUMBER),
        Field("volume", "k.v", NUMBER),
        Field("trade_count", "k.n", INTEGER),
        Field("is_closed", "k.x", BOOLEAN_FLAG),
        Field("quote_volume", "k.q", NUMBER),
        Field("taker_buy_volume", "k.V", NUMBER),
        Field("taker_buy_quote_volume", "k.Q", NUMBER),
    ),
    DEPTH: (
        EVENT_TIME,
        SYMBOL,
        Field("first_update_id", "U", INTEGER),
        Field("last_update_id", "u", INTEGER),
        Field("previous_update_id", "pu", INTEGER),
        Field("bids", "b", LEVEL_CHANGES),
        Field("asks", "a", LEVEL_CHANGES),
    ),
    BOOK_TICKER: (
        Field("update_id", "u", INTEGER),
        SYMBOL,
        Field("bid_price", "b", NUMBER),
        Field("bid_size", "B", NUMBER),
        Field("ask_price", "a", NUMBER),
        Field("ask_size", "A", NUMBER),
    ),
    CONTINUOUS_KLINE: (
        EVENT_TIME,
        Field("pair", "ps", TEXT),
        Field("contract_type", "ct", TEXT),
        Field("bar_start", "k.t", TIME),
        Field("bar_end", "k.T", TIME),
        Field("bar_interval", "k.i", TEXT),
        Field("open", "k.o", NUMBER),
        Field("close", "k.c", NUMBER),
        Field("high", "k.h", NUMBER),
        Field("low", "k.l", NUMBER),
        Field("volume", "k.v", NUMBER),
        Field("quote_volume", "k.q", NUMBER),
    ),
    MINI_TICKER: (
        EVENT_TIME,
        SYMBOL,
        Field("close", "c", NUMBER),
        Field("open", "o", NUMBER),
        Field("high", "h", NUMBER),
        Field("low", "l", NUMBER),
        Field("volume", "v", NUMBER),
        Field("quote_volume", "q", NUMBER),
    ),
    TICKER: (
        EVENT_TIME,
        SYMBOL,
        Field("price_change", "p", NUMBER),
        Field("price_change_percent", "P", NUMBER),
        Field("weighted_avg_price", "w", NUMBER),
        Field("last_price", "c", NUMBER),
        Field("last_qty", "Q", NUMBER),
        Field("open_price", "o", NUMBER),
        Field("high_price", "h", NUMBER),
        Field("low_price", "l", NUMBER),
        Field("volume", "v", NUMBER),
        Field("quote_volume", "q", NUMBER),
        Field("open_time", "O", TIME),
        Field("close_time", "C", TIME),
        Field("first_id", "F", INTEGER),
        Field("last_id", "L", INTEGER),
        Field("trade_count", "n", INTEGER),
    ),
    LIQUIDATION: (
        EVENT_TIME,
        Field("symbol", "o.s", TEXT),
        Field("price", "o.p", NUMBER),
        Field("quantity", "o.q", NUMBER),
        Field("side", "o.S", TEXT),
        Field("order_type", "o.o", TEXT),
        Field("liquidation_type", "o.f", TEXT),
        Field("trade_time", "o.T", TIME),
    ),
    COMPOSITE_INDEX: (EVENT_TIME, SYMBOL, Field("index_price", "p", NUMBER)),
}
