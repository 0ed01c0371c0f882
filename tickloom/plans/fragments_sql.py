"""DuckDB SQL fragments shared by the reference queries.

The queries define each job's expected output. They favor clarity over scalability, using unbounded
windows and range joins. They share no logic with the Spark code and assume the UTC time zone.
"""

NOW = "TIMESTAMPTZ '2024-03-05 00:00:00+00'"
WEEK_START = "TIMESTAMPTZ '2024-02-27 00:00:00+00'"

TRADE_COLUMNS = (
    "event_type, event_time, symbol, agg_trade_id, price, quantity, first_trade_id, last_trade_id, "
    "trade_time, is_buyer_maker"
)
LEVEL_NAMES = [
    f"{side}_{measure}{level}"
    for measure in ("price", "size")
    for side in ("bid", "ask")
    for level in range(1, 6)
]
LEVELS = ", ".join(LEVEL_NAMES)
BOOK_CONTENT = f"book_date, date_time_str, long_timestamp, symbol, {LEVELS}"


def to_epoch_ms(timestamp: str) -> str:
    """Convert a timestamp to integer epoch milliseconds."""
    return f"(epoch_us({timestamp}) // 1000)"


def from_epoch_ms(ms: str) -> str:
    """Convert epoch milliseconds to a timestamp."""
    return f"make_timestamptz(({ms})::BIGINT * 1000)"


def floor_timestamp(timestamp: str, interval_ms: int) -> str:
    """Truncate a timestamp to the start of its epoch-aligned interval."""
    return from_epoch_ms(f"{to_epoch_ms(timestamp)} // {interval_ms} * {interval_ms}")


def format_epoch_ms(ms: str, pattern: str, offset_hours: int = 0) -> str:
    """Format epoch milliseconds as a string, or null outside the years 1970 to 9999."""
    local_time = f"make_timestamp(({ms} + {offset_hours * 3_600_000}) * 1000)"
    return f"CASE WHEN {ms} BETWEEN 0 AND 253402300799999 THEN strftime({local_time}, '{pattern}') END"


def to_finite_double(expr: str) -> str:
    """Parse a string as a double, or null if it is not a finite number."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST({expr} AS DOUBLE)"
    is_numeric = f"regexp_full_match({expr}, '{pattern}')"
    return f"CASE WHEN {is_numeric} AND isfinite({value}) THEN {value} END"


def to_fixed_point(value: str) -> str:
    """Round a double to 8 decimal places and convert it to an integer in units of 1e-8."""
    return f"(({value})::VARCHAR::DECIMAL(28, 8) * 100000000::DECIMAL(9, 0))::HUGEINT"


def has(*paths: str) -> str:
    """Build a predicate that checks that all given JSON paths exist in ``doc``."""
    return " AND ".join(f"json_type(doc, '$.{path}') IS NOT NULL" for path in paths)


def json_raw_text(path: str) -> str:
    """Extract a JSON value of any type from ``doc`` as text."""
    return f"json_extract_string(doc, '$.{path}')"


def text(path: str) -> str:
    """Extract a JSON string from ``doc``, or null if the value has another type."""
    return f"CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN {json_raw_text(path)} END"


def number(path: str) -> str:
    """Extract a quoted or unquoted number from ``doc``."""
    return to_finite_double(json_raw_text(path))


def integer(path: str) -> str:
    """Extract a quoted or unquoted 64-bit integer from ``doc``."""
    is_integer = f"regexp_full_match({json_raw_text(path)}, '-?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({json_raw_text(path)} AS BIGINT) END"


def json_epoch_ms(path: str) -> str:
    """Extract epoch milliseconds from ``doc``, or null if out of range."""
    return f"CASE WHEN {integer(path)} BETWEEN 0 AND 253402300799999 THEN {integer(path)} END"


def time(path: str) -> str:
    """Extract epoch milliseconds from ``doc`` as a timestamp."""
    return from_epoch_ms(json_epoch_ms(path))


def flag(path: str) -> str:
    """Extract a quoted or unquoted boolean from ``doc``."""
    return (
        f"CASE {json_raw_text(path)} WHEN 'true' THEN true WHEN 'false' THEN false END"
    )


def documents(table: str) -> str:
    """Add a ``doc`` column: the payload if it is a single JSON object, otherwise null."""
    doc = "CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END"
    return f"(SELECT *, {doc} AS doc FROM {table})"


def events_of_type(event_type: str) -> str:
    """Filter the futures frames by event type."""
    return f"(SELECT * FROM {documents('futures_frames')} WHERE {text('e')} = '{event_type}')"


def read_trades(table: str) -> str:
    """Parse a table's payloads into the ten trade columns and an ``is_valid`` flag."""
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in TRADE_COLUMNS.split(", ")
    )
    return f"""(
        SELECT *, coalesce(event_type = 'aggTrade' AND {is_complete}, false) AS is_valid
        FROM (SELECT *, {text("e")} AS event_type, {time("E")} AS event_time, {text("s")} AS symbol,
                     {integer("a")} AS agg_trade_id, {number("p")} AS price,
                     {number("q")} AS quantity, {integer("f")} AS first_trade_id,
                     {integer("l")} AS last_trade_id, {time("T")} AS trade_time,
                     {flag("m")} AS is_buyer_maker
              FROM {documents(table)}))"""


def read_books(table: str) -> str:
    """Parse a table's payloads into the flattened book columns and an ``is_valid`` flag."""
    level_exprs = ", ".join(
        f"{number(f'data.{side}s[{index}].{key}')} AS {side}_{measure}{index + 1}"
        for measure, key in (("price", "price"), ("size", "volume"))
        for side in ("bid", "ask")
        for index in range(5)
    )
    required_columns = ("symbol", "long_timestamp", *LEVEL_NAMES)
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    return f"""(
        SELECT *, {format_epoch_ms("long_timestamp", "%Y-%m-%d")} AS book_date,
               {format_epoch_ms("long_timestamp", "%Y-%m-%d %H:%M:%S.%g")} AS date_time_str,
               {is_complete} AS is_valid
        FROM (SELECT *, {text("data.code")} AS symbol,
                     {json_epoch_ms("data.tick_time")} AS long_timestamp, {level_exprs}
              FROM {documents(table)}))"""


def join_stock_names(table: str) -> str:
    """Left join ``stock_name`` onto a table by symbol, defaulting to 'Unknown'."""
    return f"""(SELECT b.*, coalesce(stock_name, 'Unknown') AS stock_name
                FROM {table} b LEFT JOIN stock_names USING (symbol))"""


TRADE_ENTRIES = "(SELECT * FROM stream_log WHERE stream_name = 'trades')"
STOCK_ENTRIES = "(SELECT * FROM stream_log WHERE stream_name = 'cn_stock')"

IS_DATA_FRAME = f"""({has("cmd_id")} AND NOT (
    json_type(doc, '$.cmd_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND TRY_CAST({json_raw_text("cmd_id")} AS DOUBLE) IN (22003, 20003)))"""

HAS_VALID_PRICE_AND_QUANTITY = (
    "isfinite(price) AND isfinite(quantity) AND price > 0 AND quantity > 0"
)
DISTINCT_VALID_TRADES = (
    f"(SELECT DISTINCT * FROM agg_trades WHERE {HAS_VALID_PRICE_AND_QUANTITY})"
)

UNSTORED_TRADES = f"""(
    SELECT {TRADE_COLUMNS} FROM {read_trades(TRADE_ENTRIES)}
    ANTI JOIN agg_trades USING (symbol, agg_trade_id) WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY id_ms, id_seq) = 1)"""

FIRST_PRICE = "first(price ORDER BY trade_time, agg_trade_id)"
LAST_PRICE = "last(price ORDER BY trade_time, agg_trade_id)"
BAR_PRICES = f"{FIRST_PRICE} AS open, max(price) AS high, min(price) AS low, {LAST_PRICE} AS close"
BAR_VOLUMES = """sum(quantity) AS volume, sum(price * quantity) AS quote_volume,
    sum(last_trade_id - first_trade_id + 1)::BIGINT AS trade_count"""
TAKER_VOLUME = "sum(if(is_buyer_maker, 0, quantity)) AS taker_buy_volume"
TAKER_QUOTE_VOLUME = (
    "sum(if(is_buyer_maker, 0, price * quantity)) AS taker_buy_quote_volume"
)
