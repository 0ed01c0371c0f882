"""Generate a small market dataset with many ties, duplicates, boundary cases and invalid values.

All data is synthetic, including the corrupted payloads and password hashes.
"""

import copy
import json
import math
import random

from tests.samples import (
    NOW_MS,
    make_ack,
    append_table_files,
    at,
    book,
    make_book_event,
    entry,
    trade,
    trade_event,
)
from tickloom.functions.times import DAY_MS, HOUR_MS, MAX_EPOCH_MS, MINUTE_MS
from tickloom.schemas import LEVEL_COLUMNS, STRING, TICKER_POLLS

FILES_PER_TABLE = 3
MARKET_OPEN_MS = NOW_MS - DAY_MS + 90 * MINUTE_MS
CRYPTO_SYMBOLS = ["BTCUSDT"] * 4 + [
    "ETHUSDT",
    "btcusdt",
    "ETHUSDC",
    "星云USDT",
    "ETHUSDT_240329",
    "",
]
STOCK_SYMBOLS = ["740000.SH"] * 4 + ["750001.SZ", "750001.sz", " 750001.SZ", "123", ""]
SERVERS = ["x-0-1-0", "x-1-0-0", "1-01-z", "x-2-2-0", "spare-node-b", "loadbox", ""]
CHANGE_TYPES = ["subscribe"] * 4 + ["unsubscribe"] * 2 + ["Subscribe", None]
MALFORMED_VALUES = [
    None,
    "",
    "NaN",
    "1,204.5",
    " 7 ",
    "+7",
    "1d",
    "0x1p3",
    "1e999",
    "true",
    5.0,
    12,
    True,
]
MALFORMED_VALUES += [
    [],
    [1, 2],
    {"k": 1},
    -1,
    10**16,
    str(2**63),
    "1.5e1",
    ".5",
    0,
    MAX_EPOCH_MS,
]


def write_dirty_market_data(data_dir, seed=7):
    """Write all twelve input tables, each in random row order and split across several files."""
    rng = random.Random(seed)
    trades = _generate_trades(rng)
    log_entries = _generate_log_entries(rng)
    tables = {
        "agg_trades": trades,
        "book_snapshots": _generate_books(rng),
        "futures_frames": _generate_frames(
            rng, [_generate_futures_event(rng) for _ in range(1500)]
        ),
        "stock_frames": _generate_frames(
            rng, [_generate_stock_event(rng) for _ in range(300)]
        ),
        "stream_log": log_entries,
        "log_acks": _generate_acks(rng, log_entries),
        "ticker_polls": _generate_polls(rng),
        "stock_names": [
            {"symbol": symbol, "stock_name": name}
            for symbol, name in [
                ("740000.SH", "云岭酒业"),
                ("750001.SZ", None),
                ("123", ""),
            ]
        ],
        "subscription_changes": _generate_subscription_changes(rng),
        "app_users": [
            {"user_id": 10 * i, "username": name, "password_hash": "made-up"}
            for i, name in enumerate(["ana", "Ana ", "josé"])
        ],
        "signup_requests": _generate_user_requests(rng),
        "storage_files": _generate_file_records(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(FILES_PER_TABLE):
            append_table_files(data_dir, **{name: rows[part::FILES_PER_TABLE]})
    return str(data_dir)


def _random_boundary_time(rng, *anchors):
    """Return epoch milliseconds on or slightly off a 30-second boundary near a random anchor."""
    return (
        rng.choice(anchors)
        + 30_000 * rng.randint(-11, 11)
        + rng.choice([-1, 0, 0, 1, 777])
    )


def _generate_trades(rng):
    anchors = [NOW_MS - days * DAY_MS for days in (0, 0, 1, 4, 7, 40)] + [
        NOW_MS - 3 * HOUR_MS
    ]
    rows = []
    for symbol, trade_id in sorted(
        {(rng.choice(CRYPTO_SYMBOLS), rng.randint(1, 400)) for _ in range(800)}
    ):
        ms = _random_boundary_time(rng, *anchors) + rng.choice([0, 0, 0, 0.001, 0.75])
        price = rng.choice(
            [10.0, 10.005, 10.125, 10.015, 10.02, 10.7, 9.123456785, 0.000000004]
        )
        quantity = rng.choice([1.0, 0.1, 0.00005, 2.5, 1234.56789])
        if rng.random() < 0.1:
            invalid_value = rng.choice([0.0, -1.0, math.nan, math.inf])
            price, quantity = rng.choice(
                [(invalid_value, quantity), (price, invalid_value)]
            )
        event_time = at(
            ms + rng.choice([5, 5, 59_999, 60_000, 90_000, 120_000, HOUR_MS])
        )
        is_buyer_maker = rng.random() < 0.5
        overrides = {"event_time": event_time, "is_buyer_maker": is_buyer_maker}
        rows.append(trade(trade_id, ms, price, quantity, symbol, **overrides))
    # Quote volumes just below and above the 64-bit limit, and one that doubles would sum to 0.99.
    rows += [
        trade(1, NOW_MS - 5, price, 1e9, f"{price:.0f}USDT") for price in (9.2e9, 9.3e9)
    ]
    rows += [trade(i, NOW_MS - 5, 0.1, 1.0, "DIMEUSDT") for i in range(10)]
    return rows + rng.sample(rows, 40) + [rows[len(rows) // 3]] * 150


def _generate_books(rng):
    anchors = [
        MARKET_OPEN_MS + offset_ms
        for offset_ms in (0, 2 * HOUR_MS, -DAY_MS, 870 * MINUTE_MS)
    ]
    rows = []
    for _ in range(500):
        ms = 0 if rng.random() < 0.02 else _random_boundary_time(rng, *anchors)
        row = book(rng.choice(STOCK_SYMBOLS), ms)
        row |= {"host_name": rng.choice(SERVERS), "read_from": rng.choice(SERVERS)}
        row["bid_price1"] = rng.choice([10.0, 10.005, 10.01, 10.02, 10.03])
        row["bid_size1"] = rng.choice([0.5, 2.5, 300.0, 1.2e7])
        if rng.random() < 0.03:
            row["long_timestamp"] = rng.choice([-5, ms * 1_000])
        if rng.random() < 0.4:
            edge_values = [None, math.nan, math.inf, 0.0, -1.0, 0.00001, 1.005, 25e9]
            row[rng.choice(LEVEL_COLUMNS)] = rng.choice(edge_values)
        rows.append(row)
    replica_rows = [
        row | {"read_from": rng.choice(SERVERS)} for row in rng.sample(rows, 60)
    ]
    return rows + rng.sample(rows, 60) + replica_rows


def _generate_futures_event(rng):
    ms = _random_boundary_time(rng, NOW_MS + DAY_MS, NOW_MS + DAY_MS)
    symbol = rng.choice(CRYPTO_SYMBOLS[:6])

    def make_numeric_fields(keys):
        return {
            key: rng.choice(["1.5", "1.50", "2", 2.25, "3", "0.00000001"])
            for key in keys
        }

    def make_level_changes():
        prices = ["1.5", "1.50", *map(str, range(-1, 12))]
        quantities = ["0", "1", "2.5", "-1"]
        return [
            [rng.choice(prices), rng.choice(quantities)]
            for _ in range(rng.randint(0, 8))
        ]

    header = {"E": ms, "s": symbol}
    bar = {
        "t": ms - ms % 30_000,
        "T": ms,
        "s": symbol,
        "i": rng.choice(["1m", "1m", "1M"]),
    }
    bar |= make_numeric_fields("ochlvqVQ") | {
        "f": 1,
        "L": 2,
        "n": rng.randint(0, 8),
        "x": rng.random() < 0.6,
    }
    update_id = rng.randint(1, 60)
    depth = {"E": ms + HOUR_MS * rng.randint(0, 12)}
    depth |= {"U": 1, "u": update_id, "pu": update_id - rng.randint(1, 3)}
    order = {"s": symbol, "S": rng.choice(["BUY", "SELL"]), "o": "LIMIT", "f": "IOC"}
    order |= {
        "T": _random_boundary_time(rng, NOW_MS + DAY_MS, NOW_MS + 2 * DAY_MS),
        "p": "1.5",
    } | make_numeric_fields("q")
    daily_stats = {"O": ms - DAY_MS, "C": ms, "F": 1, "L": 9, "n": 9}
    agg_trade = trade_event(
        rng.randint(1, 200), ms, s=symbol, **make_numeric_fields("pq")
    )
    funding = {"T": NOW_MS + DAY_MS + 8 * HOUR_MS * rng.randint(0, 2)}
    return rng.choice(
        [agg_trade] * 4
        + [
            {"e": "bookTicker", "u": update_id, "s": symbol}
            | make_numeric_fields("bBaA")
        ]
        * 3
        + [
            {"e": "depthUpdate"}
            | header
            | depth
            | {"b": make_level_changes(), "a": make_level_changes()}
        ]
        * 3
        + [{"e": "kline"} | header | {"k": bar}] * 2
        + [
            {"e": "markPriceUpdate"} | header | make_numeric_fields("pir") | funding,
            {
                "e": "continuous_kline",
                "E": ms,
                "ps": symbol,
                "ct": "PERPETUAL",
                "k": bar,
            },
            {"e": "24hrMiniTicker"} | header | make_numeric_fields("cohlvq"),
            {"e": "24hrTicker"}
            | header
            | make_numeric_fields("pPwcQohlvq")
            | daily_stats,
            {"e": "liquidationOrder", "E": ms, "o": order},
            {"e": "compositeIndex"} | header | make_numeric_fields("p"),
            {"e": rng.choice(["AggTrade", "kline ", "", "other"])} | header,
        ]
    )


def _generate_stock_event(rng):
    event = make_book_event(
        rng.choice(STOCK_SYMBOLS),
        _random_boundary_time(rng, NOW_MS),
        rng.choice([0, 4, 5, 5, 5, 5, 7]),
    )
    return event | {
        "cmd_id": rng.choice([22999] * 6 + [22003, 20003, 22003.0, "22003", None])
    }


def _maybe_corrupt_payload(rng, event):
    """Serialize an event, sometimes dropping or replacing a value or malforming the JSON object."""
    event = copy.deepcopy(event)
    if rng.random() < 0.3:
        parent, key = event, rng.choice(list(event))
        while (
            isinstance(parent[key], (dict, list)) and parent[key] and rng.random() < 0.8
        ):
            parent = parent[key]
            key = rng.choice(
                list(parent) if isinstance(parent, dict) else range(len(parent))
            )
        if rng.random() < 0.25:
            del parent[key]
        else:
            parent[key] = rng.choice(MALFORMED_VALUES)
    text = json.dumps(
        event, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
    )
    malformed = [
        text[:-9],
        f"{text} x",
        text + text,
        f"[{text}]",
        text.replace('"', "'"),
        "",
        "null",
    ]
    escaped = text.replace("Trade", "Tr\\u0061de").replace("kline", "kl\\u0069ne")
    return (
        rng.choice(malformed)
        if rng.random() < 0.05
        else rng.choice([text, text, escaped])
    )


def _generate_frames(rng, events):
    return [
        {
            "frame_id": frame_id,
            "received_at": at(
                _random_boundary_time(rng, NOW_MS, NOW_MS + DAY_MS)
                + rng.choice([0, 0, 0.25])
            ),
            "payload": (
                None if frame_id % 97 == 0 else _maybe_corrupt_payload(rng, event)
            ),
        }
        for frame_id, event in enumerate(events + rng.sample(events, len(events) // 10))
    ]


def _generate_log_entries(rng):
    rows = []
    for id_ms, id_seq in sorted(
        {
            (_random_boundary_time(rng, NOW_MS), rng.choice([0, 9, 10]))
            for _ in range(900)
        }
    ):
        agg_trade = trade_event(
            rng.randint(300, 450),
            _random_boundary_time(rng, NOW_MS),
            s=rng.choice(CRYPTO_SYMBOLS),
        )
        rows.append(entry(id_ms, id_seq, _maybe_corrupt_payload(rng, agg_trade)))
        other_stream = rng.choice(["cn_stock", "cn_stock", "audit"])
        rows.append(
            entry(
                id_ms,
                id_seq,
                _maybe_corrupt_payload(rng, _generate_stock_event(rng)),
                other_stream,
            )
        )
    return rows


def _generate_acks(rng, log_entries):
    acked_entries = (
        rng.sample(log_entries, len(log_entries) * 9 // 10)
        + rng.sample(log_entries, 50)
        + [entry(NOW_MS, 77)]
    )
    delays = [None, -5, 0.5, 20, 60_000, 60_000.5, 60_001, 5 * MINUTE_MS]
    return [
        make_ack(e["id_ms"], e["id_seq"], rng.choice(delays), e["stream_name"])
        for e in acked_entries
    ]


def _generate_polls(rng):
    string_columns = [field.name for field in TICKER_POLLS if field.dataType == STRING]
    numeric_strings = [
        "12.9",
        "12.1",
        "1.005",
        "-0.0004",
        " 1234567.895 ",
        "1.2E+7",
        "0",
        "-3.5",
        "99",
    ]
    invalid_values = [None, "", "NaN", "n/a", "1,204.5", "1e19"]
    rows = []
    for poll in range(5):
        symbols = (
            [f"C{i}USDT" for i in rng.sample(range(150), 130)] if poll != 2 else []
        )
        for symbol in [*symbols, "ETHUSDC", "btcusdt"]:
            row = {
                name: rng.choice(numeric_strings * 5 + invalid_values)
                for name in string_columns
            }
            for name in ("open_time", "close_time"):
                row[name] = rng.choice([NOW_MS + 999, 0, -1, None])
            rows.append(
                row | {"fetched_at": at(NOW_MS - poll * HOUR_MS), "symbol": symbol}
            )
    return rows + rng.sample(rows, 30)


def _generate_subscription_changes(rng):
    return [
        {
            "change_id": change_id,
            "changed_at": at(
                _random_boundary_time(rng, MARKET_OPEN_MS) + rng.choice([0, 0, 0.5])
            ),
            "symbol": rng.choice([*STOCK_SYMBOLS, None]),
            "change_type": rng.choice(CHANGE_TYPES),
            "depth_level": rng.choice([None, -1, 0, 1, 6, 10]),
        }
        for change_id in range(150)
    ]


def _generate_user_requests(rng):
    names = [
        "ana",
        "Ana",
        "Ana ",
        "josé",
        "",
        None,
        "名" * 80,
        "名" * 81,
        "bo",
        "bo",
        "bo",
    ]
    hashes = [None, "h" * 121, "h" * 120, "made-up", ""]
    return [
        {
            "request_id": request_id,
            "username": rng.choice(names),
            "password_hash": rng.choice(hashes),
        }
        for request_id in range(1, 80)
    ]


def _generate_file_records(rng):
    return [
        {
            "file_name": f"part_{i // 2}",
            "server_name": SERVERS[i % 2],
            "database_name": rng.choice(["stocks", "Stocks", "futures"]),
            "table_name": f"table_{rng.randint(1, 12)}",
            "partition_id": "2024-03-01",
            "is_active": rng.random() < 0.5,
            "row_count": rng.randint(0, 9),
            "byte_count": rng.choice(
                [0, 1023, 1024, 1152, 1536, 2**20 - 1, 2**40, 2**60]
            ),
            "modified_at": at(NOW_MS - rng.randint(0, 3)),
        }
        for i in range(60)
    ]
