"""Tests for payload decoding. The malformed payloads are synthetic."""

import json

from tests.samples import (
    NOW_MS,
    at,
    make_book_event,
    make_dataframe,
    make_frames,
    collect_records,
    trade_event,
    values,
)
from tickloom.operators import books, events, trades
from tickloom.operators.depth import explode_level_changes
from tickloom.operators.event_fields import DEPTH, KLINE, MARK_PRICE
from tickloom.schemas import FRAMES


def make_frames_df(spark, *payloads):
    return make_dataframe(spark, FRAMES, make_frames(*payloads))


def collect_column(df, name):
    return [row[name] for row in collect_records(df.orderBy("frame_id"))]


def without_key(event, key):
    return {name: value for name, value in event.items() if name != key}


def test_payload_must_be_single_strict_json_object(spark):
    malformed = [
        None,
        "",
        "null",
        "7",
        "[{}]",
        '{"e":1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}}",
        "{'e':1}",
    ]
    malformed += ['{"e":NaN}', '{"e":01}', '{"e":1,}', '{"e":"a\nb"}', '{"e":1}/**/']
    assert set(
        collect_column(events.route_frames(make_frames_df(spark, *malformed)), "route")
    ) == {"malformed"}


def test_json_injection_cannot_escape_wrapper_array(spark):
    suffixes = [
        '],"x":[1',
        ',{}],"x":[1',
        '],"values":[{}',
        "]}",
        ',{"closed":true}]} ',
        ',{"x":[',
    ]
    frames_df = make_frames_df(
        spark, *[json.dumps(trade_event(1)) + suffix for suffix in suffixes]
    )
    assert set(collect_column(events.route_frames(frames_df), "route")) == {"malformed"}
    assert set(collect_column(trades.decode_trades(frames_df), "reason")) == {
        "malformed"
    }


def test_type_mismatch_does_not_affect_parsing_of_other_fields(spark):
    literals = [
        "5",
        '"5"',
        "5.0",
        "5e0",
        "50e-1",
        '"5.0"',
        "-0",
        "true",
        "9223372036854775808",
    ]
    updates = [
        f'{{"e":"depthUpdate","E":{n},"s":{n},"U":1,"u":{n},"pu":0,"b":[],"a":{asks}}}'
        for asks in ("[]", '"x"')
        for n in literals
    ]
    decoded_df = events.decode_events(make_frames_df(spark, *updates), DEPTH)
    assert (
        collect_column(decoded_df, "last_update_id")
        == [5, 5, None, None, None, None, 0, None, None] * 2
    )
    for name in ("event_time", "symbol", "reason"):
        assert (
            collect_column(decoded_df, name)[: len(literals)]
            == collect_column(decoded_df, name)[len(literals) :]
        )

    bids = [*make_book_event()["data"]["bids"], "junk"]
    flattened_df = books.flatten_books(
        make_frames_df(spark, make_book_event(bids=bids, tick_time=float(NOW_MS)))
    )
    assert collect_column(flattened_df, "reason") == ["bad_value"]


def test_routes_frames_by_event_type(spark):
    routes = {
        ' {"e" :\n"kline"} ': "kline",
        '{"\\u0065":"kl\\u0069ne"}': "kline",
        '{"e":"Kline"}': "other",
        '{"e":null}': "other",
        '{"e":["kline"]}': "other",
        '{"E":"kline"}': "ignored",
        '{"k":{"e":"kline"}}': "ignored",
    }
    assert collect_column(
        events.route_frames(make_frames_df(spark, *routes)), "route"
    ) == list(routes.values())


def test_trade_rejection_reasons(spark):
    cases = [
        (trade_event(1, a="1", p=10.5, m="false", extra={"p": "x"}), None),
        (trade_event(1, s="123"), None),
        (trade_event(1, s=123), "bad_value"),
        (trade_event(1, a=5.0), "bad_value"),
        (trade_event(1, p="abc"), "bad_value"),
        (trade_event(1, m=None), "bad_value"),
        (trade_event(1, T=NOW_MS * 1000), "bad_value"),
        (trade_event(1, e="kline"), "bad_value"),
        (without_key(trade_event(1, p="abc"), "q"), "missing_field"),
        (json.dumps(trade_event(1))[:-1], "malformed"),
    ]
    decoded_df = trades.decode_trades(
        make_frames_df(spark, *[payload for payload, _ in cases])
    )
    assert collect_column(decoded_df, "reason") == [reason for _, reason in cases]
    assert collect_column(decoded_df, "is_buyer_maker")[0] is False


def test_book_rejection_reasons_and_flattened_levels(spark):
    valid_bids = make_book_event()["data"]["bids"]
    cases = [
        (make_book_event(depth=6), None),
        (make_book_event(bids=[*valid_bids, "junk", [1]]), None),
        (make_book_event(depth=4, code=None), "short_book"),
        (make_book_event(bids=["junk", *valid_bids]), "bad_value"),
        (make_book_event(bids=json.dumps(valid_bids)), "bad_value"),
        (make_book_event(asks=None), "bad_value"),
        ({"data": without_key(make_book_event()["data"], "code")}, "missing_field"),
        ({"data": json.dumps(make_book_event()["data"])}, "missing_field"),
    ]
    flattened_df = books.flatten_books(
        make_frames_df(spark, *[payload for payload, _ in cases])
    )
    assert collect_column(flattened_df, "reason") == [reason for _, reason in cases]
    assert collect_column(flattened_df, "bid_price5")[:2] == [9.96, 9.96]
    assert collect_column(flattened_df, "bid_size2")[:2] == [101.0, 101.0]


def test_book_date_uses_given_time_zone(spark):
    frames_df = make_frames_df(spark, make_book_event(ms=1_704_124_800_000))
    assert collect_column(books.flatten_books(frames_df), "book_date") == ["2024-01-01"]
    assert collect_column(
        books.flatten_books(frames_df, "Asia/Shanghai"), "book_date"
    ) == ["2024-01-02"]


def test_only_numeric_control_commands_are_dropped(spark):
    commands = [
        {"cmd_id": value} for value in (22003, 20003, 22003.0, "22003", None, 1)
    ]
    filtered_df = books.screen_stock_frames(make_frames_df(spark, *commands, {}, "{"))
    expected = [(4, None), (5, None), (6, None), (8, "malformed")]
    assert values(filtered_df, "frame_id", "reason") == expected


def test_json_keys_map_to_columns_case_sensitively(spark):
    bar = dict(zip("tTfLochlvnqVQ", range(1, 14))) | {"s": "X", "i": "1m", "x": True}
    frames_df = make_frames_df(spark, {"e": "kline", "E": 0, "s": "X", "k": bar})
    [row] = collect_records(events.decode_events(frames_df, KLINE))
    assert (row["bar_start"], row["bar_end"]) == (at(1), at(2))
    assert (row["last_trade_id"], row["low"]) == (4, 8.0)
    assert (row["volume"], row["taker_buy_volume"]) == (9.0, 12.0)
    assert (row["quote_volume"], row["taker_buy_quote_volume"]) == (11.0, 13.0)


def test_unparseable_value_is_null_but_bad_timestamp_or_missing_key_is_rejected(spark):
    event = {
        "e": "markPriceUpdate",
        "E": 1,
        "s": "X",
        "p": "1",
        "i": None,
        "r": "",
        "T": 0,
    }
    frames_df = make_frames_df(
        spark, event, event | {"T": None}, without_key(event, "i")
    )
    decoded_df = events.decode_events(frames_df, MARK_PRICE)
    assert collect_column(decoded_df, "reason") == [None, "bad_time", "missing_field"]
    assert collect_column(decoded_df, "funding_rate")[0] is None


def test_malformed_depth_change_keeps_its_position(spark):
    changes = [["1", "2"], "junk", ["3"], *[["4", "0"]] * 4]
    update = {
        "e": "depthUpdate",
        "E": 1,
        "s": "X",
        "U": 1,
        "u": 2,
        "pu": 0,
        "b": changes,
        "a": 7,
    }
    exploded_df = explode_level_changes(
        events.decode_events(make_frames_df(spark, update), DEPTH), 5
    )
    assert values(exploded_df, "position", "price", "quantity") == [
        (1, 1.0, 2.0),
        (2, None, None),
        (3, 3.0, None),
        (4, 4.0, 0.0),
        (5, 4.0, 0.0),
    ]
