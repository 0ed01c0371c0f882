"""Fuzz the decoders with corrupted synthetic payloads, using Python's JSON parser as the oracle."""

import json
import math
import random
import re

import pytest

from tests.samples import (
    make_book_event,
    make_dataframe,
    make_frames,
    trade_event,
    values,
)
from tickloom.functions.times import MAX_EPOCH_MS
from tickloom.operators.books import flatten_books
from tickloom.operators.trades import decode_trades
from tickloom.schemas import FRAMES

JSON_FRAGMENTS = [
    *'{}[]",:\\ \t\n-+.e0\x00\ufeff\xa0',
    "null",
    "[]",
    "{}",
    '"x"',
    ',"x":1',
    ',"x":{}',
]


def corrupt_text(rng, text):
    for _ in range(rng.randint(1, 2)):
        start = rng.choice([0, len(text), *rng.choices(range(len(text)), k=12)])
        end = start + rng.choice([0, 0, 1, 5])
        text = text[:start] + rng.choice(["", *JSON_FRAGMENTS]) + text[end:]
    return text


def parse_json_object(text):
    try:
        document = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def is_integer_in_range(value, min_value=-(2**63), max_value=2**63 - 1):
    is_digits = type(value) in (int, str) and re.fullmatch("-?[0-9]+", str(value))
    return bool(is_digits) and min_value <= int(value) <= max_value


def is_finite_number(value):
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    is_numeric = type(value) in (int, float, str) and re.fullmatch(
        number_pattern, str(value)
    )
    return bool(is_numeric) and math.isfinite(float(value))


def trade_reason(event):
    if not set("eEsapqflTm") <= set(event):
        return "missing_field"
    checks = [
        event["e"] == "aggTrade",
        isinstance(event["s"], str),
        isinstance(event["m"], bool),
    ]
    checks += [is_integer_in_range(event[key], 0, MAX_EPOCH_MS) for key in "ET"]
    checks += [is_integer_in_range(event[key]) for key in "afl"] + [
        is_finite_number(event[key]) for key in "pq"
    ]
    return None if all(checks) else "bad_value"


def book_reason(event):
    data = event.get("data")
    if not isinstance(data, dict) or not {"code", "tick_time", "bids", "asks"} <= set(
        data
    ):
        return "missing_field"
    sides = [data[side] for side in ("bids", "asks") if isinstance(data[side], list)]
    if any(len(side) < 5 for side in sides):
        return "short_book"
    levels = [level for side in sides for level in side[:5] if isinstance(level, dict)]
    checks = [
        isinstance(data["code"], str),
        is_integer_in_range(data["tick_time"], 0, MAX_EPOCH_MS),
    ]
    checks += [
        is_finite_number(level.get(key))
        for level in levels
        for key in ("price", "volume")
    ]
    return None if len(levels) == 10 and all(checks) else "bad_value"


@pytest.mark.parametrize(
    ("event", "decode", "reason_of"),
    [
        (trade_event(7), decode_trades, trade_reason),
        (make_book_event(), flatten_books, book_reason),
    ],
    ids=["trades", "books"],
)
def test_corrupted_payloads_get_expected_rejection_reason(
    spark, event, decode, reason_of
):
    rng = random.Random(12)
    payloads = sorted({corrupt_text(rng, json.dumps(event)) for _ in range(6_000)})
    results = values(
        decode(make_dataframe(spark, FRAMES, make_frames(*payloads))),
        "payload",
        "reason",
    )
    for text, reason in results:
        document = parse_json_object(text)
        assert reason == (
            "malformed" if document is None else reason_of(document)
        ), text
    assert len(results) == len(payloads)
    assert len({reason for _, reason in results}) >= 4
