"""Route and decode the mixed futures feed. None of these operators requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, upper, when

from tickloom.operators.event_fields import EVENT_FIELDS, EVENT_TYPE, TRADE
from tickloom.operators.payloads import (
    MALFORMED,
    MISSING_FIELD,
    TEXT,
    TIME,
    Field,
    all_present,
    all_non_null,
    may_contain_any,
    parse_fields,
)

IGNORED = "ignored"
OTHER = "other"
BAD_TIME = "bad_time"


def route_frames(frames: DataFrame) -> DataFrame:
    """Add ``route`` and ``event_type`` columns to each frame.

    The route is a known event type, ``other`` for an unknown one, ``ignored`` for an object
    without a type, or ``malformed``.
    """
    route = (
        when(col("event_type").isin(*EVENT_FIELDS), col("event_type"))
        .when(~col("is_object"), MALFORMED)
        .when(all_present([EVENT_TYPE]), OTHER)
        .otherwise(IGNORED)
    )
    return (
        parse_fields(frames, [EVENT_TYPE]).withColumn("route", route).drop("is_object")
    )


def decode_events(frames: DataFrame, event_type: str) -> DataFrame:
    """Decode the frames of one event type and set ``reason`` on rejected rows.

    A frame is rejected if it is missing a key or has an invalid timestamp. Other unparseable
    values become null, since the exchange intentionally leaves some of them empty.
    """
    fields = EVENT_FIELDS[event_type]
    return _parse_events_of_type(frames, event_type, fields).withColumn(
        "reason", _rejection_reason(fields)
    )


def decode_valid_events(
    frames: DataFrame,
    event_type: str,
    required: Sequence[str] | None = None,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Decode the frames of one event type, keeping rows whose ``required`` columns are non-null.

    All columns are required by default. Only the required and optional columns are decoded.
    """
    fields_by_name = {field.name: field for field in EVENT_FIELDS[event_type]}
    required_fields = [fields_by_name[name] for name in required or fields_by_name]
    events = _parse_events_of_type(
        frames,
        event_type,
        required_fields + [fields_by_name[name] for name in optional],
    )
    return events.filter(all_non_null(required_fields))


def screen_trade_frames(frames: DataFrame, symbols: Sequence[str] = ()) -> DataFrame:
    """Validate frames for the trades log and set ``reason`` on rejected rows.

    Trades must have all their keys and valid timestamps. Frames of other types are filtered out.
    If ``symbols`` is given (case-insensitive), trades of other symbols are filtered out too.
    """
    fields = EVENT_FIELDS[TRADE]
    reason = when(~col("is_object"), MALFORMED).otherwise(_rejection_reason(fields))
    is_selected = col("event_type") == TRADE
    if symbols:
        is_selected &= upper("symbol").isin([symbol.upper() for symbol in symbols])
    return (
        parse_fields(frames, [EVENT_TYPE, *fields])
        .filter(~col("is_object") | is_selected)
        .select(*frames.columns, reason.alias("reason"))
    )


def filter_subscribed_frames(frames: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Return the frames of the given channels, with their ``event_type`` and ``symbol``.

    Channels have the form ``symbol@event type``. The symbol is case-insensitive, and ``*`` matches
    all symbols.
    """
    symbols: dict[str, list[str]] = {}
    for channel in channels:
        symbol, _, event_type = channel.rpartition("@")
        if not symbol or event_type not in EVENT_FIELDS:
            raise ValueError(
                f"{channel} is not symbol@type for a type of {' '.join(EVENT_FIELDS)}"
            )
        symbols.setdefault(event_type, []).append(symbol.upper())

    fields = {EVENT_TYPE}
    symbol_expr = lit(None).cast("string")
    is_subscribed = lit(False)
    for event_type, symbol_names in symbols.items():
        path = next(
            field.path for field in EVENT_FIELDS[event_type] if field.kind is TEXT
        )
        fields.add(field := Field(f"symbol_{path.replace('.', '_')}", path, TEXT))
        matches_type = col("event_type") == event_type
        symbol_expr = when(matches_type, col(field.name)).otherwise(symbol_expr)
        is_subscribed |= matches_type & (
            lit("*" in symbol_names) | upper("symbol").isin(symbol_names)
        )
    parsed_df = parse_fields(frames.filter(may_contain_any(*symbols)), list(fields))
    return parsed_df.select(
        *frames.columns, "event_type", symbol_expr.alias("symbol")
    ).filter(is_subscribed)


def screen_any_frames(frames: DataFrame) -> DataFrame:
    """Return all frames, setting ``reason`` on those that are not a single JSON object."""
    reason = when(~col("is_object"), MALFORMED)
    return parse_fields(frames, [EVENT_TYPE]).select(
        *frames.columns, reason.alias("reason")
    )


def _parse_events_of_type(
    frames: DataFrame, event_type: str, fields: Sequence[Field]
) -> DataFrame:
    events = parse_fields(
        frames.filter(may_contain_any(event_type)), [EVENT_TYPE, *fields]
    )
    return events.filter(col("event_type") == event_type).drop("is_object")


def _rejection_reason(fields: Sequence[Field]) -> Column:
    time_fields = [field for field in fields if field.kind is TIME]
    return when(~all_present(fields), MISSING_FIELD).when(
        ~all_non_null(time_fields), BAD_TIME
    )
