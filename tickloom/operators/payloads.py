"""Extract typed fields from a JSON ``payload`` column, parsing each payload once.

Keys are case-sensitive, and a value that is missing, null or of the wrong type becomes null. The
operators work on any batch or streaming DataFrame with a ``payload`` column, whatever its source.
"""

import secrets
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    col,
    concat,
    exists,
    from_json,
    get,
    inline,
    lit,
    map_keys,
    schema_of_variant,
    struct,
    timestamp_millis,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tickloom.functions.parsing import parse_flag, parse_integer, parse_ms, parse_number
from tickloom.schemas import BOOLEAN, STRING, schema
from tickloom.sources.reuse import spread

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"

JSON_OBJECT_TYPE = "map<string, variant>"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# The envelope keys are random so that a payload cannot close or forge the envelope around it.
VALUES_KEY, END_KEY = (f"k{secrets.token_hex(6)}" for _ in range(2))

# Matches text that could be either a JSON string or a non-string value stringified by the parser.
AMBIGUOUS_TEXT_PATTERN = r'^(?:[\[{"]|(?:true|false|-?[0-9][0-9.eE+-]*+)\z)'


@dataclass(frozen=True)
class FieldType:
    """A value's raw schema (``shape``, with string leaves) and its conversion to the target type.

    ``convert`` also receives the value's path, in case it needs to check the ``json_type``.
    """

    convert: Callable[[Column, str], Column]
    shape: DataType = STRING


@dataclass(frozen=True)
class Field:
    """An output column and the dotted JSON path it is extracted from."""

    name: str
    path: str
    kind: FieldType


def _require_json_string(raw: Column, path: str) -> Column:
    # Use two branches rather than an OR, where Spark would evaluate both sides for every row.
    return when(~raw.rlike(AMBIGUOUS_TEXT_PATTERN), raw).when(
        json_type(path) == "STRING", raw
    )


def _require_json_integer(value: Column, path: str) -> Column:
    """Check the JSON type of rows read by the fallback parser, which renders 5.0 as 5."""
    is_integer_or_string = json_type(path).isin("BIGINT", "STRING")
    return when(
        when(col("_fast.misfit").isNull(), True).otherwise(is_integer_or_string), value
    )


TEXT = FieldType(_require_json_string)
NUMBER = FieldType(lambda raw, _: parse_number(raw))
INTEGER = FieldType(lambda raw, path: _require_json_integer(parse_integer(raw), path))
MILLISECONDS = FieldType(lambda raw, path: _require_json_integer(parse_ms(raw), path))
TIME = FieldType(
    lambda raw, path: timestamp_millis(_require_json_integer(parse_ms(raw), path))
)
BOOLEAN_FLAG = FieldType(lambda raw, _: parse_flag(raw))


def parse_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a column per field, plus ``is_object``: whether the payload is a single JSON object."""
    # Spark stops parsing after the first value, so append an end marker to detect trailing text.
    wrapped_payload = concat(
        lit(f'{{"{VALUES_KEY}":['), "payload", lit(f',{{"{END_KEY}":true}}]}}')
    )
    leaves = [(field.path.split("."), field.kind.shape) for field in fields]
    element_schema = _build_nested_schema([*leaves, ([END_KEY], BOOLEAN)])
    envelope_schema = schema(**{VALUES_KEY: ArrayType(element_schema)}, misfit=STRING)
    case_safe_schema = _with_case_safe_names(envelope_schema)

    # The fast parser fails on a schema mismatch; the slower fallback nulls only the affected value.
    fast_parse = from_json(wrapped_payload, envelope_schema, STRICT_JSON_OPTIONS).cast(
        case_safe_schema
    )
    fallback_parse = (
        try_parse_json(wrapped_payload).try_cast(envelope_schema).cast(case_safe_schema)
    )
    parsed = when(col("_fast.misfit").isNull(), col("_fast")).otherwise(fallback_parse)
    elements = col("_parsed")[VALUES_KEY]
    documents = (
        spread(df)
        .withColumn("_fast", fast_parse)
        .withColumn("_parsed", parsed)
        .withColumn("_document", when(get(elements, 1)[END_KEY], get(elements, 0)))
    )

    def get_raw_value(field: Field) -> Column:
        return col(
            ".".join(["_document", *map(_case_safe_name, field.path.split("."))])
        )

    # A higher-order function keeps this wide projection out of whole-stage code generation, where
    # it would become a single method too large for the JVM to compile.
    output_cols = {
        "is_object": exists(array("_document"), lambda doc: doc.isNotNull())
    } | {
        field.name: field.kind.convert(get_raw_value(field), field.path)
        for field in fields
    }
    # The generator blocks predicate pushdown, which would otherwise repeat the parse in filters.
    return documents.withColumns(output_cols).select(
        *df.columns, inline(array(struct(*output_cols)))
    )


def json_type(path: str) -> Column:
    """Return the type of the value at ``path``: ``VOID`` for a JSON null, null for a missing key.

    This parses the payload again, so use it only in branches that few rows reach.
    """
    return schema_of_variant(_get_variant_value(f"$.{path}", "variant"))


def all_non_null(fields: Iterable[Field]) -> Column:
    """Check that every field was parsed to a non-null value."""
    return reduce(and_, (col(field.name).isNotNull() for field in fields), lit(True))


def all_present(fields: Sequence[Field]) -> Column:
    """Check that the payload has every field's key. A key with a null value counts as present."""
    keys_by_parent: dict[str, list[str]] = {}
    for field in fields:
        parent, _, key = f"$.{field.path}".rpartition(".")
        keys_by_parent.setdefault(parent, []).append(key)
    missing_count = sum(
        array_size(
            array_except(
                lit(keys), map_keys(_get_variant_value(parent, JSON_OBJECT_TYPE))
            )
        )
        for parent, keys in keys_by_parent.items()
    )
    return when(all_non_null(fields), True).otherwise(missing_count.eqNullSafe(0))


def may_contain_any(*words: str) -> Column:
    """Return a cheap pre-parse filter, false only if no JSON string can equal one of ``words``."""
    return reduce(or_, (col("payload").contains(text) for text in (*words, "\\u00")))


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows without a rejection ``reason``."""
    return validated_df.filter(col("reason").isNull())


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return validated_df.filter(col("reason").isNotNull())


def clear_accepted_payloads(validated_df: DataFrame) -> DataFrame:
    """Set ``payload`` to null on accepted rows, which makes decoded rows far cheaper to cache."""
    return validated_df.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )


def _get_variant_value(json_path: str, target_type: str) -> Column:
    return try_variant_get(try_parse_json("payload"), json_path, target_type)


def _build_nested_schema(leaves: Sequence[tuple[list[str], DataType]]) -> DataType:
    if not leaves[0][0]:
        return leaves[0][1]
    children_by_key: dict[str, list] = {}
    for (key, *rest), leaf_type in leaves:
        children_by_key.setdefault(key, []).append((rest, leaf_type))
    return schema(
        **{
            key: _build_nested_schema(children)
            for key, children in children_by_key.items()
        }
    )


def _case_safe_name(key: str) -> str:
    """Escape uppercase letters: Spark ignores case in names, but the feed uses ``e`` and ``E``."""
    return "".join(f"^{letter}" if letter.isupper() else letter for letter in key)


def _with_case_safe_names(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_case_safe_names(data_type.elementType))
    if isinstance(data_type, StructType):
        return schema(
            **{
                _case_safe_name(f.name): _with_case_safe_names(f.dataType)
                for f in data_type
            }
        )
    return data_type
