"""JSON serialization of rows and strict deserialization of message payloads.

A payload is valid only if it is exactly one UTF-8 JSON object. Within a valid payload, a type
mismatch nulls only the affected field, and duplicate keys resolve to the last value. Numbers read
as strings keep their original formatting, so the month ``2020.10`` does not become ``2020.1``.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    map_values,
    regexp_replace,
    size,
    struct,
    substring,
    to_json,
    transform,
    transform_values,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from delaylab.functions.columns import struct_flatten, struct_pack, with_computed_once
from delaylab.functions.text_numbers import try_parse_as

RECORD = "_record"
BAD_NUMBER = "_bad_number"
ENTRIES = "_entries"

_WRAPPER = "_frame"
_OBJECT = "_object"
_DECODED = "_decoded"
# Non-null when Spark continued past a parse error. The space avoids collisions with message keys.
_CORRUPT_RECORD = "parse fault"
_SENTINEL = "frame mark"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD,
}
_TEXT_MAP = MapType(StringType(), StringType())

# Regexes for JSON string and number literals.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
)


def json_encode(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Serialize each row to compact JSON in ``value``, keyed by column name and omitting nulls.

    The ``keep`` columns are passed through and excluded from the payload.
    """
    keep = list(keep)
    value = to_json(struct_pack(df, exclude=keep), {"ignoreNullFields": "true"})
    return df.select(*keep, value.alias("value"))


def json_decode(
    df: DataFrame, schema: StructType, column: str = "value", keep: Iterable[str] = ()
) -> DataFrame:
    """Parse each payload into a row with the ``keep`` columns followed by the ``schema`` fields.

    Keys must match exactly, and unknown keys are ignored. A malformed payload yields null fields.
    """
    return struct_flatten(with_record(df, schema, column), RECORD, keep)


def with_record(df: DataFrame, schema: StructType, column: str) -> DataFrame:
    """Add the typed ``RECORD`` struct (null for malformed payloads) and the ``BAD_NUMBER`` flag.

    The flag is set when an integer field holds anything other than null or an in-range integer.
    """
    text = _decode_utf8(column)
    parsed = col(_OBJECT)
    reformat_checks = [
        _may_be_reformatted(parsed[name])
        for name in _fields_of_type(schema, StringType)
    ]
    needs_reparse = parsed.isNotNull() & reduce(
        or_, reformat_checks, col(_WRAPPER)[_CORRUPT_RECORD].isNotNull()
    )
    valid_record = _record_with_flag(
        parsed.dropFields(f"`{_SENTINEL}`"), bad_number=lit(False)
    )
    decoded = when(needs_reparse, _reparse_record(text, parsed, schema)).otherwise(
        valid_record
    )
    parsed_df = _with_parsed_object(
        df, column, text, StructType([*schema, StructField(_SENTINEL, StringType())])
    )
    decoded_df = with_computed_once(parsed_df, _DECODED, decoded)
    return decoded_df.select("*", f"{_DECODED}.*").drop(_WRAPPER, _OBJECT, _DECODED)


def with_entries(df: DataFrame, column: str, marked: bool = False) -> DataFrame:
    """Filter to valid payloads and add ``ENTRIES``, a map of their top-level keys to values.

    Strings are unescaped and other values are compact JSON. With ``marked``, values use the format
    expected by :func:`json_type` instead. The map preserves the payload's key order and any
    duplicate keys.
    """
    text = _decode_utf8(column)
    parsed_df = _with_parsed_object(
        df, column, _mark_strings(text) if marked else text, _TEXT_MAP
    )
    valid_df = parsed_df.filter(
        col(_OBJECT).isNotNull() & col(_WRAPPER)[_CORRUPT_RECORD].isNull()
    )
    entries = col(_OBJECT)
    if not marked:
        tagged = from_json(_tag_numbers(text), _TEXT_MAP)
        raw_entries = transform_values(
            tagged, lambda _, value: _untag_numbers(value, text)
        )
        needs_reparse = exists(map_values(entries), _may_be_reformatted)
        entries = when(needs_reparse, raw_entries).otherwise(entries)
    return with_computed_once(valid_df, ENTRIES, entries).drop(_WRAPPER, _OBJECT)


def json_type(marked_value: Column) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    return (
        when(marked_value.isNull(), "null")
        .when(marked_value.startswith(" "), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _decode_utf8(column: str) -> Column:
    """Decode the payload to a string, returning null if it is not valid UTF-8."""
    return try_validate_utf8(col(column).cast("string"))


def _mark_strings(text: Column) -> Column:
    """Prefix each JSON object member's string value with a space.

    The space distinguishes the string ``"12"`` from the number ``12`` when both are read as text.
    It is inserted after each quote that follows a colon. If that is a closing quote, the space is
    insignificant whitespace between tokens.
    """
    return regexp_replace(text, r':\s*+"', "$0 ")


def _may_be_reformatted(value: Column) -> Column:
    """Check whether Spark may have reserialized this text from a number or a value containing one.

    A ten-character prefix is enough, as Spark writes at most seven digits before a decimal point.
    """
    return substring(value, 1, 10).rlike(r'\A(?:-?[0-9]++\.|0\z|"-?Infinity|[\[{])')


def _hash_tag(text: Column) -> Column:
    """Build a delimiter from the JSON text's hash so it does not collide with the content."""
    return concat(lit("<"), xxhash64(text).cast("string"), lit(">"))


def _tag_numbers(text: Column) -> Column:
    """Convert every number in the JSON text to a string delimited by tags."""
    tag = _hash_tag(text)
    replacement = concat(lit('$1"'), tag, lit("$2"), tag, lit('"'))
    return regexp_replace(text, lit(_NEXT_NUMBER_PATTERN), replacement)


def _untag_numbers(value: Column, text: Column) -> Column:
    """Restore the original number literals in a value parsed from the tagged form of ``text``."""
    tag = _hash_tag(text)
    pattern = concat(lit('"?'), tag, lit("([^<]*)"), tag, lit('"?'))
    return regexp_replace(value, pattern, lit("$1"))


def _fields_of_type(
    schema: StructType, type_class: type[DataType]
) -> dict[str, DataType]:
    return {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, type_class)
    }


def _with_parsed_object(
    df: DataFrame, column: str, text: Column, item_type: DataType
) -> DataFrame:
    """Add the parsed object (null unless the text is exactly one JSON object) and its wrapper.

    ``from_json`` ignores trailing content after the first value, so the text is parsed as the
    middle element of a three-element array. The outer elements are sentinels holding the payload's
    hash, which a payload that closes or reopens the wrapper cannot forge.
    """
    digest = xxhash64(column).cast("string")
    sentinel = concat(lit(f'{{"{_SENTINEL}":"'), digest, lit('"}'))
    wrapped_json = concat(
        lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    wrapper_schema = (
        StructType()
        .add("items", ArrayType(item_type))
        .add(_CORRUPT_RECORD, StringType())
    )
    parsed_df = with_computed_once(
        df, _WRAPPER, from_json(wrapped_json, wrapper_schema, _STRICT_JSON)
    )

    items = col(_WRAPPER)["items"]
    leading, item, trailing = (get(items, index) for index in range(3))
    is_intact = (
        (size(items) == 3)
        & (leading[_SENTINEL] == digest)
        & (trailing[_SENTINEL] == leading[_SENTINEL])
    )
    return with_computed_once(parsed_df, _OBJECT, when(is_intact, item))


def _record_with_flag(record: Column, bad_number: Column) -> Column:
    return struct(record.alias(RECORD), bad_number.alias(BAD_NUMBER))


def _reparse_record(text: Column, parsed: Column, schema: StructType) -> Column:
    """Reparse a record in the rare case of a parse error or a possibly reformatted number.

    Spark does not distinguish syntax errors from type mismatches, and retains an earlier value if
    the key is duplicated. The fields are therefore reparsed as strings, which can only fail on a
    syntax error.
    """
    integer_fields = _fields_of_type(schema, IntegralType)

    def build_record(tagged: Column) -> Column:
        raw_values = {name: _untag_numbers(tagged[name], text) for name in schema.names}
        numbers = {
            name: when(
                tagged[name].startswith(_hash_tag(text)),
                try_parse_as(raw_values[name], data_type),
            )
            for name, data_type in integer_fields.items()
        }
        values = {
            name: raw_values[name] for name in _fields_of_type(schema, StringType)
        } | numbers
        record = struct(
            *[values.get(name, parsed[name]).alias(name) for name in schema.names]
        )
        error_flags = [
            tagged[name].isNotNull() & number.isNull()
            for name, number in numbers.items()
        ]
        return _record_with_flag(
            when(tagged[_CORRUPT_RECORD].isNull(), record),
            reduce(or_, error_flags, lit(False)),
        )

    string_schema = StructType(
        [StructField(name, StringType()) for name in [*schema.names, _CORRUPT_RECORD]]
    )
    # A single-element array ensures one parse, however often ``build_record`` references the result.
    return transform(
        array(from_json(_tag_numbers(text), string_schema, _STRICT_JSON)), build_record
    )[0]
