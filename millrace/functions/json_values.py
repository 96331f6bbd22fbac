"""Strict JSON parsing and serialization built on Spark's variant type.

A missing field is SQL null, while a field set to JSON `null` is a variant. Casts never coerce between types:
`as_string` of the number 5 is null, not '5'.
"""

import json
import re
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.numbers import to_number
from millrace.functions.times import END_OF_YEAR_9999, SECOND, parse_timestamp

# Captures everything up to the next numeric literal outside a string (group 1) and the literal itself (group 2).
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([-0-9][-+.0-9eE]*+)'
# Prefix for a numeric literal escaped as a string. U+FDD0 is a Unicode noncharacter reserved for internal use.
_NUMBER_MARKER = "\ufdd0numeral\ufdd0"


def parse_json(text: Column) -> Column:
    """Parse `text` as a variant, returning null unless it is exactly one valid JSON value.

    Spark stops after the first value, so it would parse `12 volts` as a number. To detect trailing content, the
    text is wrapped in an array followed by its own hash, which the parser reaches only if nothing trails the value.
    """
    checksum = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )
    verified = F.filter(
        F.array(wrapped),
        lambda pair: F.try_variant_get(pair, "$[1]", "bigint") == checksum,
    )
    return F.try_variant_get(F.get(verified, 0), "$[0]", "variant")


def get_field(value: Column, *keys: str) -> Column:
    """Return the nested field at the path given by `keys`."""
    if all(re.fullmatch(r"\w+", key) for key in keys):
        return F.try_variant_get(value, ".".join(("$", *keys)), "variant")
    for key in keys:
        value = F.try_element_at(as_object(value), F.lit(key))
    return value


def as_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string, variant>")


def as_list(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def is_object(value: Column) -> Column:
    # Casting to a struct with no matching fields checks the type without copying the contents.
    return F.try_variant_get(value, "$", "struct<_: boolean>").isNotNull()


def object_keys(value: Column) -> Column:
    return F.map_keys(F.try_variant_get(value, "$", "map<string, boolean>"))


def as_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Return a JSON integer (no quotes, decimal point or exponent) as bigint, or null for any other value."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_double(value: Column) -> Column:
    return F.when(
        F.schema_of_variant(value).rlike("^(?:BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def as_boolean(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def to_sensor_value(value: Column) -> Column:
    """Convert a JSON number or boolean, quoted or unquoted, to a numeric sensor value."""
    return to_number(value.try_cast("string"))


def to_event_time(value: Column) -> Column:
    """Convert a JSON timestamp string or a number of epoch seconds to a timestamp."""
    micros = (value.try_cast("decimal(18, 6)") * SECOND).cast("bigint")
    from_epoch = F.when(
        (as_double(value) >= 0) & (micros < END_OF_YEAR_9999),
        F.timestamp_micros(micros),
    )
    return F.coalesce(parse_timestamp(value.try_cast("string")), from_epoch)


def elements(value: Column) -> Column:
    """Return the flattened elements of a JSON array, or wrap any other value in a single-element array."""
    array_value = as_list(value)
    is_nested = F.exists(array_value, lambda element: as_list(element).isNotNull())
    flattened = F.coalesce(F.get_json_object(F.to_json(value), "$[*][*]"), F.lit("[]"))
    return F.when(is_nested, as_list(F.try_parse_json(flattened))).otherwise(
        F.coalesce(array_value, F.array(value))
    )


def escape_numerals(text: Column) -> Column:
    """Escape the numeric literals in a JSON string as marker-prefixed strings. `restore_numerals` reverses this.

    Spark converts numbers to doubles when extracting a JSON fragment, which can lose precision or overflow.
    """
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def restore_numerals(text: Column) -> Column:
    return F.regexp_replace(text, f'"?{_NUMBER_MARKER}([-+.0-9eE]+)"?', "$1")


def get_field_json(text: Column, parsed: Column, key: str) -> Column:
    """Return a top-level field as a JSON string, preserving its original numeric literals.

    `text` and `parsed` are the raw and variant forms of the same object. Nested objects are extracted from `text`
    because a variant would sort their keys.
    """
    value, path = get_field(parsed, key), f"$.{key}"

    def to_lossless_json(extracted: Column) -> Column:
        is_literal = extracted.isNull() | (
            ~is_object(value) & as_string(value).isNotNull()
        )
        # Escaping the full text is expensive, so only do it if the fragment contains a double.
        has_doubles = extracted.rlike("[0-9][.][0-9]|Infinity")
        lossless_json = restore_numerals(F.get_json_object(escape_numerals(text), path))
        return (
            F.when(is_literal, F.to_json(value))
            .when(has_doubles, lossless_json)
            .otherwise(extracted)
        )

    return F.get(
        F.transform(
            F.array(F.when(value.isNotNull(), F.get_json_object(text, path))),
            to_lossless_json,
        ),
        0,
    )


def members(text: Column) -> Column:
    """Return a JSON object's (key, value) entries with JSON-encoded values, or an empty array for other input."""
    parsed = as_object(F.try_parse_json(text))
    unquoted = F.from_json(escape_numerals(text), "map<string, string>")

    def serialize_value(_: Column, value: Column, raw_value: Column) -> Column:
        # Only the variant identifies string values, and only the raw text preserves the original numeric literals.
        is_literal = raw_value.isNull() | as_string(value).isNotNull()
        return F.when(is_literal, F.to_json(value)).otherwise(
            restore_numerals(raw_value)
        )

    return F.coalesce(
        F.map_entries(F.map_zip_with(parsed, unquoted, serialize_value)), F.array()
    )


def get_top_level_string(text: Column, key: str) -> Column:
    """Return the field `key` if `text` is a JSON object and the field is a string, otherwise null."""
    string_values = F.transform(F.array(get_field(parse_json(text), key)), as_string)
    return F.get(string_values, 0)


def value_json(value: Column, raw: Column) -> Column:
    """Serialize `value` to JSON, given its string cast `raw`. Numbers that overflow a double remain JSON numbers."""
    overflowed = raw.isin("Infinity", "-Infinity") & as_double(value).isNotNull()
    return F.when(
        overflowed, F.replace(raw, F.lit("Infinity"), F.lit("1e999"))
    ).otherwise(F.to_json(value))


def to_json_string(text: Column) -> Column:
    """Encode `text` as a JSON string literal."""
    return F.to_json(text.cast("variant"))


def format_json_field(name: Column, json_text: Column) -> Column:
    return F.concat(to_json_string(name), F.lit(":"), json_text)


def format_json_fields(entries: Column) -> Column:
    """Apply `format_json_field` to each (key, value) entry in an array."""
    return F.transform(
        entries, lambda entry: format_json_field(entry["key"], entry["value"])
    )


def format_json_array(json_texts: Column) -> Column:
    """Build a JSON array from an array of JSON-encoded values."""
    return F.concat(F.lit("["), F.array_join(json_texts, ","), F.lit("]"))


def format_json_object(pairs: Column | Iterable[Column]) -> Column:
    """Build a JSON object from key-value pairs formatted by `format_json_field`."""
    pairs = pairs if isinstance(pairs, Column) else F.array(*pairs)
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def typed_literal(value: Mapping[str, Any] | list, schema: str) -> Column:
    """Convert nested Python data to a single literal column with the given schema."""
    return F.from_json(F.lit(json.dumps(value)), schema, {"mode": "FAILFAST"})
