"""Strict parsing and basic editing of JSON strings.

Valid JSON is exactly one standard value. Single quotes, ``NaN``, blank strings and trailing
content are invalid. For duplicate keys, the last value is used.
"""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    ltrim,
    map_contains_key,
    map_entries,
    map_keys,
    map_values,
    octet_length,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    substring,
    to_json,
    transform,
    try_parse_json,
    when,
    zip_with,
)

# Parsing as this type validates that a value is an object without materialising its fields.
ANY_OBJECT = "struct<>"

_WHITE_SPACE = " \t\r\n"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Sentinel, randomised to avoid collisions with document content.
_NUMBER_MARKER = f"~{secrets.token_hex(6)}"

# Patterns for a number with a fraction or exponent, and for the text preceding the next one.
_MAY_HAVE_FRACTION = r"[0-9][.eE][-+0-9eE]*+\s*+[,\]}]"
_FRACTION = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?(?=\s*+[,\]}])"
_UP_TO_FRACTION = r'(?:"(?:[^"\\]++|\\.)*+"|[^"\-0-9]++|-?[0-9]++(?![.eE]))*+'


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once for reuse in ``func``, even inside a CASE branch."""
    return transform(array(value), func)[0]


def _parse_wrapped(
    text: Column, data_type: str, func: Callable[[Column], Column]
) -> Column:
    """Parse the text in a wrapper object and apply ``func``; NULL unless it is exactly one value.

    Spark's parser stops at the end of the first value. Finding the sentinel as the next key proves
    that the text is one complete value. The parser can also reach the sentinel despite malformed
    input, so the corrupt record column ``damaged`` is checked too.
    """

    def apply_if_valid(parsed: Column) -> Column:
        keys = map_keys(parsed["members"])
        values = map_values(parsed["members"])
        return when(
            parsed["damaged"].isNull() & (get(keys, 1) == _NUMBER_MARKER),
            func(values[0]),
        )

    wrapped = concat(lit('{"members":{"":'), text, lit(f',"{_NUMBER_MARKER}":null}}}}'))
    schema = f"members map<string,{data_type}>, damaged string"
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damaged"}
    return _evaluate_once(from_json(wrapped, schema, options), apply_if_valid)


def _parse(text: Column, data_type: str) -> Column:
    return _parse_wrapped(text, data_type, lambda value: value)


def strip_whitespace(text: Column) -> Column:
    """Trim the leading and trailing whitespace that JSON allows around a value."""
    return btrim(text, lit(_WHITE_SPACE))


def starts_with_token(text: Column, token: str) -> Column:
    return text.startswith(token) | ltrim(text, lit(_WHITE_SPACE)).startswith(token)


def is_valid_json(text: Column) -> Column:
    """Check whether the text is valid JSON, without materialising objects; false for NULL."""
    as_object, as_text = (
        _parse_wrapped(text, data_type, lambda _: lit(True))
        for data_type in (ANY_OBJECT, "string")
    )
    return when(text.startswith("{"), as_object).otherwise(as_text).isNotNull()


def escape_decimals(text: Column) -> Column:
    """Escape numbers with a fraction or exponent as sentinel-prefixed strings to keep precision.

    Spark round-trips them through a double, which would corrupt ``1e400`` and long decimals.
    """
    escaped = regexp_replace(
        text, rf"\G({_UP_TO_FRACTION})({_FRACTION})", f'$1"{_NUMBER_MARKER}$2"'
    )
    return when(text.rlike(_MAY_HAVE_FRACTION), escaped).otherwise(text)


def unescape_decimals(text: Column) -> Column:
    """Undo :func:`escape_decimals` in any part of the document."""
    unescaped = regexp_replace(text, f'"{_NUMBER_MARKER}([^"]*)"', "$1")
    return when(text.contains(_NUMBER_MARKER), unescaped).otherwise(text)


def parse_object(text: Column, data_type: str) -> Column:
    """Parse a JSON object as a struct or map; return NULL for any other input.

    A field declared as ``string`` returns strings unchanged and other values as JSON text. One
    declared as ``variant`` keeps its JSON type and distinguishes JSON null from a missing key.
    """
    return when(starts_with_token(text, "{"), _parse(text, data_type))


def parse_array_as_strings(text: Column) -> Column:
    """Parse a JSON array's elements as strings; JSON strings are unquoted and null becomes NULL."""
    return _parse(text, "array<string>")


def parse_array(text: Column, data_type: str) -> Column:
    """Parse a JSON array's elements as in :func:`parse_object`; return NULL for any other input.

    An array of objects is parsed in one pass. Other arrays fall back to per-element type checks,
    so that a string containing a serialised object is not mistaken for an object.
    """
    per_element = zip_with(
        try_parse_json(text).cast("array<variant>"),
        parse_array_as_strings(text),
        lambda variant, element: when(
            schema_of_variant(variant).startswith("OBJECT"), _parse(element, data_type)
        ),
    )
    single_pass = _parse(text, f"array<{data_type}>")
    return when(starts_with_token(text, "["), coalesce(single_pass, per_element))


def array_length(text: Column) -> Column:
    """Return the length of a JSON array, or NULL for any other input."""
    object_array_length = array_size(_parse(text, f"array<{ANY_OBJECT}>"))
    fallback_length = when(is_valid_json(text), json_array_length(text))
    return when(
        starts_with_token(text, "["), coalesce(object_array_length, fallback_length)
    )


def object_texts(text: Column) -> Column:
    """Return a JSON array's objects as compact strings, with NULL for non-object elements.

    Objects are identified by their first character, unless a string in the document might also
    start with a brace. Only then is the document parsed a second time to check element types.
    """

    def nullify_non_objects(elements: Column) -> Column:
        by_prefix = transform(
            elements, lambda element: when(element.startswith("{"), element)
        )
        by_type = zip_with(
            elements,
            parse_array(text, ANY_OBJECT),
            lambda element, parsed: when(parsed.isNotNull(), element),
        )
        return when(text.contains('"{') | text.contains("\\u007"), by_type).otherwise(
            by_prefix
        )

    return when(
        starts_with_token(text, "["),
        _evaluate_once(parse_array_as_strings(text), nullify_non_objects),
    )


def parse_records(text: Column, data_type: str) -> Column:
    """Parse a document into an array of records, treating a non-array root as a single record.

    Non-object records become NULL, and invalid JSON returns NULL for the whole array.
    """
    single_record = _evaluate_once(
        _parse(text, data_type), lambda record: when(record.isNotNull(), array(record))
    )
    return (
        when(starts_with_token(text, "{"), single_record)
        .when(starts_with_token(text, "["), parse_array(text, data_type))
        .when(is_valid_json(text), array(lit(None).cast(data_type)))
    )


def integer_value(variant: Column) -> Column:
    """Return a variant's value if it is a 64-bit integer literal; NULL for ``"90"`` or ``90.0``."""
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))


def json_type(variant: Column, raw_text: Column) -> Column:
    """Return a variant's JSON type, with numbers split into ``integer`` and ``float``.

    ``raw_text`` is the value's JSON text. It is evaluated only for numbers beyond 64 bits, where
    the variant no longer shows whether there was a fractional part.
    """

    def to_json_type(spark_type: Column) -> Column:
        return (
            when(spark_type == "STRING", "string")
            .when(spark_type == "BIGINT", "integer")
            .when(spark_type.startswith("OBJECT"), "object")
            .when(spark_type.startswith("ARRAY"), "array")
            .when(spark_type == "BOOLEAN", "boolean")
            .when(spark_type == "VOID", "null")
            .when(
                variant.try_cast("bigint").isNull() & raw_text.rlike(r"\A-?\d+\z"),
                "integer",
            )
            .otherwise("float")
        )

    return _evaluate_once(schema_of_variant(variant), to_json_type)


def get_or_default(fields: Column, key: str, default: str) -> Column:
    """Return the map's value for the key, or the default if it is missing. Nulls are preserved."""
    return when(map_contains_key(fields, key), fields[key]).otherwise(default)


def _quote_json_string(text: Column) -> Column:
    return regexp_extract(to_json(array(text)), r"(?s)\A\[(.*)\]\z", 1)


def drop_members(text: Column, keys: Sequence[str]) -> Column:
    """Remove the given top-level keys from a JSON object string.

    Values are copied as text, because a round trip through variant would turn 90.0 into 90.
    """

    def format_member(entry: Column, variant: Column) -> Column:
        is_string = schema_of_variant(variant) == "STRING"
        value = when(is_string, to_json(variant)).otherwise(entry["value"])
        pair = concat(
            _quote_json_string(entry["key"]), lit(":"), coalesce(value, lit("null"))
        )
        return when(~entry["key"].isin(*keys), pair)

    members = zip_with(
        map_entries(from_json(text, "map<string,string>")),
        map_values(from_json(text, "map<string,variant>")),
        format_member,
    )
    return concat(lit("{"), array_join(members, ","), lit("}"))


def append_members(text: Column, members: Column) -> Column:
    """Append members, given as ``"key":value`` text, to a compact JSON object string."""
    # Slice as binary so that Spark avoids two passes to count characters.
    unclosed = substring(text.cast("binary"), 1, octet_length(text) - 1).cast("string")
    separator = when(text == "{}", "").otherwise(",")
    return concat(unclosed, separator, members, lit("}"))
