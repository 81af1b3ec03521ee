"""Strict JSON parsing and validation of usage events.

``from_json`` alone is too permissive for billing: it ignores trailing content, coerces numbers to
strings and parses long numbers as doubles. It is used as a fast path only for bodies whose structure
rules out those cases, which is nearly all of them. The rest use a slower fallback based on the variant
type, which preserves JSON types. Both paths apply the same field validation and give the same results:
an object with duplicate keys is ambiguous, so its body is treated as malformed. Validation results do
not depend on parser limits for number length or nesting depth.
"""

from collections.abc import Callable
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    concat,
    exists,
    flatten,
    floor,
    from_json,
    greatest,
    left,
    length,
    lit,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    sort_array,
    struct,
    substr,
    substring,
    timestamp_add,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tallybook.functions.money import AMOUNT_TYPE
from tallybook.functions.text import full_match
from tallybook.functions.times import timestamp_literal

EVENT_FIELDS = ("event_id", "customer_id", "meter", "quantity", "occurred_at")

# Field formats that producers must follow.
EVENT_ID_PATTERN = r"[A-Za-z0-9_.:-]{1,200}"
CUSTOMER_OR_METER_PATTERN = r"[A-Za-z0-9_.-]{1,64}"
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
ZONED_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]++)?"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])"
)

# Fast-path bodies have five known keys per event, all simple strings except quantity, which may be a number.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"[\w.:+-]*+(?:\\u[0-9a-fA-F]{4}[\w.:+-]*+)*+"'
_MEMBER = (
    rf'{_WHITESPACE}"(?:(?:{"|".join(EVENT_FIELDS)})"{_WHITESPACE}:{_WHITESPACE}{_STRING}'
    rf'|quantity"{_WHITESPACE}:{_WHITESPACE}{JSON_NUMBER_PATTERN}){_WHITESPACE}'
)
_FAST_PATH_EVENT = rf"{_WHITESPACE}\{{{_MEMBER}(?:,{_MEMBER}){{4}}\}}{_WHITESPACE}"
_FAST_PATH_BATCH = rf'{_WHITESPACE}\{{{_WHITESPACE}"events"{_WHITESPACE}:{_WHITESPACE}\[{_FAST_PATH_EVENT}(?:,{_FAST_PATH_EVENT})*+\]{_WHITESPACE}\}}{_WHITESPACE}'

_RAW_EVENT_SCHEMA = ", ".join(
    f"{name} string" for name in ("shape_fault", *EVENT_FIELDS)
)
_QUANTITY_KEY_PATTERN = "".join(rf"(?:{c}|\\u(?i:{ord(c):04x}))" for c in "quantity")
_PLAIN_QUANTITY = r"(?:0|[1-9][0-9]{0,13})(?:\.[0-9]{1,6})?"

# Matches any string. An unterminated string consumes the rest of the input, so it is scanned only once.
_ANY_STRING = r'"(?:[^"\\]++|\\.)*+"?'
# The parser rejects values nested 1,000 levels deep, so they are split into layers of this depth.
_MAX_NESTING_DEPTH = 100


def parse_raw_events(body: Column, is_batch: Column) -> Column:
    """Parse a request body into an array of raw events, or null if the body is malformed.

    Each event is a struct of the five fields as strings (null if missing or of the wrong JSON
    type) and a ``shape_fault``: null, ``not_object`` or ``unknown_field``.
    """
    use_fast_path = when(is_batch, full_match(body, _FAST_PATH_BATCH)).otherwise(
        full_match(body, _FAST_PATH_EVENT)
    )
    return when(use_fast_path, _parse_events_fast(body, is_batch)).otherwise(
        _parse_events_fallback(body, is_batch)
    )


def typed_event(texts: Column) -> Column:
    """Convert one event from ``parse_raw_events`` to a typed struct. Invalid fields become null."""

    def validate_field(name: str, pattern: str) -> Column:
        return when(full_match(texts[name], pattern), texts[name]).alias(name)

    return struct(
        texts["shape_fault"].alias("shape_fault"),
        validate_field("event_id", EVENT_ID_PATTERN),
        validate_field("customer_id", CUSTOMER_OR_METER_PATTERN),
        validate_field("meter", CUSTOMER_OR_METER_PATTERN),
        parse_exact_quantity(texts["quantity"]).alias("quantity"),
        parse_utc_timestamp(texts["occurred_at"]).alias("occurred_at"),
    )


def is_valid(event: Column) -> Column:
    """Return whether a ``typed_event`` has all five required fields and no unknown ones."""
    valid = event["shape_fault"].isNull()
    for name in EVENT_FIELDS:
        valid &= event[name].isNotNull()
    return valid


def faults(event: Column) -> Column:
    """Return the names of the rules that a ``typed_event`` violates, or just ``body`` if the event is null."""
    shape_fault = event["shape_fault"]
    invalid_fields = [when(event[name].isNull(), name) for name in EVENT_FIELDS]
    return (
        when(event.isNull(), lit(["body"]))
        .when(shape_fault == "not_object", array(shape_fault))
        .otherwise(array_compact(array(shape_fault, *invalid_fields)))
    )


def parse_exact_quantity(text: Column) -> Column:
    """Parse a JSON number as a decimal, or return null if it is negative or cannot be stored exactly.

    Casting can round, so precision loss is detected by comparing significant digits before and after.
    An exponent too large to be offset by a number of this length is rejected before it is expanded.
    """
    digits = _significant_digits(text)
    exponent = concat(lit("0"), regexp_extract(text, r"[eE][+-]?([0-9]+)", 1))
    value = text.try_cast(AMOUNT_TYPE)
    is_lossless = (value > 0) & (_significant_digits(value.cast("string")) == digits)
    return (
        when(full_match(text, _PLAIN_QUANTITY), value)
        .when(~full_match(text, JSON_NUMBER_PATTERN), None)
        .when(digits == "", lit(0).cast(AMOUNT_TYPE))
        .when(exponent.try_cast("long") <= length(text) + 20, when(is_lossless, value))
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a timestamp with a zone offset into UTC, truncated to microseconds. Return null if invalid."""
    is_utc = text.endswith("Z")
    local_time = left(text, length(text) - when(is_utc, 1).otherwise(6))
    offset_minutes = substring(text, -5, 2).cast("int") * 60 + substring(
        text, -2, 2
    ).cast("int")
    minutes_to_utc = (
        when(is_utc, 0)
        .when(substring(text, -6, 1) == "-", offset_minutes)
        .otherwise(-offset_minutes)
    )
    utc = timestamp_add("MINUTE", minutes_to_utc, local_time.try_cast("timestamp_ntz"))
    is_safe_year = text.between("0002", "9999")
    in_range = is_safe_year | utc.between(
        timestamp_literal(datetime.min), timestamp_literal(datetime.max)
    )
    return when(full_match(text, ZONED_TIMESTAMP_PATTERN), when(in_range, utc))


def _significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number, r"[eE].*|[-.]", ""), lit("0"))


def _quote_quantities(body: Column, key: str) -> Column:
    """Quote numeric quantities to avoid precision loss during parsing."""
    return regexp_replace(
        body,
        rf'"{key}"{_WHITESPACE}:{_WHITESPACE}({JSON_NUMBER_PATTERN})(?=[\s,}}])',
        '"quantity":"$1"',
    )


def _parse_events_fast(body: Column, is_batch: Column) -> Column:
    batch = when(is_batch, body).otherwise(concat(lit('{"events":['), body, lit("]}")))
    schema = f"events array<struct<{_RAW_EVENT_SCHEMA}>>"
    events = from_json(_quote_quantities(batch, "quantity"), schema)["events"]

    def has_duplicate_key(event: Column) -> Column:
        """Fast-path events have five known keys with values, so a missing field implies a duplicate key."""
        return reduce(or_, (event[name].isNull() for name in EVENT_FIELDS))

    return _evaluate_once(
        events, lambda parsed: when(~exists(parsed, has_duplicate_key), parsed)
    )


def _parse_events_fallback(body: Column, is_batch: Column) -> Column:
    def extract_events(document: Column) -> Column:
        members = document.try_cast("map<string,boolean>")
        has_event = try_variant_get(document, "$.events[0]", "variant").isNotNull()
        event_array = try_variant_get(document, "$.events", "array<variant>")
        batch = when((size(members) == 1) & has_event, event_array)
        return when(is_batch, batch).when(members.isNotNull(), array(document))

    events = _evaluate_once(_parse_strict_json(body), extract_events)
    objects = transform(events, lambda event: event.try_cast("map<string,variant>"))
    return transform(objects, _extract_event_fields)


def _parse_strict_json(body: Column) -> Column:
    """Parse ``body`` as a variant, or return null unless it is exactly one JSON value without duplicate keys.

    The parser stops after the first value, so the body is wrapped in an array with its own hash appended
    as a sentinel. The sentinel is the second element only if there is no trailing content. The parser also
    rejects very long numbers, so they are truncated: once quantities are quoted, no numeric value is used.
    """
    sentinel = xxhash64(body).cast("string")
    quoted = _quote_quantities(body, _QUANTITY_KEY_PATTERN)
    truncated = regexp_replace(quoted, rf"({_ANY_STRING})|([0-9]{{20}})[0-9]++", "$1$2")
    unclosed_pair = concat(lit("["), truncated, lit(","), sentinel)

    def close_and_parse(unclosed_array: Column) -> Column:
        return try_parse_json(concat(unclosed_array, lit("]")))

    def unwrap_body(pair: Column) -> Column:
        has_sentinel = try_variant_get(pair, "$[1]", "string") == sentinel
        return when(has_sentinel, try_variant_get(pair, "$[0]", "variant"))

    wrapped = _evaluate_once(
        unclosed_pair,
        lambda text: coalesce(
            close_and_parse(text), close_and_parse(_reduce_json_nesting(text))
        ),
    )
    return _evaluate_once(wrapped, unwrap_body)


def _reduce_json_nesting(unclosed_array: Column) -> Column:
    """Rewrite the text of an unclosed JSON array to reduce its nesting depth without changing its validity.

    Each container that starts a layer is moved to the end of the array and replaced with ``[]``. A bracket's
    depth is derived from its index among all brackets and its index among the opening or closing ones.
    """
    tokens = regexp_extract_all(
        unclosed_array, lit(rf'[\[\]{{}}](?:{_ANY_STRING}|[^\[\]{{}}"]++)*+'), 0
    )

    def build_fragment(depth: Column, position: Column, text: Column) -> Column:
        layer = floor(greatest(depth, lit(0)) / _MAX_NESTING_DEPTH)
        return struct(layer.alias("layer"), position.alias("place"), text.alias("text"))

    def prefix_at_boundary(depth: Column, prefix: str, text: Column) -> Column:
        return concat(
            when((depth > 0) & (depth % _MAX_NESTING_DEPTH == 0), prefix).otherwise(""),
            text,
        )

    def map_opening_token(token: Column, n_opened: Column) -> Column:
        depth = 2 * n_opened - token["at"]
        return build_fragment(
            depth, 2 * token["at"], prefix_at_boundary(depth, ",", token["text"])
        )

    def map_closing_token(token: Column, n_closed: Column) -> Column:
        depth = token["at"] - 2 * n_closed - 1
        position = 2 * token["at"]
        bracket = left(token["text"], lit(1))
        rest = substr(token["text"], lit(2))
        return array(
            build_fragment(depth, position, bracket),
            build_fragment(
                depth - 1, position + 1, prefix_at_boundary(depth, "[]", rest)
            ),
        )

    def reorder_by_layer(indexed_tokens: Column) -> Column:
        def filter_by_bracket(*brackets: str) -> Column:
            return F.filter(
                indexed_tokens,
                lambda token: left(token["text"], lit(1)).isin(*brackets),
            )

        opening_fragments = transform(filter_by_bracket("[", "{"), map_opening_token)
        closing_fragments = flatten(
            transform(filter_by_bracket("]", "}"), map_closing_token)
        )
        return array_join(
            sort_array(concat(opening_fragments, closing_fragments))["text"], ""
        )

    indexed_tokens = transform(
        tokens, lambda text, index: struct(index.alias("at"), text.alias("text"))
    )
    return _evaluate_once(indexed_tokens, reorder_by_layer)


def _extract_event_fields(members: Column) -> Column:
    def get_string_field(name: str) -> Column:
        value = members[name]
        return when(schema_of_variant(value) == "STRING", value.cast("string")).alias(
            name
        )

    has_unknown_field = exists(map_keys(members), lambda key: ~key.isin(*EVENT_FIELDS))
    shape_fault = when(members.isNull(), "not_object").when(
        has_unknown_field, "unknown_field"
    )
    return struct(
        shape_fault.alias("shape_fault"), *map(get_string_field, EVENT_FIELDS)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often ``func`` references it."""
    return transform(array(value), func)[0]
