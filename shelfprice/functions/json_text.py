"""Parsing of JSON strings that may be malformed or have an unexpected shape."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    concat,
    from_json,
    get,
    lit,
    nanvl,
    regexp_extract,
    transform,
    try_divide,
    when,
    xxhash64,
)

_NUMBER_ARRAY_PATTERN = r"\A\s*\[[-+.eE0-9,\s]+\]\s*\z"


def parse_json_strict(text: Column, schema: str) -> Column:
    """Run ``from_json`` with lenient options off. Values read as strings keep their exact digits."""
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return from_json(text, schema, options)


def parse_complete_json(text: Column) -> Column:
    """Return the value as a string if the entire text is one JSON value; otherwise null.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text
    is parsed as an array element followed by its own hash as a sentinel. The sentinel is the
    second element only if there is no trailing content.
    """
    sentinel = xxhash64(text).cast("string")
    parsed = parse_json_strict(
        concat(lit("["), text, lit(","), sentinel, lit("]")), "array<string>"
    )

    def extract_value(elements: Column) -> Column:
        return when(get(elements, 1) == sentinel, get(elements, 0))

    # Bind the result to a lambda variable via a one-element array so the JSON is parsed only once.
    return transform(array(parsed), extract_value)[0]


def number_array(text: Column) -> Column:
    """Parse a non-empty JSON array of numbers as doubles, even if wrapped in a JSON string."""
    unwrapped = when(text.rlike(r'\A\s*"'), parse_complete_json(text)).otherwise(text)
    return from_json(
        regexp_extract(unwrapped, _NUMBER_ARRAY_PATTERN, 0), "array<double>"
    )


def array_mean(numbers: Column) -> Column:
    """Return the mean as a double, or null if the array is null, empty or contains a null."""
    total = aggregate(numbers, lit(0.0), lambda acc, x: acc + x.cast("double"))
    return nanvl(try_divide(total, array_size(numbers)), lit(None))
