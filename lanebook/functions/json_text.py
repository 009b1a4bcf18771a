"""Strict JSON parsing that preserves the original formatting of numbers.

On its own, ``from_json`` turns ``4.50`` into ``4.5``, ignores text after the first value and may
return partial results for a malformed document. Raw data must be stored unmodified or rejected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the end of a key and its numeric value. In valid JSON a quote after a letter or digit can only end a
# string, so text inside a string never matches.
_NUMERIC_FIELD_PATTERN = r'("(?<=\w")\s*+:\s*+)(-?\d[\d.eE+-]*+)'

STRING_MARKER = "s"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_TYPE_BY_PREFIX = {
    STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "true": "boolean",
    "false": "boolean",
}


def parse_document(body: Column, schema: StructType | str) -> Column:
    """Parse ``body`` into a struct with string leaf fields. Return null unless it is one complete JSON object."""
    numbers_quoted = F.regexp_replace(body, _NUMERIC_FIELD_PATTERN, '$1"$2"')
    return F.when(
        is_complete_object(body),
        F.from_json(numbers_quoted, schema, _STRICT_JSON_OPTIONS),
    )


def is_complete_object(body: Column) -> Column:
    """Return whether ``body`` is exactly one JSON object."""
    # In an array, a sentinel appended after the body is the second and last element only if the body is one complete
    # value. The sentinel is a hash of the body, so the body cannot forge it and close the array early.
    sentinel = F.xxhash64(body)
    wrapped_body = F.concat(
        F.lit("["), body, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    parsed_sentinels = F.from_json(
        wrapped_body, "array<struct<_seal: string>>", _STRICT_JSON_OPTIONS
    )["_seal"]
    return body.rlike(r"^\s*\{") & F.get(parsed_sentinels, 1).eqNullSafe(
        sentinel.cast("string")
    )


def mark_strings(text: Column) -> Column:
    """Prefix each key and string in valid JSON with ``STRING_MARKER``, so types are recoverable when parsed as text."""
    return F.regexp_replace(text, _STRING_PATTERN, f'"{STRING_MARKER}$1"')


def marked_type(value: Column) -> Column:
    """Return the JSON type of a value that was parsed as text after ``mark_strings``."""
    type_cases = (
        F.when(value.startswith(prefix), json_type)
        for prefix, json_type in _JSON_TYPE_BY_PREFIX.items()
    )
    return F.coalesce(F.when(value.isNull(), "null"), *type_cases, F.lit("number"))
