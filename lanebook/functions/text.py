"""Helpers for cleaning strings and codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls with the empty string."""
    return F.coalesce(text, F.lit(""))


def is_null_or_empty(text: Column | str) -> Column:
    """Return whether ``text`` is null or empty. The result is never null."""
    return null_to_empty(text) == ""


def zero_pad(code: Column, width: int) -> Column:
    """Left-pad a code with zeros. Empty codes and codes longer than ``width`` are unchanged."""
    return F.when(
        F.length(code).between(1, width - 1), F.lpad(code, width, "0")
    ).otherwise(code)


def percent_decode(text: Column | str) -> Column:
    """Decode the ``%XX`` escapes in a path, preserving literal plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an alphabetically sorted array of the names whose condition is true."""
    # Concatenate and split, because filtering an array would exclude the conditions from codegen.
    joined = F.concat_ws(
        ",", *[F.when(conditions[name], name) for name in sorted(conditions)]
    )
    return F.array_remove(F.split(joined, ","), "")
