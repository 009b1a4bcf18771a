"""Parse numbers from strings.

A valid number consists of digits with an optional sign and decimal point. Other formats, such as
``4,59`` or ``1e3``, and values that overflow the target type become null instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanebook.functions.text import empty_to_null, strip
from lanebook.schemas import INT, PRICE

_NUMBER_PATTERN = r"(?U)^\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++))\s*+\z"


def is_number(text: Column | str) -> Column:
    """Return whether ``text`` is a numeric string, ignoring surrounding whitespace."""
    return F.rlike(text, F.lit(_NUMBER_PATTERN))


def _extract_number(text: Column | str) -> Column:
    return empty_to_null(F.regexp_extract(text, _NUMBER_PATTERN, 1))


def to_price(text: Column | str) -> Column:
    """Parse ``text`` as a price, rounded half-up to cents."""
    return _extract_number(text).try_cast(PRICE)


def to_integer(text: Column | str) -> Column:
    """Parse ``text`` as an integer, truncating any fractional part."""
    # A cast would round, so strip the fractional part from the string. The added zero handles values such as -.5.
    return F.regexp_replace(
        _extract_number(text), r"^(?<sign>[+-]?)(?<whole>[0-9]*).*", "${sign}0${whole}"
    ).try_cast(INT)


def is_numerically_equal(left: Column, right: Column) -> Column:
    """Return whether two strings are equal (null-safe) or represent the same number, such as 4.5 and 04.50."""
    same_number = (
        is_number(left)
        & is_number(right)
        & (_normalize_number(left) == _normalize_number(right))
    )
    return left.eqNullSafe(right) | F.coalesce(same_number, F.lit(False))


def _normalize_number(number: Column) -> Column:
    """Normalize a numeric string for comparison without decimal precision limits. Zero becomes the empty string."""
    stripped = strip(number)
    magnitude = F.regexp_replace(stripped, r"^[+-]?0*|\.0*\z|(\.[0-9]*[1-9])0*\z", "$1")
    is_negative = stripped.startswith("-") & (magnitude != "")
    return F.when(is_negative, F.concat(F.lit("-"), magnitude)).otherwise(magnitude)
