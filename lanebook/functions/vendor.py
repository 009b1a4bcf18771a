"""Column expressions that parse raw vendor orders. Each expression reads ``schemas.ORDER_FIELDS``.

Building an expression takes many JVM calls, so expressions are cached rather than rebuilt in every micro-batch.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanebook.functions.clock import parse_date, parse_local_timestamp
from lanebook.functions.measures import FAILED, NOT_SHIPPED, SHIPPED
from lanebook.functions.numbers import to_price, to_integer
from lanebook.functions.text import empty_to_null, null_to_empty, strip, zero_pad
from lanebook.schemas import DATE, PRICE

# Maps vendor status prefixes to order book statuses. A reason may follow the prefix.
STATUS_PREFIXES = {"已出货": SHIPPED, "出货失败": FAILED, "未出货": NOT_SHIPPED}

# Widths that codes are zero-padded to.
LANE_WIDTH = 3
PRODUCT_NUMBER_WIDTH = 4


@cache
def order_key() -> Column:
    """Return the order's key: its id, falling back to its order number. Orders with neither share the key ''."""
    return F.coalesce(empty_to_null("uuid"), "ddbh", F.lit(""))


def _raw_order_time() -> Column:
    return F.coalesce(empty_to_null("zfsj"), "cjsj")


@cache
def payment_time() -> Column:
    """Parse the payment time, or return null if invalid. Fall back to the creation time only if it is missing."""
    return parse_local_timestamp(F.substring(_raw_order_time(), 1, 19), padded=False)


@cache
def payment_date() -> Column:
    """Return the payment date, or null if the payment time is invalid."""
    return payment_time().cast(DATE)


@cache
def stated_date() -> Column:
    """Parse the date prefix of the raw timestamp, ignoring the rest. This date sets the high-water mark."""
    return parse_date(F.substring(_raw_order_time(), 1, 10))


@cache
def product_and_lane() -> tuple[Column, Column]:
    """Return the product name and zero-padded lane. Split on the last colon, because names may contain colons."""
    text = null_to_empty("extend2")
    lane = F.when(text.contains(":"), F.substring_index(text, ":", -1))
    name = F.coalesce(F.left(text, F.length(text) - F.length(lane) - 1), text)
    return strip(name), zero_pad(strip(null_to_empty(lane)), LANE_WIDTH)


@cache
def product_number() -> Column:
    """Return the zero-padded product number."""
    return zero_pad(strip(null_to_empty("extend5")), PRODUCT_NUMBER_WIDTH)


@cache
def price() -> Column:
    """Return the line price, falling back to a non-zero amount paid, then the order total, then 0."""
    amount_paid = F.when(F.col("zfje").rlike("[1-9]"), to_price("zfje"))
    return F.coalesce(
        to_price("spzj"), amount_paid, to_price("ddzj"), F.lit(0).cast(PRICE)
    )


@cache
def quantity() -> Column:
    """Return the number of units, or 0 if it is missing or invalid."""
    return F.coalesce(to_integer("spsl"), F.lit(0))


def translate_status(raw_status: Column) -> Column:
    """Map a vendor status to its order book status, or null if it is unrecognized."""
    return F.coalesce(
        *[
            F.when(raw_status.startswith(prefix), status)
            for prefix, status in STATUS_PREFIXES.items()
        ]
    )


@cache
def known_status() -> Column:
    """Return the order's translated shipping status, or null if it is unrecognized."""
    return translate_status(F.col("showchzt"))


@cache
def shipping_status() -> Column:
    """Return the translated status. Unrecognized values pass through so that reports can show them."""
    return F.coalesce(known_status(), "showchzt", F.lit(""))
