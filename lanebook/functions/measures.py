"""Measures and labels shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanebook.functions.text import empty_to_null
from lanebook.schemas import MONEY

# Shipping statuses used in the order book.
SHIPPED = "Goods Shipped"
FAILED = "Shipment failed"
NOT_SHIPPED = "Not shipped"

# A machine without a location is labelled with this prefix followed by its code.
LABEL_PREFIX = "Automāts "


def is_shipped() -> Column:
    """Return whether an order was shipped. Sales measures count only shipped orders."""
    return F.col("shipping_status") == SHIPPED


def total(values: Column | str) -> Column:
    """Sum ``values``, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))


def sum_money(values: Column | str = "price_eur") -> Column:
    """Sum euro amounts exactly. Prices are line totals, so they are never multiplied by quantity."""
    return total(values).cast(MONEY)


def shipped_revenue() -> Column:
    """Sum the revenue of a group's shipped orders, ignoring other statuses."""
    return sum_money(F.when(is_shipped(), F.col("price_eur")))


def machine_label(
    location: Column | str = "location", prefix: str = LABEL_PREFIX
) -> Column:
    """Return a machine's display name: its location, falling back to ``prefix`` plus its code."""
    return F.coalesce(empty_to_null(location), F.concat(F.lit(prefix), "machine_code"))


def nulls_last(column_name: str) -> list[Column]:
    """Return ascending sort keys that order a column's nulls last."""
    return [F.isnull(column_name), F.col(column_name)]


def collect_sorted_list(item: Column, sort_keys: list[Column]) -> Column:
    """Aggregate a group's items into an array, ascending by ``sort_keys``.

    Intended for rows pre-aggregated by product, date or hour, so that the array size is bounded by
    the cardinality of those dimensions rather than the number of orders.
    """
    keys = [key.alias(f"key_{position}") for position, key in enumerate(sort_keys)]
    return F.sort_array(F.collect_list(F.struct(*keys, item.alias("item"))))["item"]
