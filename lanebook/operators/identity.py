"""Entity resolution for orders and products that are duplicated under different identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanebook.functions import vendor
from lanebook.functions.measures import is_shipped, sum_money, shipped_revenue
from lanebook.operators.book import named_products
from lanebook.operators.components import group_linked_members
from lanebook.operators.keyed import join_null_safe
from lanebook.schemas import BOOK_COLUMNS
from lanebook.scratch import materialize


def repeated_order_numbers(book: DataFrame) -> DataFrame:
    """Return order numbers with multiple rows, and the ``excess_rev`` caused by exact duplicates."""
    # Find the duplicate order numbers first to avoid shuffling full rows for all other orders.
    counts = book.filter(F.col("order_number") != "").groupBy("order_number").count()
    dup_keys = materialize(counts.filter(F.col("count") > 1).select("order_number"))
    variants = (
        book.join(dup_keys, "order_number", "left_semi")
        .groupBy(*BOOK_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    excess_revenue = F.when(is_shipped(), F.col("price_eur") * (F.col("copies") - 1))
    return variants.groupBy("order_number").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("variants"),
        F.count_distinct("machine_code").alias("machines"),
        sum_money(excess_revenue).alias("excess_rev"),
    )


def order_identity_groups(store: DataFrame, feed: DataFrame) -> DataFrame:
    """Group order keys that refer to the same order, linked transitively by shared order numbers."""
    identifier_pairs = store.select("order_key", "ddbh").union(
        feed.select(vendor.order_key(), "ddbh")
    )
    links = identifier_pairs.toDF("member", "link").filter(
        (F.col("member") != "") & (F.col("link") != "")
    )
    return group_linked_members(links).withColumnsRenamed(
        {"member": "order_key", "leader": "group_key"}
    )


def product_identity_groups(book: DataFrame) -> DataFrame:
    """Assign every product name to a group of names linked transitively by shared product numbers."""
    listings = materialize(
        named_products(book)
        .groupBy(
            F.col("product_name").alias("member"),
            F.ltrim("product_number", F.lit("0")).alias("link"),
        )
        .agg(shipped_revenue().alias("rev"))
    )
    linked_names = group_linked_members(listings.filter(F.col("link") != ""))
    revenue = listings.groupBy("member").agg(F.sum("rev").alias("rev"))
    products = revenue.join(linked_names, "member", "left").select(
        F.col("member").alias("product_name"),
        F.coalesce("leader", "member").alias("group_name"),
        "rev",
    )
    groups = products.groupBy("group_name").agg(
        F.count("*").alias("group_size"), sum_money("rev").alias("group_rev")
    )
    return join_null_safe(products, groups, ["group_name"]).drop("rev")
