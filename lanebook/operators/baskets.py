"""Market basket analysis: sessionize sales into visits and find products that are bought together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanebook.functions.clock import time_bucket
from lanebook.operators.book import named_products, shipped_orders, valid_orders
from lanebook.operators.keyed import join_null_safe, scalar_aggregate
from lanebook.scratch import materialize

# Maximum gap between a machine's consecutive orders within the same visit.
VISIT_GAP_SECONDS = 120

# Pair generation is split across multiple tasks for visits with more products than this.
PRODUCTS_PER_TASK = 256


def build_visit_baskets(
    book: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Return the distinct products per ``visit``, sessionizing each machine's sales on gaps over ``gap_seconds``."""
    sales = named_products(valid_orders(shipped_orders(book))).filter(
        F.col("machine_code") != ""
    )
    bucketed = sales.withColumn("slot", time_bucket(F.col("payment_time"), gap_seconds))
    # Sales in a time bucket no wider than the gap always share a visit, so the window needs only one row per bucket.
    # This bounds the partition size by the time span, regardless of the machine's sales volume.
    buckets = bucketed.groupBy("machine_code", "slot").agg(
        F.min("payment_time").alias("first_sale"),
        F.max("payment_time").alias("last_sale"),
    )
    machine_window = Window.partitionBy("machine_code").orderBy("slot")
    gap = F.col("first_sale") - F.lag("last_sale").over(machine_window)
    visits = buckets.withColumn(
        "follows_gap", gap > F.make_dt_interval(secs=F.lit(gap_seconds))
    ).select(
        "machine_code",
        "slot",
        F.count_if("follows_gap").over(machine_window).alias("visit_no"),
    )
    sessionized = join_null_safe(bucketed, visits, ["machine_code", "slot"])
    return sessionized.select(
        F.struct("machine_code", "visit_no").alias("visit"), "product_name"
    ).distinct()


def products_bought_together(
    book: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Return product pairs that co-occur in at least two visits. A ``lift`` above 1 means more often than chance."""
    baskets = materialize(build_visit_baskets(book, gap_seconds))
    basket_sizes = baskets.groupBy("visit").agg(F.count("*").alias("size"))
    multi_item_baskets = materialize(
        join_null_safe(
            baskets, basket_sizes.filter(F.col("size") > 1), ["visit"], "inner"
        )
    )
    product_counts = baskets.groupBy("product_name").count()
    pairs = _count_frequent_pairs(materialize(_deduplicate_baskets(multi_item_baskets)))
    pairs = join_null_safe(
        pairs, product_counts.toDF("product_a", "visits_a"), ["product_a"]
    )
    pairs = join_null_safe(
        pairs, product_counts.toDF("product_b", "visits_b"), ["product_b"]
    )
    lift = (
        F.col("visits")
        / F.col("visits_a")
        * scalar_aggregate(basket_sizes, F.count("*"))
        / F.col("visits_b")
    )
    return pairs.select("product_a", "product_b", "visits", lift.alias("lift"))


def _deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Prune products that appear in only one basket, then merge identical baskets and recompute their ``size``.

    ``weight`` is the number of visits merged. Very large baskets are not merged and keep their original ``size``.
    """
    frequent_products = (
        baskets.groupBy("product_name").count().filter(F.col("count") > 1)
    )
    pruned = join_null_safe(baskets, frequent_products, ["product_name"], "left_semi")
    is_small = F.col("size") <= PRODUCTS_PER_TASK
    merged = (
        pruned.filter(is_small)
        .groupBy("visit")
        .agg(F.sort_array(F.collect_list("product_name")).alias("products"))
        .groupBy("products")
        .agg(F.min("visit").alias("visit"), F.count("*").alias("weight"))
        .select(
            "visit",
            F.size("products").alias("size"),
            "weight",
            F.explode("products").alias("product_name"),
        )
    )
    return merged.unionByName(pruned.filter(~is_small).withColumn("weight", F.lit(1)))


def _count_frequent_pairs(baskets: DataFrame) -> DataFrame:
    """Return the exact co-occurrence count (``visits``) of each pair that appears in at least two visits.

    A machine that sells continuously produces one huge visit with too many pairs to enumerate. A frequent pair
    must occur in a visit other than its first product's largest, so candidates are generated from the other
    visits only, and the largest visit is then checked for just those candidates.
    """
    largest_visits = baskets.groupBy(F.col("product_name").alias("product_a")).agg(
        F.max(F.when(F.col("weight") == 1, F.struct("size", "visit")))["visit"].alias(
            "largest_visit"
        )
    )
    num_salts = F.ceil(F.col("size") / PRODUCTS_PER_TASK)
    salted_left = (
        join_null_safe(
            baskets.withColumnRenamed("product_name", "product_a"),
            largest_visits,
            ["product_a"],
        )
        .filter(~F.equal_null("visit", "largest_visit"))
        .select(
            "visit",
            "product_a",
            "largest_visit",
            F.pmod(F.xxhash64("product_a"), num_salts).alias("task"),
        )
    )
    basket_items = baskets.withColumnRenamed("product_name", "product_b")
    replicated_right = basket_items.select(
        "visit",
        "product_b",
        "weight",
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("task"),
    )
    candidates = (
        salted_left.join(replicated_right, ["visit", "task"])
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b", F.col("largest_visit").alias("visit"))
        .agg(F.sum("weight").alias("count"))
    )
    with_largest_visit = join_null_safe(
        candidates, basket_items, ["visit", "product_b"]
    )
    visit_count = F.col("count") + F.isnotnull("size").cast("long")
    return with_largest_visit.select(
        "product_a", "product_b", visit_count.alias("visits")
    ).filter(F.col("visits") >= 2)
