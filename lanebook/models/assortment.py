"""Recommend products that a machine does not carry, based on the sales of similar machines.

A machine's signature is its most distinctive products, weighted as in TF-IDF: a high share of its orders, but sold
by few machines. Machines that share a signature product form a peer group, which avoids pairwise comparisons and
lets the groups scale in number and size with the fleet. Candidates are the top products of each group, and of the
fleet, that the machine does not carry; they are then scored across all the machine's groups.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanebook.functions.text import empty_to_null
from lanebook.operators.book import dated_sales, latest_day, named_products
from lanebook.operators.keyed import join_null_safe, scalar_aggregate
from lanebook.operators.stock import MACHINE_PRODUCT_KEYS
from lanebook.scratch import materialize

NUM_RECOMMENDATIONS = 5
SIGNATURE_PRODUCTS = 8

# Preferences change over time, so order weights decay exponentially with this half-life.
HALF_LIFE_DAYS = 28

# Weight of the fleet-wide prior, as an equivalent number of peers.
FLEET_WEIGHT = 10

# Sentinel key for the peer group containing every machine. It cannot collide with a product name.
_FLEET_GROUP = ""


def recommend_products(
    book: DataFrame, stock: DataFrame | None = None, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return up to ``top_k`` recommended products per machine, excluding any that it stocks or has ever sold.

    ``score`` is the product's expected order share among all the machine's peers, including non-carriers, so it rewards
    both coverage and sales. ``because_of`` is the signature product whose peer group contributes most to the score.
    """
    return _recommend(
        materialize(_get_carried_products(book, stock)), top_k, SIGNATURE_PRODUCTS
    )


def evaluate_hit_rates(book: DataFrame, top_k: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return one row of leave-one-out metrics, holding out one product by hash from each machine that sells several.

    ``hit_rate`` is how often the held-out product is recommended. ``popularity_hit_rate`` is the same metric
    for a baseline that recommends the fleet's best sellers.
    """
    carried = materialize(_get_carried_products(book, None).filter(F.col("orders") > 0))
    sampled_product = F.min_by("product_name", F.xxhash64(*MACHINE_PRODUCT_KEYS)).alias(
        "product_name"
    )
    machines = carried.groupBy("machine_code").agg(
        sampled_product, F.count("*").alias("products")
    )
    holdout = materialize(machines.filter(F.col("products") > 1))
    train = materialize(carried.join(holdout, MACHINE_PRODUCT_KEYS, "left_anti"))

    def compute_hit_rate(signature_size: int) -> Column:
        hits = _recommend(train, top_k, signature_size).join(
            holdout, MACHINE_PRODUCT_KEYS, "left_semi"
        )
        return F.try_divide(scalar_aggregate(hits, F.count("*")), F.col("machines"))

    summary = holdout.agg(F.count("*").alias("machines"))
    return summary.withColumns(
        {
            "hit_rate": compute_hit_rate(SIGNATURE_PRODUCTS),
            "popularity_hit_rate": compute_hit_rate(0),
        }
    )


def _recommend(carried: DataFrame, top_k: int, signature_size: int) -> DataFrame:
    machines = carried.groupBy("machine_code").agg(
        F.count("*").alias("products"), F.sum("orders").alias("all_orders")
    )
    share = (F.col("orders") / F.col("all_orders")).alias("share")
    order_shares = join_null_safe(
        carried.filter(F.col("orders") > 0), machines, ["machine_code"]
    ).select(*MACHINE_PRODUCT_KEYS, share)
    members = materialize(
        join_null_safe(
            _assign_peer_groups(machines, order_shares, signature_size),
            machines,
            ["machine_code"],
        )
    )
    group_rankings = materialize(_rank_group_products(members, order_shares))

    # Each carried product excludes at most one candidate, so only a group's first (products + top_k) ranks are needed.
    candidate_ranks = members.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.col("products") + top_k))
    )
    candidates = (
        join_null_safe(candidate_ranks, group_rankings, ["group", "place"], "inner")
        .select(*MACHINE_PRODUCT_KEYS)
        .distinct()
    )
    new_candidates = candidates.join(carried, MACHINE_PRODUCT_KEYS, "left_anti")
    candidate_stats = join_null_safe(
        new_candidates.join(members, "machine_code"),
        group_rankings,
        ["group", "product_name"],
    )

    # Weighted mean over each group's other members, with the fleet counted as a fixed number of average machines.
    is_fleet = F.col("group") == _FLEET_GROUP
    weighted_share = F.col("shares") * F.when(
        is_fleet, FLEET_WEIGHT / F.col("peers")
    ).otherwise(F.col("weight"))
    group_weight = F.when(is_fleet, FLEET_WEIGHT).otherwise(
        F.col("weight") * (F.col("peers") - 1)
    )
    top_group = F.max(
        F.when(
            ~is_fleet & (weighted_share > 0),
            F.struct(F.round(weighted_share, 12), "group"),
        )
    )["group"]
    score = F.sum(weighted_share) / F.sum(group_weight)
    scored = candidate_stats.groupBy(*MACHINE_PRODUCT_KEYS).agg(
        score.alias("score"), top_group.alias("because_of")
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("machine_code").orderBy(*_ranking_sort_keys("score")))
        .alias("rank")
    )
    return scored.select(
        "machine_code", rank, "product_name", "score", "because_of"
    ).filter(F.col("rank") <= top_k)


def _ranking_sort_keys(metric_col: str) -> list[Column]:
    """Return the ranking sort keys, rounded so that floating-point summation order cannot break a tie."""
    return [F.round(metric_col, 12).desc(), F.col("product_name")]


def _assign_peer_groups(
    machines: DataFrame, order_shares: DataFrame, signature_size: int
) -> DataFrame:
    """Return one row per machine and ``group``, with the group size (``peers``) and the per-peer ``weight``."""
    seller_counts = (
        order_shares.groupBy("product_name")
        .agg(F.count("*").alias("sellers"))
        .filter(F.col("sellers") > 1)
    )
    idf = F.log((scalar_aggregate(machines, F.count("*")) + 1) / F.col("sellers"))
    weighted_products = join_null_safe(
        order_shares, seller_counts, ["product_name"], "inner"
    ).withColumn("weight", F.sqrt("share") * idf)
    rank = F.row_number().over(
        Window.partitionBy("machine_code").orderBy(*_ranking_sort_keys("weight"))
    )
    signatures = weighted_products.withColumn("place", rank).filter(
        F.col("place") <= signature_size
    )
    members = signatures.select(
        "machine_code", F.col("product_name").alias("group"), "weight"
    ).unionByName(
        machines.select("machine_code", F.lit(_FLEET_GROUP).alias("group")),
        allowMissingColumns=True,
    )
    return join_null_safe(
        members, members.groupBy("group").agg(F.count("*").alias("peers")), ["group"]
    )


def _rank_group_products(members: DataFrame, order_shares: DataFrame) -> DataFrame:
    """Sum each product's order ``shares`` per group, and add its rank within the group as ``place``."""
    group_shares = (
        members.join(order_shares, "machine_code")
        .groupBy("group", "product_name")
        .agg(F.sum("share").alias("shares"))
    )
    return group_shares.withColumn(
        "place",
        F.row_number().over(
            Window.partitionBy("group").orderBy(*_ranking_sort_keys("shares"))
        ),
    )


def _strip_leading_zeros(code_col: str) -> Column:
    return empty_to_null(F.ltrim(code_col, F.lit("0"))).alias("number")


def _get_carried_products(book: DataFrame, stock: DataFrame | None) -> DataFrame:
    """Return the products that each machine sells or stocks, with their time-decayed count of ``orders``.

    Orders are attributed to the most common name for their product number. The original name is also kept,
    with zero orders, so that a machine is not recommended another spelling of a product it already carries.
    """
    # Cap the decay so that one far-future date cannot reduce every other order's weight to zero.
    half_lives = F.least(
        F.datediff(latest_day(book).scalar(), "order_date") / HALF_LIFE_DAYS, F.lit(100)
    )
    sales = named_products(dated_sales(book)).withColumn(
        "weight", F.pow(F.lit(0.5), half_lives)
    )
    product_orders = sales.groupBy(
        *MACHINE_PRODUCT_KEYS, _strip_leading_zeros("product_number")
    ).agg(F.sum("weight").alias("orders"))
    canonical_names = (
        product_orders.filter(F.isnotnull("number"))
        .groupBy("number", "product_name")
        .agg(F.sum("orders").alias("orders"))
        .groupBy("number")
        .agg(
            F.max(F.struct("orders", "product_name"))["product_name"].alias(
                "usual_name"
            )
        )
    )
    if stock is not None:
        product_orders = product_orders.union(
            stock.select(
                *MACHINE_PRODUCT_KEYS,
                _strip_leading_zeros("product_code"),
                F.lit(0).alias("orders")
            )
        )
    name_variants = F.array(
        F.struct(
            F.coalesce("usual_name", "product_name").alias("product_name"), "orders"
        ),
        F.struct("product_name", F.lit(0).alias("orders")),
    )
    exploded = join_null_safe(product_orders, canonical_names, ["number"]).select(
        "machine_code", F.inline(name_variants)
    )
    valid_products = named_products(exploded).filter(F.col("machine_code") != "")
    return valid_products.groupBy(*MACHINE_PRODUCT_KEYS).agg(
        F.sum("orders").alias("orders")
    )
