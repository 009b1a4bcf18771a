"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration replaces every node with the minimum of its neighbourhood under some ordering. A random ordering
shrinks any graph by a constant factor on average, so even a long chain converges in a logarithmic number of
iterations, each with fewer edges than the last. Every ordering is used twice, which collapses a star of any
size. The first is the natural ordering of the nodes, which resolves most real-world components immediately.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanebook.operators.keyed import join_null_safe
from lanebook.scratch import materialize


def group_linked_members(links: DataFrame) -> DataFrame:
    """Group ``member`` values that are transitively connected by shared ``link`` values.

    Returns each member that is linked to another, with its group's minimum member as ``leader`` and
    the ``group_size``. Members that share a link are connected to their minimum rather than pairwise,
    so even a link shared by a third of all members produces only one edge per member.
    """
    distinct_links = links.select("member", "link").distinct()
    hubs = distinct_links.groupBy("link").agg(
        F.min("member").alias("hub"), F.count("*").alias("members")
    )
    hub_edges = join_null_safe(
        distinct_links, hubs.filter(F.col("members") > 1), ["link"], "inner"
    )
    components = connected_components(
        hub_edges.select(F.col("member").alias("a"), F.col("hub").alias("b"))
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("leader"), F.count("*").alias("group_size")
    )
    grouped_nodes = join_null_safe(components, groups, ["component"])
    return grouped_nodes.select(F.col("node").alias("member"), "leader", "group_size")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` for an edge list with columns ``a`` and ``b``.

    Self-loops are ignored. Each component is identified by an arbitrary one of its nodes.
    """
    edges = materialize(_canonicalize_edges(edges))
    mappings = []
    for iteration in count():
        mappings.append(materialize(_representatives(edges, seed=iteration // 2)))
        edges = materialize(
            _canonicalize_edges(
                _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
            )
        )
        if edges.isEmpty():
            break
    # Compose the mappings in reverse order to join small tables before large ones.
    components = mappings.pop()
    while mappings:
        components = _relabel(mappings.pop(), "component", components)
    return materialize(components)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, ordered by hash (by value for seed 0)."""
    ranks = {
        endpoint: F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        for endpoint in ("a", "b")
    }
    endpoints = [
        F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))
        for endpoint, rank in ranks.items()
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("label")
    )
    return (
        join_null_safe(df, labels, [column])
        .withColumn(column, F.coalesce("label", column))
        .drop("label")
    )
