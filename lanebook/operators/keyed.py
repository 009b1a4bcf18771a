"""Per-key aggregation and join helpers that are resilient to data skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame, keys: list[str], order_by: list[str], **extra_aggs: Column
) -> DataFrame:
    """Return the last full row per key, ordered by ``order_by``, plus any ``extra_aggs``.

    Uses an aggregation rather than a window, so each task partially aggregates its rows before the shuffle.
    """
    return _select_row_per_key(F.max_by, df, keys, order_by, extra_aggs)


def first_per_key(
    df: DataFrame, keys: list[str], order_by: list[str], **extra_aggs: Column
) -> DataFrame:
    """Return the first full row per key. See ``last_per_key``."""
    return _select_row_per_key(F.min_by, df, keys, order_by, extra_aggs)


def _select_row_per_key(
    agg_func, df: DataFrame, keys: list[str], order_by: list[str], extra_aggs: dict
) -> DataFrame:
    row_struct = F.struct(*[name for name in df.columns if name not in keys])
    aggregates = [expr.alias(name) for name, expr in extra_aggs.items()]
    selected = df.groupBy(*keys).agg(
        agg_func(row_struct, F.struct(*order_by)).alias("picked"), *aggregates
    )
    return selected.select(*keys, "picked.*", *extra_aggs)


def join_null_safe(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key. Null keys match, as they do in ``groupBy``.

    Use this to join an aggregate back to its source rows. A plain join would reuse the aggregate's shuffle,
    which prevents adaptive query execution from splitting skewed partitions. A null-safe join adds its own
    shuffle on both sides, so a hot key can be spread across many tasks.
    """
    key_aliases = {key: f"lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(lookup_key))
        for key, lookup_key in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery, usable in filters and projections of any table."""
    return df.agg(aggregate).scalar()


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it to ``repartition`` prevents partition coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
