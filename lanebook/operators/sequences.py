"""Order-dependent operators that avoid sending all rows of a skewed key to one task.

A window partitioned by machine or order key fails when one key holds a third of the table. These
operators therefore count rows per key first. Non-skewed keys use a plain window and one shuffle.
Skewed keys are split into consecutive chunks that are processed in parallel, and only one summary row
per chunk passes through the window partitioned by key.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanebook.functions.clock import SECONDS_PER_DAY, time_bucket
from lanebook.operators.keyed import join_null_safe, shuffle_partitions
from lanebook.scratch import materialize

# Keys with more rows than this are treated as skewed and split into chunks.
LARGE_KEY_ROWS = 10_000

Transform = Callable[[DataFrame], DataFrame]


def _apply_with_skew_split(
    df: DataFrame, keys: list[str], default_fn: Transform, skewed_fn: Transform
) -> DataFrame:
    """Apply ``skewed_fn`` to skewed keys and ``default_fn`` to the rest. Both must produce the same result."""
    key_counts_df = df.groupBy(*keys).count()
    skewed_keys_df = materialize(
        key_counts_df.filter(F.col("count") > LARGE_KEY_ROWS).select(*keys)
    )
    if skewed_keys_df.isEmpty():
        return default_fn(df)
    return default_fn(
        join_null_safe(df, skewed_keys_df, keys, "left_anti")
    ).unionByName(skewed_fn(join_null_safe(df, skewed_keys_df, keys, "left_semi")))


def find_runs(
    df: DataFrame,
    keys: list[str],
    position: Column,
    value: Column,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Find maximal runs of equal ``value`` per key (gaps and islands), ordered by ``position``, then ``value``.

    Each output row has the ``keys``, a 1-based ``run_no``, the ``value``, the ``first`` and ``last`` position,
    the row count (``rows``) and the totals of the ``sums`` columns. ``previous_value`` is the previous run's
    value and ``next_first`` is the next run's first position, or null if there is no such run. ``position``
    and ``value`` must not be null; wrap nullable columns in a struct.
    """
    sum_cols = ["rows", *sums]
    points_df = df.select(
        *keys,
        position.alias("position"),
        value.alias("value"),
        F.lit(1).alias("rows"),
        *sums,
    )
    return _apply_with_skew_split(
        points_df,
        keys,
        lambda non_skewed_df: _find_runs_within_groups(non_skewed_df, keys, sum_cols),
        lambda skewed_df: _find_runs_across_chunks(skewed_df, keys, sum_cols),
    )


def _sum_columns(sum_cols: list[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in sum_cols]


def _find_runs_within_groups(
    points_df: DataFrame, group_cols: list[str], sum_cols: list[str]
) -> DataFrame:
    position_window = Window.partitionBy(*group_cols).orderBy("position", "value")
    run_window = Window.partitionBy(*group_cols).orderBy("run_no")
    is_run_start = ~F.col("value").eqNullSafe(F.lag("value").over(position_window))
    return (
        points_df.withColumn("opens_run", is_run_start)
        .withColumn("run_no", F.count_if("opens_run").over(position_window))
        .groupBy(*group_cols, "run_no", "value")
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            *_sum_columns(sum_cols),
        )
        .withColumns(
            {
                "previous_value": F.lag("value").over(run_window),
                "next_first": F.lead("first").over(run_window),
            }
        )
    )


def _find_runs_across_chunks(
    points_df: DataFrame, keys: list[str], sum_cols: list[str]
) -> DataFrame:
    # Range partitioning samples the rows, so chunks are balanced for any distribution of positions.
    # Pre-aggregate identical points, because it cannot split them across partitions.
    chunked_df = (
        points_df.groupBy(*keys, "position", "value")
        .agg(*_sum_columns(sum_cols))
        .repartitionByRange(shuffle_partitions(points_df), *keys, "position", "value")
        .withColumn("chunk", F.spark_partition_id())
    )
    partial_runs_df = materialize(
        _find_runs_within_groups(chunked_df, [*keys, "chunk"], sum_cols)
    )

    boundaries_df = partial_runs_df.groupBy(*keys, "chunk").agg(
        F.min("first").alias("opening_position"),
        F.min_by("value", "run_no").alias("opening_value"),
        F.max_by("value", "run_no").alias("closing_value"),
        F.count("*").alias("pieces"),
    )
    chunk_window = Window.partitionBy(*keys).orderBy("chunk")
    continues_run = F.col("opening_value").eqNullSafe(F.col("value_before")).cast("int")
    chunk_offsets_df = boundaries_df.withColumn(
        "value_before", F.lag("closing_value").over(chunk_window)
    ).select(
        *keys,
        "chunk",
        "value_before",
        F.lead("opening_position").over(chunk_window).alias("position_after"),
        (
            F.sum(F.col("pieces") - continues_run).over(chunk_window) - F.col("pieces")
        ).alias("runs_before"),
    )
    return (
        join_null_safe(partial_runs_df, chunk_offsets_df, [*keys, "chunk"])
        .groupBy(
            *keys, (F.col("runs_before") + F.col("run_no")).alias("run_no"), "value"
        )
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *_sum_columns(sum_cols),
            F.min_by(F.coalesce("previous_value", "value_before"), "chunk").alias(
                "previous_value"
            ),
            F.max_by(F.coalesce("next_first", "position_after"), "chunk").alias(
                "next_first"
            ),
        )
    )


class _RunningAggregate(NamedTuple):
    """An aggregate function and a function that merges two partial results, either of which may be null."""

    aggregate: Callable[[str], Column]
    merge: Callable[[str, str], Column]


_LATEST = _RunningAggregate(F.max, F.greatest)
_TOTAL = _RunningAggregate(
    F.sum, lambda left, right: F.coalesce(F.col(left) + F.col(right), left, right)
)


def as_of_join(df: DataFrame, events_df: DataFrame, keys: list[str]) -> DataFrame:
    """Add to each row the ``value`` of its key's latest event at or before the row's ``time``.

    Both inputs must have a wall-clock ``time`` column. Ties on time are resolved by taking the greatest value.
    """
    timestamped_df = events_df.withColumn("value", F.struct("time", "value"))
    return _with_running_aggregate(df, timestamped_df, keys, _LATEST).withColumn(
        "value", F.col("value.value")
    )


def sum_between(
    df: DataFrame, events_df: DataFrame, keys: list[str], start: Column, end: Column
) -> DataFrame:
    """Add to each row the sum of ``value`` over its key's events with ``start < time <= end``.

    The sum is the difference of two running totals, so the cost is linear in rows plus events regardless
    of how many ranges overlap. ``df`` must not contain duplicate rows.
    """
    return _sum_between(
        df,
        start,
        end,
        lambda bounds_df: _with_running_aggregate(bounds_df, events_df, keys, _TOTAL),
    )


def sum_between_dates(
    df: DataFrame, events_df: DataFrame, keys: list[str], start: Column, end: Column
) -> DataFrame:
    """Compute ``sum_between`` for a date-typed ``time`` column.

    Events are pre-aggregated map-side by key and date and filtered to the keys in ``df``. Each key then has
    at most one event per date, so no skew handling is needed.
    """
    daily_df = events_df.groupBy(*keys, "time").agg(F.sum("value").alias("value"))
    # Repeated keys compress very well on disk, so without the hint Spark would broadcast millions of them.
    matched_df = join_null_safe(
        daily_df, df.select(*keys).distinct().hint("merge"), keys, "left_semi"
    )

    def add_running_total(bounds_df: DataFrame) -> DataFrame:
        return _filter_probe_rows(
            _accumulate_in_single_window(
                _build_timeline(bounds_df, matched_df, keys), keys, _TOTAL
            )
        )

    return _sum_between(df, start, end, add_running_total)


def _sum_between(
    df: DataFrame, start: Column, end: Column, add_running_total: Transform
) -> DataFrame:
    bounds = F.array(
        F.struct(start.alias("time"), F.lit(-1).alias("sign")),
        F.struct(F.greatest(start, end).alias("time"), F.lit(1).alias("sign")),
    )
    bound_totals_df = add_running_total(df.select("*", F.inline(bounds)))
    return bound_totals_df.groupBy(*df.columns).agg(
        F.sum(F.col("sign") * F.zeroifnull("value")).alias("value")
    )


def _with_running_aggregate(
    probes_df: DataFrame, events_df: DataFrame, keys: list[str], agg: _RunningAggregate
) -> DataFrame:
    """Add ``value`` to each probe row: the running aggregate of its key's events at or before its ``time``."""

    def accumulate_skewed(df: DataFrame) -> DataFrame:
        return join_null_safe(
            df.drop("value"),
            _accumulate_in_daily_chunks(df, keys, agg),
            [*keys, "time"],
        )

    timeline_df = _build_timeline(probes_df, events_df, keys)
    return _filter_probe_rows(
        _apply_with_skew_split(
            timeline_df,
            keys,
            lambda df: _accumulate_in_single_window(df, keys, agg),
            accumulate_skewed,
        )
    )


def _build_timeline(
    probes_df: DataFrame, events_df: DataFrame, keys: list[str]
) -> DataFrame:
    flagged_df = probes_df.withColumn("is_probe", F.lit(True))
    return flagged_df.unionByName(
        events_df.select(*keys, "time", "value"), allowMissingColumns=True
    )


def _filter_probe_rows(timeline_df: DataFrame) -> DataFrame:
    return timeline_df.filter("is_probe").drop("is_probe")


def _accumulate_in_single_window(
    timeline_df: DataFrame, keys: list[str], agg: _RunningAggregate
) -> DataFrame:
    return timeline_df.withColumn(
        "value", agg.aggregate("value").over(Window.partitionBy(*keys).orderBy("time"))
    )


def _accumulate_in_daily_chunks(
    timeline_df: DataFrame, keys: list[str], agg: _RunningAggregate
) -> DataFrame:
    """Compute the running aggregate at each distinct time, in daily chunks of at most 86,400 whole seconds."""
    points_df = materialize(
        timeline_df.groupBy(*keys, "time")
        .agg(agg.aggregate("value").alias("value"))
        .withColumn("day", time_bucket(F.col("time"), SECONDS_PER_DAY))
    )
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_days_df = (
        points_df.groupBy(*keys, "day")
        .agg(agg.aggregate("value").alias("value"))
        .select(
            *keys,
            "day",
            agg.aggregate("value").over(prior_days_window).alias("before_day"),
        )
    )
    intraday_value = agg.aggregate("value").over(
        Window.partitionBy(*keys, "day").orderBy("time")
    )
    joined_df = join_null_safe(
        points_df.withColumn("in_day", intraday_value), prior_days_df, [*keys, "day"]
    )
    return joined_df.select(
        *keys, "time", agg.merge("before_day", "in_day").alias("value")
    )
