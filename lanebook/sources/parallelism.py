"""Helpers to maintain parallelism when Spark's input size estimates are misleading, and to avoid recomputation."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanebook.sources.storage import StoragePath

KIB = 1024
MIB = 1024 * KIB

# Parquet writers rarely use a smaller row group size, and Spark cannot split a row group.
ROW_GROUP_BYTES = 128 * MIB

# Below this input size, write time is dominated by the cost of opening files.
SMALL_INPUT_BYTES = 16 * MIB


def repartition_if_needed(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan across all cores if its files have too few row groups to use half of the cores.

    Text compresses about 10x, so one small file can take minutes to parse. Large inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = _is_input_within_limit(
        df, num_cores // 2 * ROW_GROUP_BYTES, least_per_file=ROW_GROUP_BYTES
    )
    return df.repartition(num_cores, *unique_key) if needs_repartition else df


def rebalance_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Cluster rows by output partition into evenly sized tasks.

    The rebalance hint splits a skewed partition across tasks. Small inputs are repartitioned instead,
    because the hint would coalesce them into a single task that opens its many output files sequentially.
    """
    if _is_input_within_limit(df, SMALL_INPUT_BYTES, least_per_file=64 * KIB):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_column
        )
    return df.hint("rebalance", partition_column)


def _is_input_within_limit(df: DataFrame, max_bytes: int, least_per_file: int) -> bool:
    """Return whether ``df`` reads from files totalling at most ``max_bytes``, stopping early once over the limit."""
    total_bytes = 0
    # DataFrame.inputFiles would first copy every path out of the JVM, and there may be millions.
    for uri in df._jdf.inputFiles():
        total_bytes += max(
            StoragePath(df.sparkSession, unquote(uri)).size(), least_per_file
        )
        if total_bytes > max_bytes:
            return False
    return total_bytes > 0


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so predicate pushdown cannot inline the expression into every filter on it."""
    return F.explode(F.array(value))
