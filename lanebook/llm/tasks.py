"""Apply Python functions to texts inside Spark tasks, in blocks of bounded size."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lanebook.session import is_local

# Bytes of text, or list elements, that a task processes at once. A single larger value gets its own block.
BLOCK_SIZE = 2 * 1024 * 1024

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def add_package_to_worker_path() -> None:
    """Make this package importable by the Python workers of a local session, regardless of the working directory.

    On a cluster the package is installed or shipped with ``--py-files``.
    """
    spark_context = SparkSession.active().sparkContext
    root = str(Path(__file__).resolve().parents[2])
    python_paths = [
        path
        for path in spark_context.environment.get("PYTHONPATH", "").split(os.pathsep)
        if path
    ]
    if is_local(spark_context.master) and root not in python_paths:
        spark_context.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])


def limit_arrow_batch_size() -> None:
    """Limit the session's Arrow batches to two blocks, unless the batch size is already configured.

    By default a batch can reach 64 MB, and the JVM and the worker each hold multiple off-heap copies of it.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, str(2 * BLOCK_SIZE))


def apply_in_blocks(
    function: Callable[[pa.Array], pa.Array], column: Column | str, return_type: str
) -> Column:
    """Apply ``function`` to blocks of a string or list column in an Arrow UDF. It must return one result per value."""
    add_package_to_worker_path()
    limit_arrow_batch_size()

    @F.arrow_udf(return_type)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in block_bounds(batch):
                yield function(batch[start:end])
                # Workers are reused across tasks, and Arrow would otherwise retain its peak memory indefinitely.
                pa.default_memory_pool().release_unused()

    return process_blocks(column)


def block_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Return the (start, end) indices that split strings or lists into consecutive blocks of about ``BLOCK_SIZE``."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    block_numbers = (
        np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // BLOCK_SIZE
    )
    return pairwise(
        [*np.unique(block_numbers, return_index=True)[1].tolist(), len(values)]
    )


def to_list_array(
    lengths: np.ndarray | list[int], values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
