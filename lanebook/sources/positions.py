"""Row numbering for text files that avoids a window over all the rows of a file.

Spark reads a file in blocks, and rows within a block get consecutive IDs. Per-block row counts therefore
give each block's starting offset, and only those counts pass through a window function.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanebook.scratch import materialize

BLOCK_KEY = ["file_path", "block_start"]


def block_columns() -> list[Column]:
    """Return the ``BLOCK_KEY`` columns identifying a row's source block. Select these directly from a file scan."""
    return [
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
    ]


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    *,
    per_file: bool,
    describe: Callable[[DataFrame], DataFrame] = lambda x: x
) -> DataFrame:
    """Add 1-based row numbers to an unshuffled ``df``, either per file or across all files in path order.

    ``describe`` receives one row per block and may add columns derived from ``file_path``. The input is
    materialized once so that the counts and IDs come from the same file scan.
    """
    materialized_df = materialize(
        df.withColumn("read_id", F.monotonically_increasing_id())
    )
    blocks_df = materialized_df.groupBy(*BLOCK_KEY).agg(
        F.count("*").alias("rows"), F.max("read_id").alias("last_id")
    )
    block_window = (Window.partitionBy("file_path") if per_file else Window).orderBy(
        *BLOCK_KEY
    )
    offset = (F.sum("rows").over(block_window) - F.col("last_id")).alias("shift")
    offsets_df = materialize(describe(blocks_df.select(*BLOCK_KEY, offset)))
    numbered_df = materialized_df.join(offsets_df, BLOCK_KEY).withColumn(
        output_col, F.col("read_id") + F.col("shift")
    )
    return numbered_df.drop(*BLOCK_KEY, "read_id", "shift")
