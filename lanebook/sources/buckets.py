"""Bucketed Parquet directories for shuffle-free joins on the bucket key.

Spark keeps bucketing metadata only in its catalog, so a directory is temporarily registered as an
external table while it is written or opened.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanebook.sources.storage import StoragePath


def write_bucketed(
    df: DataFrame, folder: StoragePath, key: str, num_buckets: int, sort_by: list[str]
) -> None:
    """Write ``df`` to a new directory with one sorted file per bucket."""
    writer = (
        df.repartition(num_buckets, key)
        .write.bucketBy(num_buckets, key)
        .sortBy(*sort_by)
    )
    with _temp_external_table(folder.spark) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=folder.absolute_uri())


def read_bucketed(
    folder: StoragePath, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read a directory written by ``write_bucketed``. The key and bucket count must match the write."""
    location = folder.absolute_uri().replace("\\", "\\\\").replace("'", "\\'")
    with _temp_external_table(folder.spark) as table_name:
        folder.spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return folder.spark.table(table_name)


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table keeps its files."""
    table_name = f"lanebook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
