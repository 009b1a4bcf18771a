"""Readers that load input tables with their declared schemas."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanebook.schemas import INPUT_TABLES
from lanebook.sources.storage import StoragePath

# The order book and raw store do not exist before a fleet's first refresh. Any other missing input is an error.
_EMPTY_WHEN_MISSING = {"order_book", "raw_store"}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.range(1).select().to(schema).limit(0)


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` with the schema declared for ``table_name``."""
    schema = INPUT_TABLES[table_name]
    if table_name in _EMPTY_WHEN_MISSING and not StoragePath(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load an input table from ``<data_dir>/<table_name>.parquet``."""
    return read_input(
        spark, posixpath.join(data_dir, f"{table_name}.parquet"), table_name
    )


def read_input_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream the Parquet files that land in ``folder`` with the schema declared for ``table_name``."""
    return spark.readStream.schema(INPUT_TABLES[table_name]).parquet(folder)
