"""Shared corpus helpers for building document keys and joining per-document results back to their rows.

A document's key is its ``doc_id`` plus a hash of its text. Rows with a null or duplicate id can therefore
still be distinguished, while rows with the same id and text share one result.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_KEY_COLUMNS = ["doc_id", "text_key"]

# Broadcast result tables up to this size to avoid shuffling the document text.
BROADCAST_BYTES = 16 * 1024 * 1024


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{table_name}.parquet"))


def text_key() -> Column:
    """Return the text hash column used in ``DOCUMENT_KEY_COLUMNS``."""
    return F.xxhash64("text").alias("text_key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column, fields: list[str]) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    struct_column = unique_column_name(df, "fields")
    return (
        df.withColumn(struct_column, struct)
        .withColumns({name: F.col(struct_column)[name] for name in fields})
        .drop(struct_column)
    )


def join_document_results(
    documents: DataFrame, results: DataFrame, row_bytes: Column
) -> tuple[DataFrame, str]:
    """Left-join materialized results, unique by document key, as a struct; return the DataFrame and column name.

    ``row_bytes`` estimates the size of a result row; the table is broadcast only if the total is small.
    """
    return _join_on_document_key(documents, results, row_bytes, "left")


def only(documents: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Keep documents that match a materialized table on ``DOCUMENT_KEY_COLUMNS`` (left semi join)."""
    return _join_on_document_key(
        documents, included_keys.select(*DOCUMENT_KEY_COLUMNS), F.lit(32), "left_semi"
    )[0]


def without(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop documents that match a materialized table on ``DOCUMENT_KEY_COLUMNS`` (left anti join)."""
    return _join_on_document_key(
        documents, excluded_keys.select(*DOCUMENT_KEY_COLUMNS), F.lit(32), "left_anti"
    )[0]


def _join_on_document_key(
    documents: DataFrame, results: DataFrame, row_bytes: Column, how: str
) -> tuple[DataFrame, str]:
    struct_column = unique_column_name(documents, "finding")
    result_structs = results.select(F.struct("*").alias(struct_column))
    if (results.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        result_structs = F.broadcast(result_structs)
    join_condition = F.col("doc_id").eqNullSafe(F.col(struct_column)["doc_id"]) & (
        F.xxhash64("text") == F.col(struct_column)["text_key"]
    )
    return documents.join(result_structs, join_condition, how), struct_column
