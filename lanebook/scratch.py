"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts lineage and survives the loss of executors. It also has a known size, so Spark
decides from real bytes, not estimates, whether it is small enough to broadcast.
"""

import os
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lanebook.session import is_local
from lanebook.sources.storage import StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[StoragePath | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> StoragePath:
    """Return the session's checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(os.path.join(tempfile.gettempdir(), "lanebook"))
        checkpoint_dir = sc.getCheckpointDir()
    return StoragePath(spark, checkpoint_dir)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory, deleted when the enclosing ``scratch_scope`` ends or else at application exit."""
    return _create_folder(spark, purpose).uri


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and return a DataFrame that reads from it."""
    return _write_table(df, _create_folder(df.sparkSession, "table"))


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate scratch tables it created."""
    table_dir = _create_folder(spark, "table")
    with scratch_scope(spark):
        return _write_table(build_fn(), table_dir)


def _write_table(df: DataFrame, table_dir: StoragePath) -> DataFrame:
    df.write.mode("append").parquet(table_dir.uri)
    return table_dir.spark.read.schema(df.schema).parquet(table_dir.uri)


def _create_folder(spark: SparkSession, purpose: str) -> StoragePath:
    scope = _scope.get()
    return (
        scope.new_folder(purpose)
        if scope
        else get_checkpoint_folder(spark).new_folder(purpose, remove_at_exit=True)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit, so they do not accumulate in streaming jobs."""
    with get_checkpoint_folder(spark).temporary_folder("scope") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)
