import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lanebook.llm.tasks import (
    BATCH_BYTES_CONFIG_KEY,
    BLOCK_SIZE,
    limit_arrow_batch_size,
)


@pytest.fixture
def settings(spark):
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    yield spark.conf
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)


def test_limits_arrow_batch_size_for_long_texts(spark, settings):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    limit_arrow_batch_size()
    texts = spark.range(100, 300, numPartitions=1).select(
        F.repeat(F.col("id").cast("string"), 40_000).alias("text")
    )
    max_bytes, row_count = (
        texts.select(batch_bytes("text").alias("size"))
        .agg(F.max("size"), F.count("*"))
        .first()
    )
    assert max_bytes < 3 * BLOCK_SIZE and row_count == 200


def test_preserves_user_configured_batch_size(settings):
    settings.set(BATCH_BYTES_CONFIG_KEY, "32m")
    limit_arrow_batch_size()
    assert settings.get(BATCH_BYTES_CONFIG_KEY) == "32m"
