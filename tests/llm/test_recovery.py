"""Check that partition-sensitive queries return the same results when shuffle output is lost mid-run."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from lanebook.llm import queries
from tests.support import values


@pytest.mark.parametrize(
    "query",
    [queries.indexed_documents, queries.document_shards, queries.nearest_embeddings],
)
def test_query_recovers_from_shuffle_output_loss(spark, small_corpus, query):
    def run_query() -> list:
        return values(query(spark, small_corpus))

    expected = run_query()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_query)
        # Spark aborts a stage after four consecutive failed attempts.
        for _ in range(3):
            wait([future], timeout=0.4)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert future.result() == expected
