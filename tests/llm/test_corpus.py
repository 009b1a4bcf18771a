import pytest
from pyspark.sql import functions as F

from lanebook.llm.corpus import only, text_key, join_document_results, without
from lanebook.scratch import materialize
from tests.llm.support import corpus
from tests.support import get_query_plan, settings, values


@pytest.mark.parametrize("limit", [1000, 10], ids=["broadcast", "shuffled"])
def test_results_join_to_matching_documents_with_broadcast_or_shuffle(
    spark, monkeypatch, limit
):
    monkeypatch.setattr("lanebook.llm.corpus.BROADCAST_BYTES", limit)
    matched_rows = [(1, "a"), (None, None)]
    unmatched_rows = [(1, "b"), (2, "a"), (None, "")]
    documents_df = corpus(spark, matched_rows + unmatched_rows, clashing=True)
    results_df = materialize(corpus(spark, matched_rows).select("doc_id", text_key()))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df, result_column = join_document_results(
            documents_df, results_df, F.lit(32)
        )
        assert ("Broadcast" in get_query_plan(joined_df)) == (limit == 1000)
        assert (
            values(joined_df.filter(F.isnotnull(result_column)), "doc_id", "text")
            == matched_rows
        )
        assert values(only(documents_df, results_df), "doc_id", "text") == matched_rows
        assert (
            values(without(documents_df, results_df), "doc_id", "text")
            == unmatched_rows
        )
