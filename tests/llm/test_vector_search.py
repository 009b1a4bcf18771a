import math

import numpy as np
import pyarrow as pa
import pytest

from lanebook.llm.queries import nearest_embeddings
from lanebook.llm.queries_sql import NEAREST_EMBEDDINGS_SQL
from lanebook.llm.vector_search import (
    Page,
    TopKResults,
    build_index_pages,
    quantize_vectors,
    search_top_k,
)
from tests.support import assert_same_table, get_query_plan, run_sql, values


def make_vector_df(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.float64()))
    table = pa.table({"vec_id": ids, "embedding": vectors, "vector": ids, "rank": ids})
    return quantize_vectors(spark.createDataFrame(table).repartition(3), "embedding", 1)


def brute_force_knn(rows, k: int) -> list[tuple]:
    neighbors = []
    for query_id, query in rows:
        candidates = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(candidates[:k], 1)
        ]
    return sorted(neighbors)


@pytest.mark.parametrize("largest", [2, 200, 2**28])
def test_search_is_exact_across_pages_and_blocks_with_ties(spark, largest):
    matrix = np.random.default_rng(largest).integers(-largest, largest, (300, 7))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors = make_vector_df(spark, rows)
    result = search_top_k(
        build_index_pages(vectors, page_components=400),
        vectors,
        5,
        block_components=500,
    )
    assert values(result) == brute_force_knn(rows, 5)


def test_handles_mixed_dimensions_and_skips_invalid_vectors(spark):
    valid_rows = [(1, [1, 2]), (2, []), (3, [3, 1, 4]), (-4, [-1])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf]),
        (None, [9.0, 9.0]),
    ]
    vectors = make_vector_df(spark, valid_rows + invalid_rows)
    assert values(
        search_top_k(build_index_pages(vectors), vectors, 5)
    ) == brute_force_knn(valid_rows, 5)


def test_deduplicates_queries_but_not_candidates(spark):
    vectors = make_vector_df(spark, [(1, [2]), (1, [2]), (2, [3])])
    assert values(search_top_k(build_index_pages(vectors), vectors, 5)) == [
        (1, 1, 2, 6),
        (2, 1, 1, 6),
        (2, 2, 1, 6),
    ]


def test_empty_and_single_row_inputs_return_no_neighbors(spark):
    for rows in ([], [(0, [1.0])]):
        vectors = make_vector_df(spark, rows)
        assert values(search_top_k(build_index_pages(vectors), vectors, 5)) == []


def test_upper_bounds_prune_most_exact_vector_reads():
    class ReadCountingArray(np.ndarray):
        read = 0

        def __matmul__(self, query):
            ReadCountingArray.read += len(self)
            return np.asarray(self) @ query

    matrix = np.floor(np.random.default_rng(1).normal(0, 32, (8000, 64))).astype(
        np.int64
    )
    query = matrix[0]
    base_page = Page.from_row(Page.build(np.arange(8000), matrix).to_row())
    page = Page(
        base_page.ids,
        base_page.exact.view(ReadCountingArray),
        base_page.edges,
        base_page.cells,
    )
    upper_bounds = page.corners() @ np.concatenate(
        [np.minimum(query, 0), np.maximum(query, 0)]
    )
    assert (upper_bounds >= matrix @ query).all()
    assert (
        page.read_best(query, np.arange(8000), upper_bounds, 5)[1].tolist()
        == sorted(matrix @ query, reverse=True)[:5]
    )
    assert ReadCountingArray.read < 2000


def test_results_from_earlier_pages_prune_later_candidates(monkeypatch):
    candidates_by_page = []
    original_read_best = Page.read_best

    def read_best_spy(page, query, candidates, upper_bounds, k):
        candidates_by_page[-1] += len(candidates)
        return original_read_best(page, query, candidates, upper_bounds, k)

    monkeypatch.setattr(Page, "read_best", read_best_spy)
    matrix = np.floor(np.random.default_rng(2).normal(0, 32, (20_000, 32))).astype(
        np.int64
    )
    top_k = TopKResults(np.array([-1, -2]), matrix[:2], 5)
    for ids in np.split(np.arange(20_000), 20)[::-1]:
        candidates_by_page.append(0)
        top_k.scan(Page.build(ids, matrix[ids]))
    assert (
        top_k.ids.tolist()
        == np.argsort(-matrix[:2] @ matrix.T, kind="stable")[:, :5].tolist()
    )
    assert candidates_by_page[-1] < candidates_by_page[0] / 5


def test_query_matches_reference_sql_without_cross_join(spark, small_corpus):
    result = nearest_embeddings(spark, small_corpus)
    assert "Cartesian" not in get_query_plan(
        result
    ) and "Broadcast" not in get_query_plan(result)
    create_view_sql = (
        f"CREATE VIEW embeddings AS SELECT * FROM '{small_corpus}/embeddings.parquet';"
    )
    assert_same_table(
        result.toArrow(),
        run_sql(create_view_sql + NEAREST_EMBEDDINGS_SQL, small_corpus),
    )
