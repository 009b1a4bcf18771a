"""Exact top-k search by inner product over vector-approximation files (Weber, Schek and Blott, 1998).

Vectors are stored in pages. A page divides each dimension into 16 roughly equal-frequency cells and stores every
vector twice: as cell indices, at four bits per component, and as exact values. The cells give lower and upper bounds
on a vector's score. A search scans those bounds, then scores exact vectors in descending order of upper bound until
no remaining candidate can beat the k-th result.

Queries are split into blocks, and every block is joined with every page. Neither side is broadcast or collected.
Each task keeps a running top-k per query across pages, so it prunes more candidates as the scan progresses.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanebook.llm.tasks import add_package_to_worker_path
from lanebook.operators.keyed import shuffle_partitions
from lanebook.scratch import materialize

# Target number of vector components per index page and per query block.
PAGE_COMPONENTS = 1 << 20
BLOCK_COMPONENTS = 1 << 18

_CELLS = 16
_BOUNDS_BATCH_SIZE = 1 << 21
_NO_SCORE = -(2**63 - 1)
_PACKED_SCHEMA = "ids binary, dimensions long, vectors binary"


def quantize_vectors(df: DataFrame, vector_col: Column | str, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component to ``floor(scale * x)``. Other columns are ignored.

    Rows are dropped if their id or vector is null, or if any component is null or not finite.
    """
    doubles_df = df.select(
        "vec_id", F.transform(vector_col, lambda x: x.cast("double")).alias("vector")
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = doubles_df.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale))
    )


def build_index_pages(
    vectors: DataFrame, page_components: int = PAGE_COMPONENTS
) -> DataFrame:
    """Build an index with one row per page from the output of ``quantize_vectors``, without a shuffle.

    Write the result to Parquet to reuse it across searches.
    """
    add_package_to_worker_path()

    def build_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _iter_matrix_blocks(batches, page_components):
            yield pa.RecordBatch.from_pylist([Page.build(ids, matrix).to_row()])

    return _cast_vector_columns(vectors).mapInArrow(
        build_pages, f"{_PACKED_SCHEMA}, edges binary, cells binary"
    )


def search_top_k(
    pages: DataFrame,
    queries: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` by inner product as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Vectors with the same id as the query are excluded. Ties go to the smaller id, and a query with fewer than ``k``
    candidates returns them all. Shorter vectors are zero-padded. Indexed vectors are not deduplicated, but identical
    query rows are, and queries with the same id share one ranking. The search fails if scores could overflow a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    add_package_to_worker_path()
    queries = materialize(_cast_vector_columns(queries).distinct())
    component_count = queries.agg(F.sum(F.size("vector") + 1)).first()[0] or 1
    block_count = math.ceil(component_count / block_components)
    stripe_count = math.ceil(4 * shuffle_partitions(pages) / block_count)

    def pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _iter_matrix_blocks(batches, 2 * block_components):
            yield pa.RecordBatch.from_pylist([_pack_vectors(ids, matrix)])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(len(batch))
            for row in batch.slice(i, 1).to_pylist()
        )
        for _, block_rows in groupby(rows, itemgetter("block")):
            rankings: dict[tuple, TopKResults] = {}
            for row in block_rows:
                queries_key = tuple(row["queries"].values())
                if queries_key not in rankings:
                    rankings[queries_key] = TopKResults(
                        *_unpack_vectors(row["queries"]), k
                    )
                rankings[queries_key].scan(Page.from_row(row["page"]))
            yield from (ranking.results() for ranking in rankings.values())

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    # Join on a grid of query blocks and page stripes (hash buckets), so even a single block uses the whole cluster.
    packed_df = (
        queries.repartition(block_count)
        .mapInArrow(pack_queries, _PACKED_SCHEMA)
        .select(F.struct("*").alias("queries"))
    )
    blocks = packed_df.withColumn("block", F.spark_partition_id()).withColumn(
        "stripe", explode_range(stripe_count)
    )
    stripes = pages.select(
        F.struct("*").alias("page"),
        F.pmod(F.hash("ids"), F.lit(stripe_count)).alias("stripe"),
    )
    join_inputs = [
        df.repartition(shuffle_partitions(pages), "block", "stripe")
        for df in (stripes.withColumn("block", explode_range(block_count)), blocks)
    ]
    joined_df = (
        join_inputs[0]
        .join(join_inputs[1].hint("merge"), ["block", "stripe"])
        .select("block", "page", "queries")
    )
    local_top_k = joined_df.mapInArrow(
        search_partition, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class Page:
    """A page of vectors sorted by id. Cell ``c`` of a dimension covers the values in ``[edges[c], edges[c + 1])``."""

    ids: np.ndarray
    exact: np.ndarray
    edges: np.ndarray
    cells: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, matrix: np.ndarray) -> "Page":
        sorted_values = np.sort(matrix, axis=0)
        edges = np.vstack(
            [
                sorted_values[np.arange(_CELLS) * len(ids) // _CELLS],
                sorted_values[-1] + 1,
            ]
        )
        return cls(
            ids,
            matrix,
            edges,
            sum((matrix >= edge).astype(np.uint8) for edge in edges[1:-1]),
        )

    def to_row(self) -> dict:
        nibbles = np.pad(self.cells.ravel(), (0, self.cells.size % 2))
        packed_cells = (nibbles[0::2] << 4 | nibbles[1::2]).tobytes()
        return _pack_vectors(self.ids, self.exact) | {
            "edges": self.edges.astype("<i8").tobytes(),
            "cells": packed_cells,
        }

    @classmethod
    def from_row(cls, row: dict) -> "Page":
        ids, matrix = _unpack_vectors(row)
        packed_cells = np.frombuffer(row["cells"], np.uint8)
        cells = (
            np.column_stack([packed_cells >> 4, packed_cells & 15])
            .ravel()[: matrix.size]
            .reshape(matrix.shape)
        )
        return cls(
            ids,
            matrix,
            np.frombuffer(row["edges"], "<i8").reshape(_CELLS + 1, -1),
            cells,
        )

    def corners(self) -> np.ndarray:
        """Return the per-dimension lower bounds of each vector's cell, followed by the upper bounds."""
        columns = np.arange(self.cells.shape[1])
        return np.hstack(
            [self.edges[self.cells, columns], self.edges[self.cells + 1, columns] - 1]
        )

    def read_best(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row indices and scores, scoring by descending upper bound until the result is final."""
        pending = candidates[np.argsort(-upper_bounds[candidates], kind="stable")]
        rows = pending[:0]
        scores = np.empty(0, np.int64)
        batch_size = 2 * k
        while len(pending) and (
            len(rows) < k
            or (upper_bounds[pending[0]], -pending[0]) > (scores[-1], -rows[-1])
        ):
            rows = np.concatenate([rows, pending[:batch_size]])
            scores = np.concatenate([scores, self.exact[pending[:batch_size]] @ query])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = batch_size + batch_size // 2
        return rows, scores


class TopKResults:
    """Running top-``k`` results for a batch of queries, sorted by descending score."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), _NO_SCORE)

    def scan(self, page: Page) -> None:
        """Prune a page's vectors by their score bounds, then score the remaining candidates and update the top-k."""
        dimensions = page.exact.shape[1]
        queries = np.pad(
            self.queries[:, :dimensions],
            ((0, 0), (0, max(0, dimensions - self.queries.shape[1]))),
        )
        max_abs_score = (
            np.abs(queries.astype(float)) @ np.abs(page.edges.astype(float)).max(axis=0)
        ).max()
        if max_abs_score >= 2**62:
            raise OverflowError(
                "inner products of these vectors may not fit a long; use a smaller scale"
            )
        # Doubles multiply much faster than longs and are exact below 2 ** 53.
        corners = page.corners().T.astype(
            np.float64 if max_abs_score < 2**52 else np.int64
        )
        positive = np.maximum(queries, 0).astype(corners.dtype)
        negative = np.minimum(queries, 0).astype(corners.dtype)

        chunk_count = min(
            len(queries), math.ceil(len(queries) * len(page.ids) / _BOUNDS_BATCH_SIZE)
        )
        for chunk in np.array_split(np.arange(len(queries)), chunk_count):
            is_not_self = page.ids != self.query_ids[chunk, None]
            upper_bounds = np.hstack([negative[chunk], positive[chunk]]) @ corners
            is_candidate = is_not_self & (
                upper_bounds >= self.scores[chunk, -1:].astype(corners.dtype)
            )
            if len(page.ids) > self.k and (self.scores[chunk, -1] == _NO_SCORE).any():
                # Until a query has k results, use the k-th highest lower bound as the pruning threshold.
                lower_bounds = np.where(
                    is_not_self,
                    np.hstack([positive[chunk], negative[chunk]]) @ corners,
                    _NO_SCORE,
                )
                is_candidate &= (
                    upper_bounds
                    >= np.partition(lower_bounds, -self.k)[:, -self.k, None]
                )
            for i in np.flatnonzero(is_candidate.any(axis=1)):
                query_idx = chunk[i]
                rows, scores = page.read_best(
                    queries[query_idx],
                    np.flatnonzero(is_candidate[i]),
                    upper_bounds[i],
                    self.k,
                )
                self._offer(query_idx, page.ids[rows], scores)

    def results(self) -> pa.RecordBatch:
        """Return the current results as ``query_id``, ``vec_id`` and ``score``."""
        indices = np.nonzero(self.scores != _NO_SCORE)
        columns = [self.query_ids[indices[0]], self.ids[indices], self.scores[indices]]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def _offer(self, query_idx: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids = np.concatenate([self.ids[query_idx], ids])
        scores = np.concatenate([self.scores[query_idx], scores])
        top_k = np.lexsort((ids, -scores))[: self.k]
        self.ids[query_idx], self.scores[query_idx] = ids[top_k], scores[top_k]


def _cast_vector_columns(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )


def _iter_matrix_blocks(
    batches: Iterator[pa.RecordBatch], target_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch rows into ``(ids, matrix)`` blocks of about ``target_size`` components, each sorted by id."""
    buffer, size = [], 0
    for batch in batches:
        width = (pc.max(pc.list_value_length(batch["vector"])).as_py() or 0) + 1
        while len(batch):
            buffer.append(batch[: math.ceil((target_size - size) / width)])
            batch = batch[len(buffer[-1]) :]
            size = size + len(buffer[-1]) * width
            if size >= target_size:
                yield _batches_to_matrix(buffer)
                buffer, size = [], 0
    if buffer:
        yield _batches_to_matrix(buffer)


def _batches_to_matrix(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(batches).sort_by("vec_id")
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return table["vec_id"].to_numpy(), matrix


def _pack_vectors(ids: np.ndarray, matrix: np.ndarray) -> dict:
    """Serialize ids and vectors to bytes, using the narrowest integer type that fits the components."""
    itemsize = next(
        size
        for size in (1, 2, 4, 8)
        if max(matrix.max(), ~matrix.min()) < 1 << 8 * size - 1
    )
    vectors = matrix.astype(f"<i{itemsize}").tobytes()
    return {
        "ids": ids.astype("<i8").tobytes(),
        "dimensions": matrix.shape[1],
        "vectors": vectors,
    }


def _unpack_vectors(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], "<i8")
    itemsize = len(row["vectors"]) // (len(ids) * row["dimensions"])
    return ids, np.frombuffer(row["vectors"], f"<i{itemsize}").reshape(
        len(ids), -1
    ).astype(np.int64)
