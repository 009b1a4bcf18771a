import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from lanebook.llm.queries import near_duplicate_documents
from lanebook.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.support import corpus, sort_rows, odd_rows, random_text
from tests.support import read_rows, values


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def find_close_pairs(fingerprints, max_distance: int):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    ("distance", "cell_variants"),
    [(4, 10**7), (4, 30_000), (3, 10**7), (2, 40), (0, 10)],
)
def test_edges_produce_same_components_as_all_pairs_search(
    spark, distance, cell_variants
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    fingerprints = sorted({*fingerprints, *(1 << bit for bit in range(64))})
    df = spark.createDataFrame(
        pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in values(build_fingerprint_edges(df, distance, cell_variants))
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_dense_cluster_is_connected_with_bounded_edge_count(spark):
    fingerprints = [
        sum(1 << 5 * bit for bit in range(12) if mask >> bit & 1)
        for mask in range(4096)
    ]
    edges = values(
        build_fingerprint_edges(
            spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
        )
    )
    assert len(find_connected_components(fingerprints, edges)[0]) == len(fingerprints)
    assert len(edges) < 56 * len(fingerprints)


def test_fingerprints_edge_case_rows_and_groups_blank_texts(spark):
    result = find_near_duplicate_groups(corpus(spark, odd_rows(), clashing=True))
    groups = values(result, "doc_id", "fingerprint", "component_id")
    expected = [
        (doc_id, simhash(text), doc_id if simhash(text) else 0)
        for doc_id, text in odd_rows()
    ]
    assert sort_rows(
        (doc_id, value % 2**64, component) for doc_id, value, component in groups
    ) == sort_rows(expected)


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = random_text(1, 5000)
    other_text = random_text(2, 50)
    rows = [
        (None, text),
        (9, text + " tail"),
        (4, text.upper()),
        (4, text.upper()),
        (7, other_text),
        (7, None),
        (8, ""),
    ]
    documents = corpus(spark, rows, clashing=True)
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert values(deduplicated, "doc_id", "text") == [
        (4, text.upper()),
        (7, other_text),
        (7, None),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(corpus(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_corpus):
    fingerprints = {
        row["doc_id"]: simhash(row["text"])
        for row in read_rows(small_corpus, "documents")
    }
    min_doc_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    components = find_connected_components(
        min_doc_ids, find_close_pairs(min_doc_ids, 4)
    )
    expected = [
        (doc_id, f"{value:016x}", min(map(min_doc_ids.get, components[value])))
        for doc_id, value in fingerprints.items()
    ]
    assert values(near_duplicate_documents(spark, small_corpus)) == sorted(expected)
