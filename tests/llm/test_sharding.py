import re
import zlib
from collections import Counter

import pytest

from lanebook.llm.queries import document_shards
from lanebook.llm.sharding import (
    SlotMapStore,
    with_size_and_key_hash,
    assign_shards,
    find_reassigned_records,
    rebalance,
    shard_layout,
    write_shards,
)
from tests.llm.support import corpus, odd_rows, random_text
from tests.support import get_query_plan, read_rows, values


@pytest.fixture
def store(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "slots"))


def shard_imbalance(assignments, shard_count: int) -> float:
    shard_sizes = [size for _, size in values(assignments.groupBy("shard").sum("size"))]
    assert len(shard_sizes) == shard_count
    return (max(shard_sizes) - min(shard_sizes)) * shard_count / sum(shard_sizes)


def assert_contiguous_positions(shard_positions: list[tuple[int, int]]) -> None:
    counts = Counter(shard for shard, _ in shard_positions)
    assert shard_positions == [
        (shard, position)
        for shard in sorted(counts)
        for position in range(counts[shard])
    ]


def test_adding_shard_minimizes_data_movement_and_preserves_old_versions(spark, store):
    records = with_size_and_key_hash(
        corpus(spark, [(n, random_text(n, 5 + n % 40)) for n in range(3000)])
    )
    old_map = rebalance(records, store, 8)
    assert rebalance(records, store, 8) == old_map
    new_map = rebalance(records, store, 9)
    assert (store.load(1), store.load(), new_map.version) == (old_map, new_map, 2)
    assert shard_imbalance(assign_shards(records, new_map), 9) <= 0.01
    reassigned = values(
        find_reassigned_records(records, old_map, new_map), "shard", "size"
    )
    assert {shard for shard, _ in reassigned} == {8}
    assert sum(size for _, size in reassigned) == pytest.approx(
        sum(values(records, "size")) / 9, rel=0.02
    )
    assert (
        shard_imbalance(assign_shards(records, rebalance(records, store, 5)), 5) <= 0.01
    )
    with pytest.raises(FileExistsError):
        store.save(new_map)


def test_colocates_duplicates_unless_they_would_overload_a_shard(spark, store):
    rows = [
        (n, random_text(0 if n < 1000 else 1 if n < 1100 else n, 20))
        for n in range(3000)
    ]
    records = with_size_and_key_hash(corpus(spark, rows))
    assignments = assign_shards(records, rebalance(records, store, 8))
    assert shard_imbalance(assignments, 8) <= 0.01
    assert len(set(values(assignments.where("doc_id < 1000"), "shard"))) > 1
    assert (
        len(set(values(assignments.where("doc_id between 1000 and 1099"), "shard")))
        == 1
    )


def test_assigns_and_writes_all_edge_case_rows(spark, store, tmp_path):
    records = with_size_and_key_hash(corpus(spark, odd_rows(), clashing=True))
    slot_map = rebalance(records, store, 3)
    shard_positions = values(shard_layout(records, slot_map), "shard", "position")
    assert len(shard_positions) == len(odd_rows())
    assert_contiguous_positions(shard_positions)
    write_shards(records, slot_map, str(tmp_path / "out"))
    columns = ("doc_id", "text", "shard")
    written = spark.read.parquet(str(tmp_path / "out"))
    assert values(written, *columns) == values(
        assign_shards(records, slot_map), *columns
    )


def test_empty_input_produces_uniform_slot_map(spark, store):
    records = with_size_and_key_hash(corpus(spark, []))
    slot_map = rebalance(records, store, 8)
    assert Counter(slot_map.shards) == dict.fromkeys(range(8), 512)
    assert shard_layout(records, slot_map).count() == 0


def test_query_balances_shard_sizes_without_python_udfs(spark, small_corpus):
    result = document_shards(spark, small_corpus)
    assert not re.search("Python|Arrow|Pandas|RDD", get_query_plan(result))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(small_corpus, "documents")
    }
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert values(result, "doc_id", "size", "text_crc32") == expected
    assert shard_imbalance(result, 8) <= 0.01
    assert_contiguous_positions(values(result, "shard", "slot"))
