import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lanebook.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    contamination_report,
    decontaminate,
)
from lanebook.llm.queries import benchmark_contamination
from lanebook.llm.seeds import apply_bloom_filter
from tests.llm.support import corpus, odd_rows, random_text
from tests.support import read_rows, values

BENCHMARK_WORDS = random_text(1, 30).split()


def benchmark(spark, rows):
    return corpus(spark, rows, id_column="item_id", clashing=True)


def replace_words(words: list[str], positions) -> str:
    return " ".join(
        "other" if position in positions else word
        for position, word in enumerate(words)
    )


@pytest.mark.parametrize("broadcast_seeds", [1000, 0])
def test_overlap_allows_at_most_two_substitutions(spark, broadcast_seeds):
    cases = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    # Vary the prefix length to shift the passage across a word block boundary.
    passages = [replace_words(BENCHMARK_WORDS[5:18], positions) for positions in cases]
    texts = [
        f"{random_text(2, 495 + n % 25)} {passage} {random_text(3, 9)}"
        for n, passage in enumerate(passages)
    ]
    items = benchmark(spark, [(7, " ".join(BENCHMARK_WORDS))])
    overlaps = find_benchmark_overlaps(
        corpus(spark, list(enumerate(texts))), items, broadcast_seeds=broadcast_seeds
    )
    assert values(overlaps, "doc_id", "substitutions") == [
        (n, len(case)) for n, case in enumerate(cases) if len(case) < 3
    ]


def test_overlaps_ignore_case_and_punctuation_with_either_join_strategy(spark):
    short_words = random_text(4, 9).split()
    items = [
        (7, " ".join(BENCHMARK_WORDS)),
        (9, " ".join(BENCHMARK_WORDS)),
        (8, " ".join(short_words)),
        (3, "too short"),
        (4, None),
        (None, ""),
    ]
    documents = [
        (1, "One two. " + ",\n".join(BENCHMARK_WORDS).upper()),
        (2, " ".join(BENCHMARK_WORDS[:12])),
        (3, "before " + " ".join(short_words)),
        (4, replace_words(short_words, [8])),
        (5, "too short"),
    ]
    for broadcast_seeds in (1000, 20):
        overlaps = find_benchmark_overlaps(
            corpus(spark, documents),
            benchmark(spark, items),
            broadcast_seeds=broadcast_seeds,
        )
        assert values(overlaps, "doc_id", "item_id", "first_word", "last_word") == [
            (1, 7, 2, 31),
            (3, 8, 1, 9),
        ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    positions = spark.range(200_000).withColumn("seed", F.xxhash64("id"))
    candidates = apply_bloom_filter(
        positions, positions.filter("id < 2500"), filter_words=1024
    )
    assert candidates.filter("id < 2500").count() == 2500
    assert candidates.filter("id >= 2500").count() < 1000


def test_scripts_without_spaces_are_matched_by_character(spark):
    item = "一只敏捷的棕色狐狸跳过了那只懒惰的狗"
    report = contamination_report(
        corpus(spark, [(1, f"他说{item}然后走了"), (2, item[:9])]),
        benchmark(spark, [(1, item)]),
    )
    assert values(report, "doc_id", "contaminated") == [(1, True), (2, False)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("111111",))


def test_removes_contaminated_rows_and_preserves_edge_case_rows(spark):
    leaked_text = " ".join(BENCHMARK_WORDS)
    documents = corpus(
        spark,
        [*odd_rows(), (60, leaked_text), (None, leaked_text), (None, leaked_text)],
        clashing=True,
    )
    items = benchmark(spark, [(None, leaked_text)])
    assert values(decontaminate(documents, items)) == values(
        corpus(spark, odd_rows(), clashing=True)
    )
    contaminated = contamination_report(documents, items).filter("contaminated")
    assert values(contaminated) == [
        (60, True, 1, 30),
        (None, True, 1, 30),
        (None, True, 1, 30),
    ]


def test_handles_empty_inputs(spark):
    assert (
        contamination_report(
            corpus(spark, []), benchmark(spark, [(1, " ".join(BENCHMARK_WORDS))])
        ).count()
        == 0
    )
    assert (
        decontaminate(
            corpus(spark, [(1, " ".join(BENCHMARK_WORDS))]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_query_matches_exhaustive_ngram_search(spark, small_corpus):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return [tuple(words[start : start + 13]) for start in range(len(words) - 12)]

    # With at most two substitutions, at least one of an n-gram's three segments matches exactly.
    segments = [slice(0, 4), slice(4, 8), slice(8, 13)]
    ngrams_by_segment = {}
    for ngram in (
        ngram
        for item in read_rows(small_corpus, "benchmark")
        for ngram in extract_ngrams(item["text"])
    ):
        for segment in segments:
            ngrams_by_segment.setdefault(ngram[segment], []).append(ngram)
    contaminated_ids = [
        row["doc_id"]
        for row in read_rows(small_corpus, "documents")
        if any(
            sum(a != b for a, b in zip(ngram, candidate)) <= 2
            for ngram in extract_ngrams(row["text"])
            for segment in segments
            for candidate in ngrams_by_segment.get(ngram[segment], ())
        )
    ]
    assert contaminated_ids
    assert values(
        benchmark_contamination(spark, small_corpus).filter("contaminated"), "doc_id"
    ) == sorted(contaminated_ids)
