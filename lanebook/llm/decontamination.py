"""Finding benchmark passages in training documents by spaced-seed hashing, with built-in functions only.

A spaced seed hashes the words under a fixed mask and ignores the others (Ma, Tromp and Li, 2002), so it survives
substitutions that break every long n-gram. Each hit aligns a document with a benchmark item, and the words
around it are then compared.

Words are runs of letters and digits, compared without case; each Han or kana character is a word of its own.
The corpus is scanned once. A benchmark whose seeds are counted and few is broadcast. Of a larger one only a Bloom
filter of fixed size is, and the positions that pass it are shuffled to the seeds with the few words around them.
"""

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanebook.llm.corpus import DOCUMENT_KEY_COLUMNS, text_key, without
from lanebook.llm.seeds import (
    apply_bloom_filter,
    generate_seed_positions,
    with_context_words,
    word_at,
)
from lanebook.operators.keyed import join_null_safe
from lanebook.scratch import materialize

_CJK_RANGES = r"\u3040-\u30FF\u4E00-\u9FFF"
_WORD_PATTERN = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"

# A seed travels with the words around it, which makes a broadcast of this many about 100 MB.
MAX_BROADCAST_SEEDS = 250_000


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` consecutive words of an item, of which at most ``substitutions`` differ.

    The masks must be lossless: wherever the substitutions fall, one of them fits in the window between or
    over them. An item shorter than the window must match whole and exactly, and one shorter than every mask
    is too common a phrase to count as a leak.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")

    def __post_init__(self) -> None:
        if not max(map(len, self.masks)) <= self.window <= 31:
            raise ValueError("the window must hold every mask and at most 31 words")
        placements = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for places in combinations(range(self.window), self.substitutions):
            changed = sum(1 << place for place in places)
            if all(placement & changed for placement in placements):
                raise ValueError(
                    f"the masks {self.masks} miss some overlaps with {self.substitutions} substitutions"
                )

    @property
    def offsets(self) -> range:
        """The places, counted from a seed's first word, that a window over the seed can cover."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """One row for each alignment of a document with an item of ``benchmark`` (``item_id``, ``text``) that overlaps.

    Columns: the document's ``doc_id`` and ``text_key``, ``item_id``, ``item_words``, the document's ``first_word``
    and ``last_word`` in the overlap (from 0), and the fewest ``substitutions`` in any of its windows.

    Null and empty texts overlap nothing. Items with equal texts count once, under their least id, and so do
    repeated document rows. More than ``broadcast_seeds`` seeds are joined by a shuffle, with the same result.
    """
    seeds = materialize(_build_benchmark_seeds(benchmark, rule))
    positions = generate_seed_positions(
        documents, ["doc_id", text_key()], _tokenize_words(), rule.masks, rule.window
    )
    if seeds.count() <= broadcast_seeds:
        hits = positions.join(F.broadcast(seeds), "seed")
    else:
        hits = with_context_words(
            apply_bloom_filter(positions, seeds), rule.offsets
        ).join(seeds.hint("merge"), "seed")
    return materialize(
        _merge_alignments(_verify_candidate_windows(hits, rule)).drop(
            "item_key", "diagonal"
        )
    )


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """A row for each document row: ``doc_id``, whether it is ``contaminated``, with how many items it overlaps
    (``n_items``), and the most words in one overlap (``overlap_words``). Other columns are ignored.
    """
    overlaps = find_benchmark_overlaps(documents, benchmark, rule)
    totals = overlaps.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max(F.col("last_word") - F.col("first_word") + 1)
        .cast("long")
        .alias("overlap_words"),
    )
    return join_null_safe(
        documents.select("doc_id", text_key()), totals, DOCUMENT_KEY_COLUMNS
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        *[
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("n_items", "overlap_words")
        ],
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The rows of ``documents``, with all their columns, that overlap no benchmark item. Null texts stay."""
    return without(documents, find_benchmark_overlaps(documents, benchmark, rule))


def _tokenize_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)


def _build_benchmark_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    keep = ["item_id", F.xxhash64("text").alias("item_key")]
    positions = generate_seed_positions(
        items, keep, _tokenize_words(), rule.masks, rule.window
    )
    return positions.filter(
        F.col("position") + F.col("span") <= F.col("n_words")
    ).select(
        "seed",
        "item_id",
        "item_key",
        F.col("position").alias("item_position"),
        F.col("n_words").alias("item_words"),
        F.array(*map(word_at, rule.offsets)).alias("around"),
    )


def _verify_candidate_windows(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """The windows over each hit's seed that lie inside both texts and have few enough substitutions."""
    # Lambda functions would take the join out of generated code, so the comparison is unrolled into a bit set.
    equal_words = [
        F.when(
            word_at(offset) == F.col("around")[bit], F.lit(1 << bit).cast("long")
        ).otherwise(0)
        for bit, offset in enumerate(rule.offsets)
    ]
    length = F.least(F.lit(rule.window), "item_words")
    words_left = F.least(
        F.col("n_words") - F.col("position"),
        F.col("item_words") - F.col("item_position"),
    )
    earliest = -F.least(length - F.col("span"), "position", "item_position")
    latest = F.least(F.lit(0), words_left - length)
    compared = hits.withColumns(
        {"equal": reduce(operator.add, equal_words), "length": length}
    )
    windows = compared.withColumn(
        "shift", F.explode(F.when(earliest <= latest, F.sequence(earliest, latest)))
    )

    matches = F.expr(
        f"bit_count(shiftright(equal, shift + {-rule.offsets.start}) & (shiftleft(1L, length) - 1))"
    )
    allowed = F.when(F.col("length") == rule.window, rule.substitutions).otherwise(0)
    first_word = F.col("position") + F.col("shift")
    measures = {
        "diagonal": F.col("position") - F.col("item_position"),
        "first_word": first_word,
        "last_word": first_word + F.col("length") - 1,
        "substitutions": F.col("length") - matches,
    }
    return windows.withColumns(measures).filter(F.col("substitutions") <= allowed)


def _merge_alignments(windows: DataFrame) -> DataFrame:
    return windows.groupBy(
        *DOCUMENT_KEY_COLUMNS, "item_id", "item_key", "item_words", "diagonal"
    ).agg(
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
        F.min("substitutions").alias("substitutions"),
    )
