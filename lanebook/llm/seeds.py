"""Compute seed hashes at every word position of a text, in generated JVM code.

A mask such as ``11011`` selects which words to hash, starting at each position; an all-ones mask is a plain k-gram.
Texts are first split into overlapping blocks of words, so the per-row cost does not grow with document length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanebook.scratch import materialize

BLOCK_WORDS = 512

# Maximum Bloom filter size in 64-bit words, about 100 MB as a broadcast table. The false positive rate is
# 1 in 500 at 5 million seeds, and 1 in 20 at 20 million.
BLOOM_FILTER_WORDS = 1 << 21
_BITS_PER_SEED = 4


def generate_seed_positions(
    texts: DataFrame,
    keep_columns: list[Column | str],
    words: Column,
    masks: Sequence[str],
    margin: int,
) -> DataFrame:
    """Return one row per text, mask and word ``position``, with the hash of the masked words as ``seed``.

    Rows include ``keep_columns``, ``n_words`` and the mask length as ``span``. ``word_at`` and ``words_at`` can
    access up to ``margin`` words on either side of a position. A mask that extends past the end of the text hashes
    only the available words, and a null or empty text still produces position 0.
    """
    tokenized = texts.select(*keep_columns, F.coalesce(words, F.array()).alias("words"))
    keep_names = tokenized.columns[:-1]

    def build_block(start: Column) -> Column:
        offset = F.greatest(start - margin, F.lit(0))
        block_words = F.slice("words", offset + 1, BLOCK_WORDS + 2 * margin)
        return F.struct(
            start.alias("block_start"),
            offset.alias("block_offset"),
            block_words.alias("block"),
        )

    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(BLOCK_WORDS)
    )
    blocks = tokenized.withColumn("n_words", F.size("words")).select(
        *keep_names, "n_words", F.inline(F.transform(starts, build_block))
    )
    block_end = F.greatest(
        F.least(F.col("block_start") + BLOCK_WORDS, "n_words") - 1, F.lit(0)
    )
    blocks_with_masks = blocks.withColumn(
        "mask", F.explode(F.lit(list(range(len(masks)))))
    )
    positions = blocks_with_masks.withColumn(
        "position", F.explode(F.sequence("block_start", block_end))
    )

    hashes = [
        F.xxhash64(
            F.lit(mask_index),
            *[word_at(offset) for offset, bit in enumerate(mask) if bit == "1"],
        )
        for mask_index, mask in enumerate(masks)
    ]
    seed = hashes[0]
    for mask_index, masked_hash in enumerate(hashes[1:], 1):
        seed = F.when(F.col("mask") == mask_index, masked_hash).otherwise(seed)
    span = F.get(F.lit([len(mask) for mask in masks]), F.col("mask"))
    return positions.withColumns({"seed": seed, "span": span})


def apply_bloom_filter(
    positions: DataFrame, seeds: DataFrame, filter_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return all positions whose ``seed`` is in ``seeds``, plus some false positives, without shuffling ``positions``.

    Each seed sets a few bits in one word of a Bloom filter, which is broadcast as a table of 64-bit words.
    """
    slot = F.pmod(F.shiftrightunsigned("seed", 6 * _BITS_PER_SEED), F.lit(filter_words))
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {6 * n}) & 63))"
            for n in range(_BITS_PER_SEED)
        )
    )
    bloom_filter = materialize(
        seeds.groupBy(slot.alias("filter_slot")).agg(
            F.bit_or(bits).alias("filter_bits")
        )
    )
    all_bits_set = (slot == F.col("filter_slot")) & (
        F.col("filter_bits").bitwiseAND(bits) == bits
    )
    return positions.join(F.broadcast(bloom_filter), all_bits_set, "left_semi")


def with_context_words(positions: DataFrame, offsets: range) -> DataFrame:
    """Trim each position's block to the words that ``word_at`` needs for ``offsets``, to reduce shuffle size."""
    context_start = F.greatest(F.col("position") + offsets.start, "block_offset")
    context_words = F.slice(
        "block", context_start - F.col("block_offset") + 1, len(offsets)
    )
    return positions.withColumns(
        {"block": context_words, "block_offset": context_start}
    )


def word_at(offset: int) -> Column:
    """Return the word at ``offset`` from a seed position, or null if it falls outside the text."""
    return F.get("block", F.col("position") - F.col("block_offset") + offset)


def words_at(count: Column) -> Column:
    """Return ``count`` words starting at a seed position."""
    return F.slice("block", F.col("position") - F.col("block_offset") + 1, count)
