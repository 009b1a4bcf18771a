"""Near-duplicate detection using SimHash (Charikar, 2002) and meet-in-the-middle Hamming ball hashing.

Two fingerprints within the Hamming radius share a variant that is within half the radius of each. Every distinct
fingerprint therefore emits that ball of variants (2,081 for a radius of 4), and matching variants are grouped.

The shuffle key is a variant's low bits, called its cell. All variants of one fingerprint in one cell are shuffled as
a single row and expanded in the receiving task, reducing 2,081 rows to 56. A cell with too many variants, because
the corpus is large or its fingerprints are skewed, is split on more bits until it fits in a task.
Colliding fingerprints are linked only to the one nearest to their shared variant, rather than pairwise.
"""

import math
from collections.abc import Iterator
from functools import cache, reduce
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lanebook.llm.corpus import DOCUMENT_KEY_COLUMNS, only, text_key, without
from lanebook.llm.tasks import apply_in_blocks, add_package_to_worker_path
from lanebook.operators.components import connected_components
from lanebook.operators.keyed import join_null_safe, shuffle_partitions
from lanebook.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Maximum number of variants that a task expands at once.
CELL_VARIANTS = 4_000_000

# Number of low bits in the cell key at each split depth.
_CELL_WIDTHS = range(10, 65, 6)

_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text`` as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half of the shingles'
    XXH64 hashes. A text shorter than a shingle counts as one shingle; a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            _simhash(text or b"", shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return apply_in_blocks(compute_fingerprints, "text", "long")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``fingerprint``, ``component_id`` and ``is_first`` for each input row.

    Groups are the connected components formed by linking fingerprints that differ in at most ``max_distance`` bits.
    Each component takes the id of its first document, the one with the smallest id. Null ids sort last, and ties are
    broken by ``text_key``. Null and blank texts are linked like any other text. Other columns are ignored.
    """
    fingerprints = materialize(
        documents.select(
            "doc_id", text_key(), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_unnamed"), *DOCUMENT_KEY_COLUMNS
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance)
    )
    members = join_null_safe(
        components.withColumnRenamed("node", "fingerprint"),
        distinct_fingerprints,
        ["fingerprint"],
        "inner",
    )
    component_leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
    fingerprint_leaders = join_null_safe(
        components, component_leaders, ["component"]
    ).select(F.col("node").alias("fingerprint"), "leader")
    first_documents = join_null_safe(
        distinct_fingerprints, fingerprint_leaders, ["fingerprint"]
    ).select("fingerprint", F.coalesce("leader", "first").alias("first"))

    membership_columns = {
        "component_id": F.col("first.doc_id"),
        "is_first": F.col("first") == sort_key,
    }
    return (
        join_null_safe(fingerprints, materialize(first_documents), ["fingerprint"])
        .withColumns(membership_columns)
        .drop("first")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first document of each component, with all its columns. Rows with the same id and text are deduplicated."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    key_counts = groups.groupBy(*DOCUMENT_KEY_COLUMNS, "is_first").count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1))
    )
    unaffected_documents = without(documents, duplicate_keys)
    repeated_first_keys = duplicate_keys.filter("is_first")
    return (
        unaffected_documents
        if repeated_first_keys.isEmpty()
        else unaffected_documents.union(
            only(documents, repeated_first_keys).dropDuplicates(["doc_id", "text"])
        )
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_variants: int = CELL_VARIANTS,
) -> DataFrame:
    """Build edges (``a``, ``b``) from a materialized table of distinct ``fingerprint`` values.

    Each cell emits only a spanning forest, but the components are the same as for all pairs within ``max_distance`` bits.
    """
    if max_distance < 0:
        raise ValueError("the distance cannot be negative")
    add_package_to_worker_path()
    ball_radius = (max_distance + 1) // 2
    cells = reduce(
        DataFrame.unionByName,
        _partition_into_cells(fingerprints, ball_radius, cell_variants),
    )

    def build_cell_edges(rows: pa.Table) -> pa.Table:
        cell_fingerprints, stems = (
            rows[name].to_numpy().view(np.uint64) for name in ("fingerprint", "stem")
        )
        roots = _find_component_roots(
            len(cell_fingerprints),
            *_find_colliding_pairs(
                cell_fingerprints, stems, rows["width"][0].as_py(), max_distance
            ),
        )
        non_roots = np.flatnonzero(roots != np.arange(len(cell_fingerprints)))
        return pa.table(
            {
                "a": cell_fingerprints[roots[non_roots]].view(np.int64),
                "b": cell_fingerprints[non_roots].view(np.int64),
            }
        )

    # The rows are small but expensive to process, so their partitions must not be coalesced based on size.
    repartitioned = cells.repartition(shuffle_partitions(cells), "width", "cell")
    return repartitioned.groupBy("width", "cell").applyInArrow(
        build_cell_edges, "a long, b long"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = (
        zip(*[words[start:] for start in range(shingle_words)])
        if len(words) >= shingle_words
        else [words]
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = max(1, len(words) - shingle_words + 1)
    for _ in range(0, shingle_count, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8").view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count, bitorder="little"), "little"
    )


def _bit_flip_masks(bits: range, most: int) -> list[int]:
    """Return all XOR masks that flip up to ``most`` of the given bit positions."""
    return [
        sum(1 << bit for bit in flipped_bits)
        for count in range(most + 1)
        for flipped_bits in combinations(bits, count)
    ]


def _to_long_literal(value: int) -> str:
    """Format an unsigned 64-bit value as a Spark SQL signed long literal."""
    return f"{value - (value >> 63 << 64)}L"


def _partition_into_cells(
    fingerprints: DataFrame, ball_radius: int, cell_variants: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame of ``fingerprint``, ``stem``, ``width`` and ``cell`` per split depth.

    A stem is the fingerprint with some of its ``width`` low bits flipped. It represents all the variants that
    apply the remaining flips to higher bits.
    """
    rows = fingerprints.select("fingerprint", F.col("fingerprint").alias("stem"))
    remaining_flips = ball_radius - F.bit_count(
        F.col("stem").bitwiseXOR(F.col("fingerprint"))
    )
    for previous_width, width in pairwise([0, *_CELL_WIDTHS]):
        mask_literals = (
            ", ".join(
                map(
                    _to_long_literal,
                    _bit_flip_masks(range(previous_width, width), max_flips),
                )
            )
            for max_flips in range(ball_radius + 1)
        )
        masks = F.get(
            F.array(*[F.expr(f"array({literals})") for literals in mask_literals]),
            remaining_flips,
        )
        stem = F.col("stem").bitwiseXOR(F.col("mask"))
        cell = stem.bitwiseAND(F.expr(_to_long_literal((1 << width) - 1)))
        rows = rows.withColumn("mask", F.explode(masks)).select(
            "fingerprint",
            stem.alias("stem"),
            F.lit(width).alias("width"),
            cell.alias("cell"),
        )
        if width == 64:
            break
        ball_sizes = [
            sum(math.comb(64 - width, count) for count in range(max_flips + 1))
            for max_flips in range(ball_radius + 1)
        ]
        cell_sizes = rows.groupBy("cell").agg(
            F.sum(F.get(F.lit(ball_sizes), remaining_flips)).alias("variants")
        )
        oversized_cells = materialize(
            cell_sizes.filter(F.col("variants") > cell_variants).select("cell")
        )
        if oversized_cells.isEmpty():
            break
        yield rows.join(oversized_cells, "cell", "left_anti")
        rows = materialize(
            rows.join(oversized_cells, "cell", "left_semi").hint("rebalance")
        )
    yield rows


@cache
def _high_bit_flip_masks(width: int, most: int) -> np.ndarray:
    return np.array(_bit_flip_masks(range(width, 64), most), np.uint64)


def _find_colliding_pairs(
    fingerprints: np.ndarray, stems: np.ndarray, width: int, max_distance: int
) -> tuple[np.ndarray, ...]:
    """Return distinct row index pairs within ``max_distance`` that link each variant's fingerprints to its nearest one."""
    remaining_flips = (max_distance + 1) // 2 - np.bitwise_count(fingerprints ^ stems)
    balls = []
    for max_flips in np.unique(remaining_flips):
        rows = np.flatnonzero(remaining_flips == max_flips)
        balls.append(
            (rows, stems[rows, None] ^ _high_bit_flip_masks(width, int(max_flips)))
        )
    sorted_variants = np.concatenate([ball.ravel() for _, ball in balls])
    sorted_variants.sort()

    # Sorting values without their row indices is much faster, so a hash filter recovers the few colliding rows.
    def hash_to_slot(values: np.ndarray) -> np.ndarray:
        return (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).view(np.int64)

    collision_filter = np.zeros(1 << 18, bool)
    collision_filter[
        hash_to_slot(sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]])
    ] = True
    candidates = [
        (rows, ball, np.flatnonzero(collision_filter[hash_to_slot(ball)]))
        for rows, ball in balls
    ]
    source_rows = np.concatenate(
        [rows[flat_indices // ball.shape[1]] for rows, ball, flat_indices in candidates]
    )
    variants = np.concatenate(
        [ball.ravel()[flat_indices] for _, ball, flat_indices in candidates]
    )

    order = np.lexsort(
        (np.bitwise_count(variants ^ fingerprints[source_rows]), variants)
    )
    source_rows = source_rows[order]
    variants = variants[order]
    nearest_rows = source_rows[np.searchsorted(variants, variants)]
    nearest_rows, source_rows = np.divmod(
        np.unique(nearest_rows * len(fingerprints) + source_rows), len(fingerprints)
    )
    is_match = (nearest_rows != source_rows) & (
        np.bitwise_count(fingerprints[nearest_rows] ^ fingerprints[source_rows])
        <= max_distance
    )
    return nearest_rows[is_match], source_rows[is_match]


def _find_component_roots(
    row_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each row's connected component, given the edges (``left``, ``right``)."""
    roots = np.arange(row_count)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
