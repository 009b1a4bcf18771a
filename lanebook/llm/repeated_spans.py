"""Remove repeated passages using a sliding window of sentences.

Each span of consecutive sentences is hashed, and the hashes are joined across the corpus. A sentence is removed
if any span covering it has occurred before, either in a document with a smaller id or earlier in the same document.
Sentences are compared case-insensitively with whitespace collapsed.

Only 96-bit hashes are shuffled to find the repeats. Each span's first document is found with map-side partial
aggregation, and adaptive execution handles skew in the join back, so very common passages do not cause hot partitions.
"""

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lanebook.llm.corpus import unique_column_name, with_struct_fields
from lanebook.llm.tasks import apply_in_blocks, to_list_array
from lanebook.operators.keyed import join_null_safe
from lanebook.scratch import materialize_with_cleanup, materialize

_SENTENCE_END_PATTERN = re.compile(
    r"[.!?…。！？\n](?:(?<=[。！？\n])\s*|[\"')\]»”’]{0,3}\s+)"
)
_SPAN_KEY_COLUMNS = ["hash", "check"]
_DIGEST_DTYPE = np.dtype([("hash", "<i8"), ("check", "<i4"), ("unused", "<i4")])
_DEDUP_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "removed_sentences": pa.int64(), "removed_chars": pa.int64()}
)


@dataclass(frozen=True)
class SpanRule:
    """Minimum span size for deduplication: ``sentences`` sentences and ``min_chars`` characters, which preserves stock
    phrases such as "Yes. Thanks. Bye." Spans with fewer sentences qualify if they reach ``long_chars`` characters.
    """

    sentences: int = 3
    min_chars: int = 100
    long_chars: int = 150

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_chars, self.long_chars) < 1:
            raise ValueError("a span has at least one sentence and one character")


def remove_repeated_spans(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove repeated passages from ``text``, preserving all rows and columns of ``documents``.

    Adds or replaces ``removed_sentences`` and ``removed_chars``. Null and empty texts are unchanged, and a
    full duplicate of an earlier document becomes empty. Null ids sort last. Rows with the same id tie, so they
    are not deduplicated against each other.
    """
    repeats = materialize_with_cleanup(
        documents.sparkSession, lambda: _find_repeats_by_document(documents, rule)
    )
    temp_name = unique_column_name(documents, "repeats")
    temp_col = F.col(temp_name)
    join_condition = (_document_sort_key() == temp_col["rank"]) & (
        F.hash("text") == temp_col["text_hash"]
    )
    joined = documents.join(
        repeats.select(F.struct("*").alias(temp_name)), join_condition, "left"
    )

    @F.arrow_udf("text string, removed_sentences long, removed_chars long")
    def deduplicate_texts(texts: pa.Array, earlier_hashes: pa.Array) -> pa.Array:
        return pa.array(
            [
                _deduplicate_text(text.as_py(), hashes.values, rule)
                for text, hashes in zip(texts, earlier_hashes)
            ],
            _DEDUP_RESULT_TYPE,
        )

    dedup_result = deduplicate_texts(
        F.when(temp_col.isNotNull(), F.col("text")), temp_col["earlier"]
    )
    deduplicated = joined.withColumn(temp_name, dedup_result)
    return with_struct_fields(
        deduplicated,
        temp_col.withField("text", F.coalesce(temp_col["text"], "text")),
        _DEDUP_RESULT_TYPE.names,
    ).drop(temp_name)


def split_sentences(text: str) -> list[str]:
    """Split text after line breaks and sentence-ending punctuation followed by whitespace, preserving all characters."""
    bounds = [
        0,
        *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text)),
        len(text),
    ]
    return [text[start:end] for start, end in pairwise(bounds) if start < end]


def _document_sort_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))


def _find_repeats_by_document(documents: DataFrame, rule: SpanRule) -> DataFrame:
    """Return documents containing repeated spans, with ``earlier`` listing the span hashes seen in earlier documents."""

    def compute_span_keys(texts: pa.Array) -> pa.Array:
        digests = [
            _hash_spans(split_sentences(text or ""), rule)[2]
            for text in texts.to_pylist()
        ]
        flat_digests = np.concatenate(digests)
        keys = pa.StructArray.from_arrays(
            [flat_digests[field].copy() for field in _SPAN_KEY_COLUMNS],
            _SPAN_KEY_COLUMNS,
        )
        return to_list_array([len(text_digests) for text_digests in digests], keys)

    keys = apply_in_blocks(
        compute_span_keys, "text", "array<struct<hash: long, check: int>>"
    )
    hashed = materialize(
        documents.select(
            _document_sort_key().alias("rank"),
            F.hash("text").alias("text_hash"),
            keys.alias("keys"),
        )
    )
    spans = hashed.select("rank", "text_hash", F.inline("keys"))
    span_counts = spans.groupBy(*_SPAN_KEY_COLUMNS).agg(
        F.min("rank").alias("first"), F.count("*").alias("occurrences")
    )
    repeated_spans = span_counts.filter(F.col("occurrences") > 1).drop("occurrences")
    earlier_hashes = F.collect_set(
        F.when(F.col("rank") > F.col("first"), F.col("hash"))
    )
    return (
        join_null_safe(spans, repeated_spans, _SPAN_KEY_COLUMNS, "inner")
        .groupBy("rank", "text_hash")
        .agg(earlier_hashes.alias("earlier"))
    )


def _hash_spans(
    sentences: list[str], rule: SpanRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's start sentence index, exclusive end index and digest, in text order.

    The spans are the shortest qualifying passages that start or end at each sentence. Together they fully cover any
    longer passage, so longer passages do not need to be hashed.
    """
    normalized = [" ".join(sentence.lower().split()) + "\n" for sentence in sentences]
    sentence_count = len(normalized)
    offsets = np.cumsum([0, *map(len, normalized)])
    boundaries = np.arange(sentence_count + 1)

    def search_forward(chars: int) -> np.ndarray:
        return offsets.searchsorted(offsets + chars)

    def search_backward(chars: int) -> np.ndarray:
        return offsets.searchsorted(offsets - chars, "right") - 1

    ends = np.minimum(
        np.maximum(boundaries + rule.sentences, search_forward(rule.min_chars)),
        search_forward(rule.long_chars),
    )
    starts = np.maximum(
        np.minimum(boundaries - rule.sentences, search_backward(rule.min_chars)),
        search_backward(rule.long_chars),
    )
    encoded_spans = np.concatenate(
        [
            (boundaries * len(boundaries) + ends)[ends <= sentence_count],
            (starts * len(boundaries) + boundaries)[starts >= 0],
        ]
    )
    starts, ends = np.divmod(
        np.array(sorted(set(encoded_spans.tolist())), np.int64), len(boundaries)
    )
    normalized_text = "".join(normalized)
    char_ranges = zip(offsets[starts].tolist(), offsets[ends].tolist())
    digests = b"".join(
        [
            xxh3_128_digest(normalized_text[start:end].encode())
            for start, end in char_ranges
        ]
    )
    return starts, ends, np.frombuffer(digests, _DIGEST_DTYPE)


def _deduplicate_text(
    text: str | None, earlier_hashes: pa.Array | None, rule: SpanRule
) -> tuple[str | None, int, int]:
    if text is None:
        return None, 0, 0
    sentences = split_sentences(text)
    starts, ends, digests = _hash_spans(sentences, rule)
    seen = set(earlier_hashes.to_numpy().tolist())
    duplicate_mask = [False] * len(sentences)
    for start, end, span_hash in zip(
        starts.tolist(), ends.tolist(), digests["hash"].tolist()
    ):
        if span_hash in seen:
            duplicate_mask[start:end] = [True] * (end - start)
        seen.add(span_hash)

    kept_sentences = []
    for sentence, is_duplicate in zip(sentences, duplicate_mask):
        if not is_duplicate:
            kept_sentences.append(sentence)
        elif kept_sentences and "\n" in sentence and "\n" not in kept_sentences[-1]:
            # Preserve the line break when the last sentence of a line is removed.
            kept_sentences[-1] = kept_sentences[-1].rstrip() + "\n"
    deduplicated_text = "".join(kept_sentences)
    return deduplicated_text, sum(duplicate_mask), len(text) - len(deduplicated_text)
