"""PII pseudonymization: replace personal data with realistic surrogates so that texts still read naturally.

Email, street and IP addresses, phone, card, bank and social security numbers, secrets and person names get
format-preserving surrogates derived from a keyed hash of their normalized value. An entity therefore has the same
surrogate across all its variants and all documents. Collisions are detected corpus-wide and retried, so distinct
entities stay distinct and surrogates do not reuse real values (except for given names, which are swapped).

Collision checking shuffles only mentions and distinct entities. Scratch tables containing real values are deleted
as soon as the replacements have been computed.
"""

from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanebook.llm.corpus import DOCUMENT_KEY_COLUMNS, text_key, join_document_results
from lanebook.llm.entities import (
    MENTION_PREFILTER_PATTERN,
    find_mentions,
    replace_spans,
)
from lanebook.llm.person_names import FEMALE, MALE
from lanebook.llm.surrogates import generate_surrogate, apply_mention_format
from lanebook.llm.tasks import apply_in_blocks, add_package_to_worker_path
from lanebook.operators.keyed import join_null_safe
from lanebook.scratch import materialize_with_cleanup, materialize

# Attempt numbers to try in each pass for entities that do not have a surrogate yet.
_ATTEMPT_BATCHES = [
    range(0, 1),
    range(1, 8),
    *(range(start, start + 24) for start in range(8, 200, 24)),
]

_ENTITY_KEY_COLUMNS = ["kind", "value"]
_MENTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "value": pa.string(),
        }
    )
)


def detect_mentions(documents: DataFrame) -> DataFrame:
    """Return one row per mention: ``doc_id``, ``text_key``, ``start``/``end`` character offsets, ``kind``, ``value``."""

    def detect(texts: pa.Array) -> pa.Array:
        flagged_texts = zip(
            texts,
            pc.match_substring_regex(texts, MENTION_PREFILTER_PATTERN).to_pylist(),
        )
        return pa.array(
            [
                find_mentions(text.as_py()) if is_candidate else []
                for text, is_candidate in flagged_texts
            ],
            _MENTIONS_TYPE,
        )

    mentions = apply_in_blocks(
        detect,
        "text",
        "array<struct<start: int, end: int, kind: string, value: string>>",
    )
    return documents.select("doc_id", text_key(), "text").select(
        *DOCUMENT_KEY_COLUMNS, F.inline(mentions)
    )


def assign_surrogates(mentions: DataFrame, secret: bytes) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) pair a ``surrogate`` that is unique within its kind.

    Surrogates never match a real value, except that given names are swapped with one another. Collisions are
    resolved by lowest attempt number, then lowest value, and the remaining entities are retried.
    """
    if not secret:
        raise ValueError("surrogates need a secret key")
    add_package_to_worker_path()

    @F.arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array(
            [
                generate_surrogate(secret, *entity_and_attempt)
                for entity_and_attempt in rows
            ],
            pa.string(),
        )

    pending = materialize(mentions.select(*_ENTITY_KEY_COLUMNS).distinct())
    reserved = pending.filter(~F.col("kind").isin(FEMALE, MALE)).select(
        "kind", F.col("value").alias("surrogate")
    )
    assignments = []
    for attempts in _ATTEMPT_BATCHES:
        entity_attempts = pending.withColumn(
            "attempt", F.explode(F.lit(list(attempts)))
        )
        candidates = materialize(
            entity_attempts.withColumn(
                "surrogate", generate_candidates(*_ENTITY_KEY_COLUMNS, "attempt")
            )
        )
        available = candidates.filter(F.col("surrogate") != F.col("value")).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        deduplicated = available.groupBy("kind", "surrogate").agg(
            F.min(F.struct("attempt", "value")).alias("winner")
        )
        by_entity = deduplicated.select("kind", "surrogate", "winner.*").groupBy(
            *_ENTITY_KEY_COLUMNS
        )
        assignments.append(
            materialize(
                by_entity.agg(F.min_by("surrogate", "attempt").alias("surrogate"))
            )
        )
        pending = materialize(
            pending.join(assignments[-1], _ENTITY_KEY_COLUMNS, "left_anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments)
        reserved = reserved.unionByName(assignments[-1].select("kind", "surrogate"))
    raise RuntimeError(f"found no free surrogate for {pending.count()} entities")


def replace_personal_data(
    documents: DataFrame, secret: bytes, count_column: str | None = None
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, preserving all rows and columns of ``documents``.

    Texts with no mentions, including null and empty ones, are unchanged. Rows with null or duplicate ids are
    processed normally. If ``count_column`` is given, that column is added or overwritten with the number of
    replacements. Anyone who has ``secret`` can test guesses of the real values.
    """

    def build_document_edits() -> DataFrame:
        mentions = materialize(detect_mentions(documents))
        resolved = join_null_safe(
            mentions, assign_surrogates(mentions, secret), _ENTITY_KEY_COLUMNS, "inner"
        )
        edit = F.struct("start", "end", "surrogate")
        return resolved.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            F.sort_array(F.collect_set(edit)).alias("edits")
        )

    @F.arrow_udf("string")
    def rewrite(texts: pa.Array, edits: pa.Array) -> pa.Array:
        pairs = zip(texts, edits.to_pylist())
        return pa.array(
            [
                text_edits and _apply_replacements(text.as_py(), text_edits)
                for text, text_edits in pairs
            ],
            pa.string(),
        )

    document_edits = materialize_with_cleanup(
        documents.sparkSession, build_document_edits
    )
    joined, result_column = join_document_results(
        documents, document_edits, F.octet_length(F.to_json("edits")) + 32
    )
    edits = F.col(result_column)["edits"]
    updated_columns = {
        "text": F.coalesce(
            rewrite(F.when(edits.isNotNull(), F.col("text")), edits), "text"
        )
    }
    if count_column:
        updated_columns[count_column] = F.coalesce(F.array_size(edits), F.lit(0)).cast(
            "long"
        )
    return joined.withColumns(updated_columns).drop(result_column)


def _apply_replacements(text: str, edits: list[dict]) -> str:
    spans = ((edit["start"], edit["end"], edit["surrogate"]) for edit in edits)
    return replace_spans(
        text,
        [
            (start, end, apply_mention_format(surrogate, text[start:end]))
            for start, end, surrogate in spans
        ],
    )
