"""License detection by diagonal voting, using only built-in Spark functions.

Each word n-gram of a document is hashed and joined to an index of template n-gram positions. Each hit votes for
its diagonal: the document position minus the template position. An exact copy of a template falls on one diagonal,
while insertions and deletions shift the remainder to a nearby one, so nearby diagonals are merged into one
candidate span. Each span is then verified against the template by word-level edit distance.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
"""

import json
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanebook.llm.corpus import DOCUMENT_KEY_COLUMNS, text_key
from lanebook.llm.license_templates import TEMPLATES, LicenseTemplate
from lanebook.llm.seeds import generate_seed_positions, words_at

NGRAM_WORDS = 3

# Maximum number of words inserted or deleted at a single position in a fuzzy match.
MAX_DRIFT = 8

# Limit on the total word count of the templates, since they are broadcast.
MAX_TEMPLATE_WORDS = 1_000_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TEMPLATE_SCHEMA = """template: int, label: string, base: boolean, min_similarity: double, drift: int, min_votes: int,
    template_words: array<string>, symbols: string"""


def find_license_spans(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Return one row per template match: ``doc_id``, ``label``, ``base``, ``first_word`` and ``last_word``
    (zero-based, inclusive) and ``similarity`` (1 - word edit distance / template word count).

    Null and empty texts produce no spans. Rows are deduplicated by id and text. Other columns are ignored.
    """
    spans = _scan_candidate_spans(documents, templates, ngram_words).filter(
        F.col("similarity").isNotNull()
    )
    return spans.select(
        "doc_id", "label", "base", "first_word", "last_word", "similarity"
    )


def license_report(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Aggregate license matches into one row per document, scanning the texts once.

    Columns: ``doc_id``, ``n_words``, the number of base template matches (``n_base``) and their minimum and maximum
    start positions (``first_word``, ``last_word``; null if none), the distinct ``base_labels`` and all ``labels``,
    sorted and comma-separated, and the highest similarity as ``score`` (0 if nothing matches).

    Null texts are treated as empty, and null ids are kept. Rows are deduplicated by id and text.
    """
    is_match = F.col("similarity").isNotNull()
    is_base_match = is_match & F.col("base")

    def collect_labels(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ","
        )

    report = (
        _scan_candidate_spans(documents, templates, ngram_words)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.count_if(is_base_match).alias("n_base"),
            F.min(F.when(is_base_match, F.col("first_word")))
            .cast("long")
            .alias("first_word"),
            F.max(F.when(is_base_match, F.col("first_word")))
            .cast("long")
            .alias("last_word"),
            collect_labels(is_base_match).alias("base_labels"),
            collect_labels(is_match).alias("labels"),
            F.coalesce(F.max("similarity"), F.lit(0.0)).alias("score"),
        )
    )
    return report.drop("text_key")


def _scan_candidate_spans(
    documents: DataFrame, templates: Sequence[LicenseTemplate], ngram_words: int
) -> DataFrame:
    """Return candidate spans, with a null ``similarity`` unless verified. Documents with no match still get a row."""
    template_rows = [
        _build_template_row(template_id, template, ngram_words)
        for template_id, template in enumerate(templates)
    ]
    lengths = [len(template["template_words"]) for template in template_rows]
    if min(lengths, default=0) == 0 or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"give templates of at least one word each and at most {MAX_TEMPLATE_WORDS} in all"
        )
    template_table = _build_template_table(documents.sparkSession, template_rows)
    masks = [
        "1" * size for size in sorted({min(length, ngram_words) for length in lengths})
    ]

    template_ngrams = generate_seed_positions(
        template_table, ["template"], F.col("template_words"), masks, ngram_words
    )
    is_full_ngram = (F.col("span") == F.least("n_words", F.lit(ngram_words))) & (
        F.col("position") + F.col("span") <= F.col("n_words")
    )
    index = template_ngrams.filter(is_full_ngram).select(
        "seed", "template", F.col("position").alias("template_position")
    )

    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)
    document_ngrams = generate_seed_positions(
        documents, ["doc_id", text_key()], words, masks, ngram_words
    )
    thresholds = F.broadcast(template_table.select("template", "drift", "min_votes"))
    spans = _merge_adjacent_diagonals(
        _count_diagonal_votes(document_ngrams, index).join(
            thresholds, "template", "left"
        )
    )
    return spans.join(F.broadcast(template_table), "template", "left").withColumn(
        "similarity", _compute_edit_similarity()
    )


def _build_template_row(
    template_id: int, template: LicenseTemplate, ngram_words: int
) -> dict:
    words = re.findall(_WORD_PATTERN, template.text.translate(_ASCII_LOWERCASE_TABLE))
    symbol_by_word = {
        word: chr(0x10000 + position) for position, word in enumerate(words)
    }
    is_exact = template.min_similarity >= 1
    return {
        "template": template_id,
        "label": template.label,
        "base": template.base,
        "min_similarity": float(template.min_similarity),
        "drift": (
            0
            if is_exact
            else min(MAX_DRIFT, int(len(words) * (1 - template.min_similarity)))
        ),
        "min_votes": max(
            1, min(len(words) - ngram_words + 1, len(words) if is_exact else 2)
        ),
        "template_words": words,
        "symbols": "".join(symbol_by_word[word] for word in words),
    }


def _build_template_table(spark: SparkSession, template_rows: list[dict]) -> DataFrame:
    """Build the template DataFrame from a literal in the query plan, so that no Python runs on the executors."""
    rows = F.from_json(
        F.lit(json.dumps(template_rows)), f"array<struct<{_TEMPLATE_SCHEMA}>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(rows))


def _count_diagonal_votes(ngrams: DataFrame, index: DataFrame) -> DataFrame:
    """Aggregate n-gram hits by diagonal. Each document's first position is always kept, to preserve ``n_words``."""
    is_hit = F.col("template").isNotNull()
    hits = ngrams.join(F.broadcast(index), "seed", "left").filter(
        is_hit | (F.col("position") == 0)
    )
    diagonal = (F.col("position") - F.col("template_position")).alias("diagonal")
    ngram = F.when(
        is_hit, F.struct("position", words_at(F.col("span")).alias("words"))
    ).alias("gram")
    diagonal_hits = hits.select(
        *DOCUMENT_KEY_COLUMNS,
        "n_words",
        "template",
        diagonal,
        "position",
        "span",
        ngram,
    )
    return diagonal_hits.groupBy(
        *DOCUMENT_KEY_COLUMNS, "n_words", "template", "diagonal"
    ).agg(
        F.collect_set("gram").alias("grams"),
        F.min("position").alias("first_word"),
        F.max(F.col("position") + F.col("span") - 1).alias("last_word"),
    )


def _merge_adjacent_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals that reach ``min_votes`` and are within the template's ``drift`` of each other into spans."""
    has_min_votes = F.size("grams") >= F.col("min_votes")
    masked_columns = {
        name: F.when(has_min_votes, F.col(name))
        for name in ("template", "diagonal", "grams")
    }
    # Repartition by document once, so that later steps need no further shuffle.
    candidates = (
        diagonals.filter(has_min_votes | (F.col("first_word") == 0))
        .withColumns(masked_columns)
        .repartition(*DOCUMENT_KEY_COLUMNS)
    )
    window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "template").orderBy("diagonal")
    exceeds_drift = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("drift")
    with_chain_ids = candidates.withColumn("is_apart", exceeds_drift).withColumn(
        "chain", F.count_if("is_apart").over(window)
    )
    return with_chain_ids.groupBy(
        *DOCUMENT_KEY_COLUMNS, "n_words", "template", "chain"
    ).agg(
        F.flatten(F.collect_list("grams")).alias("grams"),
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
    )


def _compute_edit_similarity() -> Column:
    """Compute the Levenshtein similarity of a span and its template, encoding each word as a single symbol.

    Comparing the actual words rules out hash collisions. Words not covered by any hit count as mismatches.
    """

    def encode_word(position: Column) -> Column:
        word = F.array_max(
            F.transform(
                "grams",
                lambda ngram: F.get(ngram["words"], position - ngram["position"]),
            )
        )
        template_position = F.array_position("template_words", word).cast("int")
        return F.when(
            template_position > 0, F.substring("symbols", template_position, 1)
        ).otherwise("?")

    template_length = F.size("template_words")
    encoded_span = F.array_join(
        F.transform(F.sequence("first_word", "last_word"), encode_word), ""
    )
    max_edits = F.floor(template_length * (1 - F.col("min_similarity")) + 1e-9).cast(
        "int"
    )
    is_length_in_range = (
        F.abs(F.col("last_word") - F.col("first_word") + 1 - template_length)
        <= max_edits
    )
    edit_distance = F.nullif(
        F.call_function("levenshtein", encoded_span, F.col("symbols"), max_edits),
        F.lit(-1),
    )
    return F.when(is_length_in_range, 1 - edit_distance / template_length)
