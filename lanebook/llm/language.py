"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a binary codeword. For each bit, a logistic classifier over hashed byte n-grams separates the
languages with that bit set from the rest. The predicted language is the one whose codeword minimizes the loss,
with each bit weighted by its classifier's reliability on that language (Escalera, Pujol and Radeva, 2008). This
tolerates a few misclassified bits, and a text that is similarly close to two codewords is flagged as ambiguous.

Training uses a bounded sample. Prediction uses every n-gram of every text and requires no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanebook.llm.corpus import with_struct_fields
from lanebook.llm.tasks import apply_in_blocks, add_package_to_worker_path
from lanebook.scratch import materialize

UNDETERMINED = "und"

# Training sample limits: maximum texts per language and maximum characters per excerpt.
SAMPLE_TEXTS = 2000
EXCERPT_CHARS = 2000

# Bounds the size of the broadcast model, which grows logarithmically with the number of languages.
MAX_LANGUAGES = 1000

# A prediction is ambiguous unless its score exceeds the runner-up's by at least this margin.
MIN_SCORE_MARGIN = 0.2

_NGRAM_SIZES = (2, 3, 4)
_BUCKET_BITS = 17
_NGRAM_BATCH_SIZE = 1 << 16

# Confidence stops growing beyond this many n-grams, so that a long bilingual text stays ambiguous.
_NGRAM_SCALE_CAP = 1000

_TEXTS_PER_LEARNER = 2000
_MAX_LEARNERS = 8
_STEPS_PER_TEXT = 4
_MIN_STEPS = 2000
_LEARNING_RATE = 0.3

_LETTER = regex.compile(r"\p{L}")
_ASCII_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. ``codewords`` (values -1 and 1) and ``reliability`` have one row per language,
    and ``weights`` has one row per n-gram bucket. All three have one column per bit.
    """

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert per-bit classifier margins into language scores that sum to 1."""
        losses = (self.reliability * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        # Two codewords differ in about half of their bits, so twice the loss difference approximates the log-odds.
        odds = np.exp(2 * (losses.min() - losses))
        return odds / odds.sum()

    def predict(
        self, text: str | None, min_score_margin: float = MIN_SCORE_MARGIN
    ) -> tuple[str, float, bool]:
        """Return the predicted language, its score, and whether the prediction is ambiguous."""
        if not (self.languages and text and _LETTER.search(text)):
            return UNDETERMINED, 0.0, False
        scores = self.decode(_compute_margins(self.weights, _hash_ngrams(text)))
        best, runner_up = np.sort(np.append(scores, 0))[:-3:-1]
        return (
            self.languages[scores.argmax()],
            float(best),
            bool(best - runner_up < min_score_margin),
        )


def fit_language_model(
    labelled: DataFrame,
    sample_size: int = SAMPLE_TEXTS,
    excerpt_chars: int = EXCERPT_CHARS,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows with no label or no letters.

    Sampling is hash-based: at most ``sample_size`` distinct texts per language, each contributing one excerpt of
    at most ``excerpt_chars`` characters. Parallel tasks each train on a shard of the sample, and their weights are
    averaged. The result is independent of row order and partitioning.
    """
    add_package_to_worker_path()
    sample = materialize(_sample_training_texts(labelled, sample_size, excerpt_chars))
    counts = dict(sample.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    languages = sorted(counts)
    codes = codewords(len(languages))
    weights = np.zeros((1 << _BUCKET_BITS, codes.shape[1]), np.float32)
    correct_counts = np.ones(codes.shape)
    num_learners = min(
        _MAX_LEARNERS, math.ceil(sum(counts.values()) / _TEXTS_PER_LEARNER)
    )

    def train_learner(rows: pa.Table) -> pa.Table:
        texts = {language: [] for language in languages}
        for row in rows.sort_by("number").to_pylist():
            texts[row["lang"]].append(row["excerpt"])
        learner_weights, hits = _train_classifiers(
            list(texts.values()), codes, seed=rows["learner"][0].as_py()
        )
        return pa.table(
            {
                "learner": rows["learner"][:1],
                "weights": [learner_weights.tobytes()],
                "hits": [hits.tobytes()],
            }
        )

    if len(languages) > 1:
        # Replicate languages with fewer texts than learners to all learners, so that each trains on every language.
        is_rare = F.col("lang").isin(
            [language for language in languages if counts[language] < num_learners]
        )
        learner_ids = F.when(is_rare, F.lit(list(range(num_learners)))).otherwise(
            F.array(F.col("number") % num_learners)
        )
        sharded = sample.withColumn(
            "learner", F.explode(learner_ids)
        ).repartitionByRange(num_learners, "learner")
        fitted = sharded.groupBy("learner").applyInArrow(
            train_learner, "learner int, weights binary, hits binary"
        )
        for _, learner_weights, hits in sorted(fitted.collect()):
            weights += (
                np.frombuffer(learner_weights, np.float32).reshape(weights.shape)
                / num_learners
            )
            correct_counts += np.frombuffer(hits).reshape(correct_counts.shape)
    return LanguageModel(
        languages,
        codes,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
        weights,
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score_margin: float = MIN_SCORE_MARGIN,
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns, based only on ``text``.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are flagged as ambiguous and resolved to the language that sorts first.
    """
    return with_struct_fields(
        documents,
        _predict_language(documents, model, min_score_margin),
        _PREDICTION_TYPE.names,
    )


def filter_identified_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score_margin: float = MIN_SCORE_MARGIN,
) -> DataFrame:
    """Keep the rows whose language is identified unambiguously, leaving their columns unchanged.

    If the model has no languages, only texts with no letters are filtered out.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(_LETTER.pattern))
    prediction = _predict_language(documents, model, min_score_margin)
    return documents.filter(
        (prediction["lang_pred"] != UNDETERMINED) & ~prediction["ambiguous"]
    )


def codewords(language_count: int) -> np.ndarray:
    """Build one -1/1 codeword per language: an exhaustive code for up to six languages, else a dense random code."""
    if language_count <= 6:
        split_masks = np.arange(1, 2 ** max(1, language_count - 1))
        return np.where(
            split_masks >> np.arange(language_count)[:, None] & 1, -1.0, 1.0
        )
    rng = np.random.default_rng(language_count)
    candidates = rng.choice(
        [-1.0, 1.0], (50, language_count, math.ceil(10 * math.log2(language_count)))
    )
    off_diagonal = ~np.eye(language_count, dtype=bool)
    return min(candidates, key=lambda code: (code @ code.T)[off_diagonal].max())


def _predict_language(
    documents: DataFrame, model: LanguageModel, min_score_margin: float
) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                broadcast_model.value.predict(text, min_score_margin)
                for text in texts.to_pylist()
            ],
            _PREDICTION_TYPE,
        )

    return apply_in_blocks(
        predict, "text", "lang_pred string, score double, ambiguous boolean"
    )


def _sample_training_texts(
    labelled: DataFrame, sample_size: int, excerpt_chars: int
) -> DataFrame:
    """Return ``lang``, ``excerpt`` and a per-language row ``number``. Texts are downsampled before the shuffle."""
    rows = labelled.select(F.col("lang").cast("string"), "text").filter(
        F.col("lang").isNotNull()
    )
    rates = (
        rows.groupBy("lang")
        .agg((2 * sample_size / F.count("*")).alias("rate"))
        .limit(MAX_LANGUAGES + 1)
    )
    sample_key = F.xxhash64("text") / 2.0**64 + 0.5
    sampled = rows.join(F.broadcast(rates), "lang").filter(
        (sample_key < F.col("rate")) & F.col("text").rlike(_LETTER.pattern)
    )
    start = (
        F.pmod(
            F.hash("text"), F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
        )
        + 1
    )
    excerpts = sampled.select(
        "lang",
        sample_key.alias("draw"),
        F.substring("text", start, excerpt_chars).alias("excerpt"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy("draw", "excerpt")
    )
    return (
        excerpts.distinct()
        .select("lang", "excerpt", row_number.alias("number"))
        .filter(F.col("number") <= sample_size)
    )


def _hash_ngrams(text: str) -> np.ndarray:
    """Hash a text's byte n-grams into buckets, after lowercasing it and replacing ASCII non-letters with spaces."""
    normalized = b" %b   " % b" ".join(
        text.lower().encode().translate(_ASCII_NON_LETTERS_TO_SPACES).split()
    )
    windows = np.ndarray(len(normalized) - 3, "<u4", normalized, strides=1).copy()
    ngrams = np.concatenate(
        [windows & np.uint32(256**size - 1) for size in _NGRAM_SIZES]
    )
    return ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - _BUCKET_BITS)


def _feature_scale(ngram_count: int) -> float:
    return math.sqrt(min(ngram_count, _NGRAM_SCALE_CAP)) / ngram_count


def _compute_margins(weights: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    total = np.zeros(weights.shape[1])
    for start in range(0, len(buckets), _NGRAM_BATCH_SIZE):
        batch_weights = weights.take(buckets[start : start + _NGRAM_BATCH_SIZE], axis=0)
        total += np.ones(len(batch_weights), np.float32) @ batch_weights
    return total * _feature_scale(len(buckets))


def _train_classifiers(
    texts: list[list[str]], codes: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Train all bit classifiers with AdaGrad on short spans, sampling languages round-robin to balance the classes.

    Returns the weights and the number of correct predictions per language and bit, counted before each update.
    """
    rng = np.random.default_rng(seed)
    weights = np.zeros((1 << _BUCKET_BITS, codes.shape[1]), np.float32)
    squared_gradient_sums = np.full_like(weights, 0.01)
    hits = np.zeros(codes.shape)
    num_steps = max(_MIN_STEPS, _STEPS_PER_TEXT * sum(map(len, texts)))
    for step, (text_rand, start_rand, length_rand) in enumerate(
        rng.random((num_steps, 3))
    ):
        language = step % len(texts)
        text = texts[language][int(text_rand * len(texts[language]))]
        length = int(10 * 30**length_rand)
        start = int(start_rand * max(0, len(text) - length))
        ngrams = _hash_ngrams(text[start : start + length])
        signed_margins = codes[language] * _compute_margins(weights, ngrams)
        hits[language] += signed_margins > 0
        buckets, counts = np.unique(ngrams, return_counts=True)
        gradient = np.outer(
            counts * _feature_scale(len(ngrams)),
            codes[language] * np.exp(-np.logaddexp(0, signed_margins)),
        )
        squared_gradient_sums[buckets] += gradient**2
        weights[buckets] += (
            _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sums[buckets])
        )
    return weights, hits
