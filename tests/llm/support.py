"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Names of the operators' intermediate and output columns, used to test for name collisions.
CLASHING_COLUMNS = """text_key fields finding repeats words block mask position seed span rank score ids fingerprint
    count shard run order record part edits template label first a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "1234 !!! ...",
    "ΟΔΟΣ İstanbul STRAẞE e\u0301 \u0301 \u212a\u00a0 \u0085\x1c\x00end",
    "日本語のテキスト。😀👍🏽",
    "it's <|endoftext|>WE'LL <|ENDOFTEXT|> </w> a</w>",
]


def random_text(seed: int, num_words: int, alphabet: str = "bdgklmnprstaeiou") -> str:
    """Generate random words, so that texts with different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def corpus(
    spark: SparkSession,
    rows: list[tuple],
    *,
    id_column: str = "doc_id",
    clashing: bool = False,
) -> DataFrame:
    """Build a three-partition DataFrame from ``(id, text[, lang])`` tuples. ``clashing`` adds ``CLASHING_COLUMNS``."""
    columns = {
        id_column: pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CLASHING_COLUMNS
        if clashing
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def odd_rows() -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (50, random_text(50, 70_000))]
    return [
        *rows,
        (60, random_text(60, 80)),
        (60, random_text(60, 80)),
        (60, random_text(61, 80)),
        (None, random_text(62, 80)),
        (None, None),
    ]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sort_rows(rows) -> list:
    """Tuples sorted as ``tests.support.values`` sorts them, nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
