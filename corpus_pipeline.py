"""Turn raw documents into training tokens: language filtering, near-deduplication, decontamination, PII masking, BPE.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. ``sf_dir`` is a data directory containing the ``documents`` and ``benchmark`` tables.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanebook.llm import bpe, decontamination, language, pii, simhash
from lanebook.llm.corpus import load_table, unique_column_name
from lanebook.llm.queries import get_surrogate_secret, token_digests
from lanebook.scratch import materialize_with_cleanup
from lanebook.session import get_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts it cannot confidently identify.

    Null, letterless and ambiguous texts are dropped. A null ``lang`` does not exclude a row and is not filled in.
    """
    return language.filter_identified_languages(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null texts and uncontaminated duplicate rows are kept."""
    return decontamination.decontaminate(docs, load_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified texts. No rows are dropped."""
    count_column = unique_column_name(docs, "changes")
    masked = pii.replace_personal_data(
        docs, get_surrogate_secret(spark), count_column=count_column
    )
    if "n_chars" in docs.columns:
        length = F.when(F.col(count_column) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        masked = masked.withColumn("n_chars", length)
    return masked.drop(count_column)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, BPE ``ids`` and digests of the ids and decoded text. Null texts have no ids."""
    return bpe.round_trip(docs).select("doc_id", "ids", *token_digests())


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii_surrogates", replace_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline over a data folder and save its tokens."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens, as Parquet")
    parser.add_argument(
        "--master",
        help="a Spark master, such as local[8]; leave it out under spark-submit",
    )
    args = parser.parse_args(argv)
    run(get_session(args.master), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
