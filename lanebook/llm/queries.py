"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to an entire table."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanebook.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    pii,
    repeated_spans,
    sharding,
    simhash,
)
from lanebook.llm.corpus import load_table
from lanebook.llm.token_index import write_token_index
from lanebook.llm.vector_search import build_index_pages, quantize_vectors, search_top_k
from lanebook.scratch import materialize, create_scratch_folder

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.lanebook.surrogate.secret"
_DEMO_SECRET = "public key for trial runs"

VECTOR_SCALE = 256
QUERY_ID_STEP = 50
NUM_NEIGHBOURS = 5
EOS_TOKEN_ID = 2
SHARD_COUNT = 8

logger = logging.getLogger(__name__)


def get_surrogate_secret(spark: SparkSession) -> bytes:
    """Read ``SECRET_CONFIG_KEY`` from the session config, falling back to a publicly known key for demo use only."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        logger.warning(
            "%s is not set, so anyone can test guesses against the surrogates",
            SECRET_CONFIG_KEY,
        )
    return (secret or _DEMO_SECRET).encode()


def token_digests() -> list[Column]:
    """Return ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for validating a round trip against another encoder."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document shares a 13-word span with a benchmark item, allowing up to two substitutions."""
    documents, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(documents, benchmark)


def texts_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the number of replacements."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.replace_personal_data(
        documents, get_surrogate_secret(spark), count_column="n_replaced"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by quantized inner product, excluding itself."""
    vectors = quantize_vectors(
        load_table(spark, data_dir, "embeddings"), "embedding", VECTOR_SCALE
    )
    return search_top_k(
        build_index_pages(vectors),
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0),
        NUM_NEIGHBOURS,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training."""
    documents = load_table(spark, data_dir, "documents")
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    predictions = language.identify_languages(
        documents, language.fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    return bpe.round_trip(load_table(spark, data_dir, "documents")).select(
        "doc_id", *token_digests()
    )


def indexed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as a token index, and read back each document's start offset, token count and checksum."""
    index = write_token_index(
        load_table(spark, data_dir, "documents"),
        create_scratch_folder(spark, "tokens"),
        EOS_TOKEN_ID,
    )
    return index.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license phrases and notices detected in each document."""
    return licenses.license_report(load_table(spark, data_dir, "documents"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated spans, keeping first occurrences, and return each text with the amount removed."""
    return repeated_spans.remove_repeated_spans(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size; ``slot`` is the position within the shard.

    ``grown_shard`` is always null: shards are balanced by size, not determined by key, so it cannot be predicted.
    """
    sized_documents = sharding.with_size_and_key_hash(
        load_table(spark, data_dir, "documents")
    )
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    records = materialize(
        sized_documents.select("doc_id", "size", checksum, "key_hash")
    )
    store = sharding.SlotMapStore(spark, create_scratch_folder(spark, "slots"))
    sharding.rebalance(records, store, SHARD_COUNT)
    return sharding.shard_layout(records, store.load()).select(
        "record.doc_id",
        "record.size",
        "record.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        load_table(spark, data_dir, "documents")
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
