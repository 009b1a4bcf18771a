"""Token index that stores a corpus as wavelet-matrix shards, supporting lookup, count and search without decoding.

Documents are range-partitioned by id, and each task tokenizes its partition and splits it into shards on document
boundaries. Each shard is a single-row, Zstandard-compressed Parquet file, so writes use Spark's commit protocol, work
on any storage and tolerate executor loss. A shard stores its token offset within its partition; a small table holds
the global start offset of each partition.
"""

import posixpath
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lanebook.llm.corpus import text_key
from lanebook.llm.tasks import block_bounds, add_package_to_worker_path
from lanebook.llm.tokenizing import BlockEncoder, load_tokenizer, broadcast_tokenizer
from lanebook.llm.wavelet import WaveletMatrix
from lanebook.operators.keyed import shuffle_partitions

# Target shard size. A shard is closed after the document that reaches this token count.
SHARD_TOKENS = 1 << 22

_SHARD_SCHEMA = """part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, alphabet binary,
    planes binary"""
_WORDS_PER_CALL = 100


def write_token_index(
    documents: DataFrame,
    path: str,
    eos_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenIndex":
    """Encode each full text with the ``tokenizers`` library, append ``eos_id``, and write a new index to ``path``.

    Documents are sorted by ascending id, with nulls last and ties broken by a hash of the text. Rows are not
    deduplicated. A null or empty text is encoded as just ``eos_id``. Other columns are ignored.
    """
    add_package_to_worker_path()
    spark = documents.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            batch[start:end]
            .drop_columns("text")
            .append_column(
                "ids", _get_encoder(tokenizer_bc.value)(batch["text"][start:end])
            )
            for batch in batches
            for start, end in block_bounds(batch["text"])
        )
        offset = 0
        for rows in _split_into_shards(encoded, shard_tokens):
            shard = _build_shard_row(rows, eos_id, offset)
            offset += shard["n_tokens"][0].as_py()
            yield shard

    sort_keys = [F.asc_nulls_last("doc_id"), "text_key"]
    keyed_df = documents.select(F.col("doc_id").cast("long"), text_key(), "text")
    sorted_df = keyed_df.repartitionByRange(
        shuffle_partitions(keyed_df), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shards = sorted_df.select(
        F.spark_partition_id().alias("part"), "doc_id", "text"
    ).mapInArrow(build_shards, _SHARD_SCHEMA)
    shards.write.options(compression="zstd", maxRecordsPerFile=1).parquet(
        posixpath.join(path, "shards")
    )

    part_totals = (
        _read_shards(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    )
    part_start = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    part_totals.select("part", part_start.alias("part_start")).write.parquet(
        posixpath.join(path, "parts")
    )
    return TokenIndex(spark, path)


@dataclass(frozen=True)
class Shard:
    """A deserialized shard. Document ``i`` spans the shard-local positions ``[bounds[i], bounds[i + 1])``."""

    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    def located(self, positions: np.ndarray) -> dict:
        """Map shard-local positions to their global ``position`` and ``doc_id``."""
        doc_indices = self.bounds.searchsorted(positions, "right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
        }


class TokenIndex:
    """Query interface for a stored index. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, path: str):
        # Safe to broadcast: there is one row per write task, regardless of corpus size.
        part_offsets = F.broadcast(
            spark.read.schema("part int, part_start long").parquet(
                posixpath.join(path, "parts")
            )
        )
        joined_df = _read_shards(spark, path).join(part_offsets, "part")
        self.shards = joined_df.withColumn(
            "start", F.col("part_start") + F.col("offset")
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32)."""

        def decode_documents(shard: Shard) -> dict:
            buffers = [
                None,
                pa.py_buffer((4 * shard.bounds).astype(np.int32)),
                pa.py_buffer(shard.matrix.tokens()),
            ]
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": pa.Array.from_buffers(pa.binary(), len(shard.doc_ids), buffers),
            }

        return _query_shards(
            self.shards,
            decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``position``, ``doc_id`` and ``token_id`` for ``[start, end)``, loading only overlapping shards."""

        def read_tokens(shard: Shard) -> dict:
            positions = np.arange(
                max(0, start - shard.start), min(len(shard.matrix), end - shard.start)
            )
            return shard.located(positions) | {
                "token_id": shard.matrix.access(positions).astype(np.int32)
            }

        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        # Literal bounds enable predicate pushdown, so the Parquet reader skips files from other partitions.
        min_part, max_part = (
            self.shards.filter(overlaps).agg(F.min("part"), F.max("part")).first()
        )
        matching_shards = self.shards.filter(
            F.col("part").between(min_part, max_part) & overlaps
        )
        return _query_shards(
            matching_shards, read_tokens, "position long, doc_id long, token_id int"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id``. An empty index returns no rows."""
        distinct_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard) -> dict:
            counts = [shard.matrix.count(token_id) for token_id in distinct_ids]
            return {
                "token_id": pa.array(distinct_ids, pa.int32()),
                "occurrences": pa.array(counts, pa.int64()),
            }

        shard_counts = _query_shards(
            self.shards, count_tokens, "token_id int, occurrences long"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the start ``position`` and ``doc_id`` of every match of the token sequence within a document."""
        if not token_ids:
            raise ValueError("give at least one token id")

        def find_matches(shard: Shard) -> dict:
            rarest_offset = min(
                range(len(token_ids)),
                key=lambda offset: shard.matrix.count(token_ids[offset]),
            )
            starts = shard.matrix.occurrences(token_ids[rarest_offset]) - rarest_offset
            document_ends = shard.bounds[shard.bounds.searchsorted(starts, "right")]
            starts = starts[(starts >= 0) & (starts + len(token_ids) <= document_ends)]
            for offset in set(range(len(token_ids))) - {rarest_offset}:
                starts = starts[
                    shard.matrix.access(starts + offset) == token_ids[offset]
                ]
            return shard.located(starts)

        return _query_shards(self.shards, find_matches, "position long, doc_id long")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(posixpath.join(path, "shards"))


def _query_shards(
    shards: DataFrame, query_fn: Callable[[Shard], dict], schema: str
) -> DataFrame:
    """Apply ``query_fn`` to each shard. It must return a dict mapping column names to arrays."""
    add_package_to_worker_path()

    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_struct_array() for batch in batches):
            bounds = np.concatenate([[0], row["lengths"].values.to_numpy().cumsum()])
            matrix = WaveletMatrix.from_bytes(
                row["alphabet"].as_py(), row["planes"].as_py(), row["n_tokens"].as_py()
            )
            yield pa.record_batch(
                query_fn(
                    Shard(row["start"].as_py(), row["doc_ids"].values, bounds, matrix)
                )
            )

    return shards.mapInArrow(query_partition, schema)


def _split_into_shards(
    blocks: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, token_count = [], 0
    for block in blocks:
        while len(block):
            cumulative_tokens = token_count + np.cumsum(
                block["ids"].value_lengths().to_numpy() + 1
            )
            row_count = min(
                len(block), int(cumulative_tokens.searchsorted(shard_tokens)) + 1
            )
            buffer.append(block[:row_count])
            block = block[row_count:]
            token_count = cumulative_tokens[row_count - 1]
            if token_count >= shard_tokens:
                rows = pa.concat_batches(buffer)
                buffer = []
                token_count = 0
                yield rows
    if buffer:
        yield pa.concat_batches(buffer)


def _build_shard_row(rows: pa.RecordBatch, eos_id: int, offset: int) -> pa.RecordBatch:
    lengths = rows["ids"].value_lengths().to_numpy().astype(np.int64)
    matrix = WaveletMatrix.build(
        np.insert(rows["ids"].flatten().to_numpy(), lengths.cumsum(), eos_id)
    )
    alphabet, planes = matrix.to_bytes()
    columns = {
        "part": rows["part"][:1],
        "offset": [offset],
        "n_tokens": [len(matrix)],
        "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
        "lengths": pa.ListArray.from_arrays([0, len(rows)], lengths + 1),
        "alphabet": [alphabet],
        "planes": [planes],
    }
    return pa.record_batch(columns)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> BlockEncoder:
    """Return the encoder, cached per Python worker so that its word cache is reused across tasks."""
    tokenizer = load_tokenizer(definition)

    def encode(texts: list[str]) -> list[bytes]:
        batches = batched(texts, _WORDS_PER_CALL if encoder.by_word else 1)
        return [ids for batch in batches for ids in _encode_batch(tokenizer, batch)]

    model = tokenizer.model
    encoder = BlockEncoder(
        tokenizer,
        encode,
        lambda pre_token: [token.id for token in model.tokenize(pre_token)],
    )
    return encoder


def _encode_batch(tokenizer: Tokenizer, texts: Sequence[str]) -> list[bytes]:
    """Encode texts independently in a single tokenizer call, using ``word_ids`` to split the output by text."""
    encoding = tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
    ids = np.array(encoding.ids, np.int32).tobytes()
    byte_offsets = 4 * np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1))
    return [ids[start:end] for start, end in pairwise(byte_offsets.tolist())]
