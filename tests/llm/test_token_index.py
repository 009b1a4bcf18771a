import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lanebook.llm.queries import indexed_documents
from lanebook.llm.token_index import TokenIndex, write_token_index
from lanebook.llm.wavelet import WaveletMatrix
from tests.llm.support import corpus, sort_rows, odd_rows, random_text, tokenizer_path
from tests.support import read_rows, values

END = 2


def encode_text(tokenizer: Tokenizer, text: str | None) -> np.ndarray:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END], "<u4"
    )


@pytest.mark.parametrize(
    ("length", "symbols"),
    [(1, 1), (511, 2), (512, 3), (513, 1), (9000, 256), (200_000, 90_000)],
)
def test_wavelet_matrix_supports_access_count_and_locate(length, symbols):
    tokens = np.random.default_rng(length).integers(5, 5 + symbols, length)
    matrix = WaveletMatrix.from_bytes(*WaveletMatrix.build(tokens).to_bytes(), length)
    assert np.array_equal(matrix.tokens(), tokens)
    assert np.array_equal(matrix.access(np.arange(0, length, 7)), tokens[::7])
    for token in (tokens[0], tokens[-1], 4):
        assert np.array_equal(
            matrix.occurrences(token), np.flatnonzero(tokens == token)
        )
        assert matrix.count(token, length // 3, length) == np.count_nonzero(
            tokens[length // 3 :] == token
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_in_id_order(spark, tmp_path, name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    documents = corpus(spark, odd_rows(), clashing=True)
    write_token_index(
        documents, str(tmp_path), END, tokenizer_path(name), shard_tokens=20
    )
    rows = values(
        TokenIndex(spark, str(tmp_path)).documents(),
        "start",
        "n_tokens",
        "doc_id",
        "ids",
    )
    assert [start for start, *_ in rows] == np.cumsum(
        [0, *(length for _, length, *_ in rows[:-1])]
    ).tolist()
    expected = sort_rows(
        (doc_id, encode_text(tokenizer, text).tobytes()) for doc_id, text in odd_rows()
    )
    assert [row[2] for row in rows] == [doc_id for doc_id, _ in expected]
    assert sort_rows(row[2:] for row in rows) == expected


def test_persisted_index_supports_access_count_and_phrase_lookup(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    rows = [
        (n, f"fox {random_text(n, 30)} {'the red fox ' * (n % 3)} the red")
        for n in range(60)
    ]
    index = write_token_index(corpus(spark, rows), str(tmp_path), END, shard_tokens=300)
    assert (
        len(list((tmp_path / "shards").glob("*.parquet"))) == index.shards.count() > 8
    )
    token_rows = [
        (doc_id, int(token))
        for doc_id, text in rows
        for token in encode_text(tokenizer, text)
    ]
    tokens = [token for _, token in token_rows]
    phrase = encode_text(tokenizer, "the red fox")[:-1].tolist()

    assert values(index.tokens_between(250, 1000)) == [
        (n, *token_rows[n]) for n in range(250, 1000)
    ]
    assert values(index.tokens_between(10**6, 10**7)) == []
    counts = values(index.counts([END, phrase[0], 49_000]))
    assert counts == [(END, 60), (phrase[0], tokens.count(phrase[0])), (49_000, 0)]
    occurrences = values(index.occurrences(phrase))
    assert occurrences == [
        (n, token_rows[n][0])
        for n in range(len(token_rows))
        if tokens[n : n + 3] == phrase
    ]
    assert values(index.occurrences([END, phrase[2]])) == []


def test_handles_empty_input(spark, tmp_path):
    assert (
        values(write_token_index(corpus(spark, []), str(tmp_path), END).documents())
        == []
    )


def test_query_matches_reference_tokenizer(spark, small_corpus):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = []
    offset = 0
    for row in sorted(
        read_rows(small_corpus, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = encode_text(tokenizer, row["text"])
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert values(indexed_documents(spark, small_corpus)) == expected
