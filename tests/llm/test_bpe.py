import json
import random
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanebook.llm.bpe import BpeCodec, MergeTable, decode_documents, encode_documents
from lanebook.llm.queries import token_round_trips
from lanebook.llm.tokenizing import BlockEncoder
from tests.llm.support import corpus, odd_rows, tokenizer_path
from tests.support import read_rows, collect_records, values


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return tokenizer_path(request.param)


def apply_merges(piece: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(piece)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        _, position = min(candidates)
        tokens[position : position + 2] = [tokens[position] + tokens[position + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(15))
def test_merge_table_matches_reference_bpe(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = tuple(rng.choices([token for token in vocab if len(token) < 4], k=2))
        if "".join(pair) not in vocab:
            merges.append(pair)
            vocab.append("".join(pair))
    table = MergeTable(
        {"a": "a", "b": "b"},
        merges,
        {token: token_id for token_id, token in enumerate(vocab)},
    )
    for piece in map("".join, product("ab", repeat=9)):
        assert [vocab[token_id] for token_id in table.encode(piece)] == apply_merges(
            piece, merges
        )


def test_codec_matches_reference_tokenizer_on_arbitrary_text(path):
    codec = BpeCodec(Path(path).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(path)
    edge_cases = [
        " ",
        "\n",
        "'S",
        "'",
        "aaAaaaa",
        "=\u0338",
        "....",
        "<|endoftext|>",
        "\u0301",
        "Σ",
    ]
    fragments = st.text() | st.sampled_from(edge_cases)

    @given(st.lists(st.lists(fragments).map("".join), min_size=1, max_size=4))
    @settings(max_examples=200, deadline=None, database=None, derandomize=True)
    def check(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == expected
        assert codec.decode(ids).to_pylist() == [
            tokenizer.decode(row, skip_special_tokens=False) for row in expected
        ]

    check()


def test_encodes_edge_case_rows_without_truncation(spark, path):
    tokenizer = Tokenizer.from_file(path)
    rows = [*odd_rows(), (70, "ab" * 50_000)]
    result = collect_records(
        decode_documents(
            encode_documents(corpus(spark, rows, clashing=True), path), path
        )
    )
    assert len(result) == len(rows)
    for row in result:
        assert (
            row["ids"]
            == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == tokenizer.decode(row["ids"], skip_special_tokens=False)


def test_skips_null_and_unknown_ids_and_handles_empty_input(spark):
    ids_df = spark.createDataFrame(
        pa.table(
            {"ids": pa.array([None, [], [0, None, -1, 10**6, 1]], pa.list_(pa.int32()))}
        )
    )
    assert values(decode_documents(ids_df), "decoded") == ["", "", '! "']
    assert values(encode_documents(corpus(spark, []))) == []


def test_word_cache_eviction_does_not_change_results():
    def encode_lengths(words):
        return [len(word).to_bytes(4, "little") for word in words]

    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    encoder = BlockEncoder(
        tokenizer, encode_lengths, lambda piece: [len(piece)], capacity=4
    )
    for size in range(1, 20):
        assert encoder(pa.array([f"a {'b' * size} {'é' * size}"])).to_pylist() == [
            [1, size, size]
        ]
        assert len(encoder.known) <= 4


def test_rejects_unsupported_tokenizer_config(path):
    config = json.loads(Path(path).read_text("utf-8"))
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(json.dumps(config))


def test_round_trip_query_matches_reference_tokenizer(spark, small_corpus):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = []
    for row in read_rows(small_corpus, "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert values(token_round_trips(spark, small_corpus)) == sorted(expected)
