"""Shared helpers for the two token operators: tokenizer loading and encoding with a per-word cache."""

import os
import string
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lanebook.llm.tasks import to_list_array
from lanebook.sources.storage import StoragePath

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Number of encoded words cached per Python worker, at about 150 bytes each.
WORD_CACHE_SIZE = 1_000_000

# Encodes each string to its token ids, packed as native-endian 32-bit integers.
EncodeFn = Callable[[list[str]], list[bytes]]

_IS_PUNCTUATION = np.array([chr(byte) in string.punctuation for byte in range(256)])


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast the contents of a tokenizer file to the executors. Its size is bounded by the vocabulary.

    ``path`` is a URI or a local file path. It defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    uri = path if ":/" in path else f"file://{os.path.abspath(path)}"
    return spark.sparkContext.broadcast(StoragePath(spark, uri).read_text())


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, leaving parallelism to Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class BlockEncoder:
    """Encodes blocks of texts, caching token ids per word when the tokenizer allows it.

    If whitespace is only a delimiter, a text's ids are the concatenation of its words' ids. Arrow then splits and
    reassembles the texts, and ``encode`` receives only cache misses. If the tokenizer also lowercases A-Z and
    splits letters from trailing punctuation, "Word," is treated as the two words "word" and ",".
    A word containing only a-z is then already a pre-token and is passed directly to ``encode_piece``.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        encode: EncodeFn,
        encode_piece: Callable[[str], list[int]],
        capacity: int = WORD_CACHE_SIZE,
    ):
        self.encode = encode
        self.encode_piece = encode_piece
        self.capacity = capacity
        self.known: dict[str, bytes] = {}
        self.special = [
            token.content.encode().lower()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.by_word = all(
            token.split() == [token] for token in self.special
        ) and _drops_whitespace(tokenizer)
        self.by_plain_word = (
            self.by_word
            and not any(map(bytes.isalpha, self.special))
            and _has_plain_words(tokenizer)
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        texts = texts.fill_null("")
        packed = (
            self._from_words(texts) if self.by_word else self.encode(texts.to_pylist())
        )
        return to_list_array(
            [len(ids) // 4 for ids in packed], np.frombuffer(b"".join(packed), np.int32)
        )

    def _from_words(self, texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(
            self._plain(texts) if self.by_plain_word else texts
        )
        dict_array = words.flatten().dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, distinct_words))
        uncached_indices = [i for i, cached_ids in enumerate(ids) if cached_ids is None]
        if len(self.known) + len(uncached_indices) > self.capacity:
            # Frequent words tend to be cached early, so evict the most recently added half.
            while len(self.known) > self.capacity // 2:
                self.known.popitem()
        fallback_indices = []
        for i in uncached_indices:
            word = distinct_words[i]
            if (
                self.by_plain_word
                and word.isascii()
                and word.isalpha()
                and word.islower()
            ):
                ids[i] = self.known[word] = array(
                    "i", self.encode_piece(word)
                ).tobytes()
            else:
                fallback_indices.append(i)
        for i, encoded in zip(
            fallback_indices, self.encode([distinct_words[i] for i in fallback_indices])
        ):
            ids[i] = self.known[distinct_words[i]] = encoded
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, pa.array(ids, pa.binary()).take(dict_array.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _plain(self, texts: pa.Array) -> pa.Array:
        """Lowercase A-Z and split off trailing punctuation with a space, unless any text contains a special token."""
        lowercased = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
        joined = b"".join(lowercased)
        if any(token in joined for token in self.special):
            return texts
        data = np.frombuffer(joined, np.uint8)
        offsets = np.cumsum([0, *map(len, lowercased)])
        is_letter = (data >= ord("a")) & (data <= ord("z"))
        word_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
        split_points = word_ends[_IS_PUNCTUATION[data[word_ends]]]
        buffers = (offsets + split_points.searchsorted(offsets)).astype(
            np.int32
        ), np.insert(data, split_points, ord(" "))
        return pa.StringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


def _drops_whitespace(tokenizer: Tokenizer) -> bool:
    words = ["Ab", "c", "12", "3", ".", "?"]
    expected = [
        pre_token for word in words for pre_token in _pre_tokenize(tokenizer, word)
    ]
    return all(
        _pre_tokenize(tokenizer, space + space.join(words) + space * 2) == expected
        for space in string.whitespace
    )


def _has_plain_words(tokenizer: Tokenizer) -> bool:
    upper = string.ascii_uppercase
    lower = string.ascii_lowercase
    suffixes = [f"{char}Sd" for char in string.punctuation]
    return all(
        _pre_tokenize(tokenizer, upper + suffix)
        == [lower, *_pre_tokenize(tokenizer, suffix.lower())]
        for suffix in suffixes
    )


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize a text, returning the strings passed to the tokenizer's model."""
    normalized = (
        tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    )
    if tokenizer.pre_tokenizer is None:
        return [normalized]
    return [
        pre_token
        for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
    ]
