"""Byte-pair encoding and decoding by dynamic programming over prefixes.

Dropping the last token of a BPE encoding leaves the encoding of the shorter prefix, so each prefix has a unique last
token. An Aho-Corasick automaton finds the tokens that are suffixes of a prefix. Exactly one is compatible with the
last token of the preceding text, meaning that encoding their concatenation yields the same two tokens. Backtracking
through these last tokens recovers the ids in time linear in the text length.

The ids match those of the ``tokenizers`` library, though encoding uses only its normalizer and pre-tokenizer.
Encoding and decoding are narrow transformations with no shuffle.
"""

import json
import re
from array import array
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from lanebook.llm.corpus import with_struct_fields
from lanebook.llm.tasks import apply_in_blocks, to_list_array
from lanebook.llm.tokenizing import BlockEncoder, load_tokenizer, broadcast_tokenizer

# Shifts a piece's last symbol outside the byte alphabet when the vocabulary has end-of-word tokens.
_WORD_END_SHIFT = 0x1000

# Smaller than the default because the merge table and decoded texts also use worker memory.
_WORD_CACHE_SIZE = 340_000

_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip")


def encode_documents(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add or replace ``ids`` with the token ids of each row's full ``text``. Null or empty text yields no tokens.

    Special tokens are not added, but any that appear literally in the text are mapped to their ids.
    """
    tokenizer_bc = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    ids = apply_in_blocks(
        lambda texts: _get_codec(tokenizer_bc.value).encode(texts), "text", "array<int>"
    )
    return documents.withColumn("ids", ids)


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add or replace ``decoded`` with the text of each row's ``ids``, including special tokens.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped.
    """
    tokenizer_bc = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)
    return encoded.withColumn(
        "decoded",
        apply_in_blocks(
            lambda ids: _get_codec(tokenizer_bc.value).decode(ids), "ids", "string"
        ),
    )


def round_trip(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Apply the equivalent of ``encode_documents`` followed by ``decode_documents`` in a single Python pass."""
    tokenizer_bc = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        codec = _get_codec(tokenizer_bc.value)
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    result_struct = apply_in_blocks(
        encode_and_decode, "text", "ids array<int>, decoded string"
    )
    return with_struct_fields(documents, result_struct, ["ids", "decoded"])


class MergeTable:
    """The tokens of a BPE model, ranked with base symbols first and merged tokens following in merge order."""

    def __init__(
        self,
        symbols: dict[str, str],
        merges: list[tuple[str, str]],
        vocabulary: dict[str, int],
    ):
        """``symbols`` maps each base token to the single character that represents it in a piece."""
        ranks = {token: rank for rank, token in enumerate(symbols)}
        patterns = list(symbols.values())
        self.parts: list[tuple[int, int] | None] = [None] * len(symbols)
        for left, right in merges:
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"each merge must make a new token of earlier ones, unlike {left!r} + {right!r}"
                )
            ranks[left + right] = len(self.parts)
            self.parts.append((ranks[left], ranks[right]))
            patterns.append(patterns[ranks[left]] + patterns[ranks[right]])
        self.merged = {pair: rank for rank, pair in enumerate(self.parts) if pair}
        self.compatible = lru_cache(1 << 16)(self._stay_apart)

        # A token is unreachable if an earlier merge crosses the boundary between its two parts.
        self.suffixes = ahocorasick.Automaton()
        reachable = set()
        for token, rank in ranks.items():
            pair = self.parts[rank]
            if pair is None or (
                reachable.issuperset(pair) and self._stay_apart(*pair, until=rank)
            ):
                reachable.add(rank)
                self.suffixes.add_word(
                    patterns[rank], (rank, len(patterns[rank]), vocabulary[token])
                )
        self.suffixes.make_automaton()

    def encode(self, piece: str) -> list[int]:
        """Encode a piece, given as a string of base symbols, into vocabulary ids."""
        last_tokens = [None] * len(piece)
        compatible = self.compatible
        for end, token in self.suffixes.iter(piece):
            if last_tokens[end] is None and (
                token[1] > end or compatible(last_tokens[end - token[1]][0], token[0])
            ):
                last_tokens[end] = token
        ids, end = [], len(piece) - 1
        while end >= 0:
            _, length, token_id = last_tokens[end]
            ids.append(token_id)
            end -= length
        return ids[::-1]

    def _stay_apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Return True if no merge ranked below ``until`` crosses the boundary between two adjacent tokens.
        Undo their merges in reverse order, checking the boundary pair each time. Ties go to the leftmost merge.
        """
        while self.merged.get((left, right), until) >= until:
            latest_merge = self.parts[max(left, right)]
            if latest_merge is None:
                return True
            if left > right:
                until, left = left, latest_merge[1]
            else:
                until, right = right + 1, latest_merge[0]
        return False


class BpeCodec:
    """Encodes and decodes blocks with a byte-level BPE tokenizer file, with or without end-of-word tokens."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _validate_tokenizer_options(config)
        model = config["model"]
        tokenizer = load_tokenizer(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.decoder = tokenizer.decoder

        symbols = {symbol: symbol for symbol in sorted(ByteLevel.alphabet())}
        self.word_end = model.get("end_of_word_suffix")
        if self.word_end:
            symbols |= {
                symbol + self.word_end: chr(ord(symbol) + _WORD_END_SHIFT)
                for symbol in symbols
            }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.table = MergeTable(symbols, merges, model["vocab"])

        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self.special).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        self.piece_ids = lru_cache(1 << 14)(self._piece_ids)
        self.encode = BlockEncoder(
            tokenizer,
            lambda texts: list(map(self._text_ids, texts)),
            self._piece_ids,
            _WORD_CACHE_SIZE,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. If the tokenizer has no decoder, join the tokens with spaces."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        tokens = to_list_array(
            pc.list_value_length(ids).fill_null(0).to_numpy(), flat_tokens
        )
        if self.decoder is None and flat_tokens.null_count == 0:
            return pc.binary_join(tokens, " ")
        detokenize = self.decoder.decode if self.decoder else " ".join
        return pa.array(
            [
                detokenize([token for token in row if token])
                for row in tokens.to_pylist()
            ],
            pa.string(),
        )

    def _text_ids(self, text: str) -> bytes:
        ids = array("i")
        for part in self.special_pattern.split(text):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                normalized = (
                    self.normalizer.normalize_str(part) if self.normalizer else part
                )
                for piece, _ in self.pre_tokenizer.pre_tokenize_str(normalized):
                    ids.extend(self.piece_ids(piece))
        return ids.tobytes()

    def _piece_ids(self, piece: str) -> list[int]:
        return self.table.encode(
            piece[:-1] + chr(ord(piece[-1]) + _WORD_END_SHIFT)
            if self.word_end
            else piece
        )


def _validate_tokenizer_options(config: dict) -> None:
    model = config["model"]
    if model.get("type") != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("the tokenizer must be a byte-level BPE")
    flags = _UNSUPPORTED_TOKEN_FLAGS + (("normalized",) if config["normalizer"] else ())
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    unsupported += [
        flag for flag in flags if any(token[flag] for token in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> BpeCodec:
    """Return the Python worker's cached codec, so its word cache is reused across tasks."""
    return BpeCodec(definition)
