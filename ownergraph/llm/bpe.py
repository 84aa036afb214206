"""Byte-level BPE: an exact linear-time backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes, so the encoder never replays merges. It takes the longest token compatible with
the previous one, and backtracks if there is none. Each prefix has a unique encoding, so a position
is never revisited after backtracking from it, which keeps the running time linear.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import cache, partial
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ownergraph.llm.arrays import sizes_to_bounds, concat_ranges, unpack
from ownergraph.llm.tasks import Columns, add_columns

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# The byte-level pre-tokenizer regex, with placeholders for letters, numbers and whitespace.
# It splits text into pieces, and no token spans two pieces.
_PRETOKENIZER_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")
# Bytes that vocabulary files store unchanged. The rest are remapped to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_MEMO_ENTRIES, _LONGEST_MEMO_PIECE = 400_000, 64
_NO_TOKEN = -1


class Vocabulary:
    """Tokenizer lookup tables, loaded from a byte-level BPE file in the ``tokenizers`` format.

    Tokens are identified internally by rank: 0 to 255 are the bytes, followed by merges in order.
    Byte strings are stored as Latin-1 text so that the Aho-Corasick automaton can search them.
    """

    def __init__(self, path: str | Path | None = None):
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        config = json.loads(path.read_text(encoding="utf-8"))
        _check_supported(config)
        remapped_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        unicode_to_byte = {
            0x100 + index: byte for index, byte in enumerate(remapped_bytes)
        }
        token_to_id = {
            token.translate(unicode_to_byte): token_id
            for token, token_id in config["model"]["vocab"].items()
        }

        self.name = path.stem
        self.piece_patterns = _compile_pretokenizer_patterns()
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.halves: list[tuple[int, int]] = [(_NO_TOKEN, _NO_TOKEN)] * 256
        self.merged: dict[tuple[int, int], int] = {}
        ranks = {chr(byte): byte for byte in range(256)}
        for merge in config["model"]["merges"]:
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (part.translate(unicode_to_byte) for part in parts)
            pair = ranks.get(left), ranks.get(right)
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if None not in pair and self.compatible(pair):
                ranks[left + right] = self.merged[pair] = len(self.halves)
                self.halves.append(pair)

        self.sizes = [len(token) for token in ranks]
        self.packed_ids = [struct.pack("<I", token_to_id[token]) for token in ranks]
        self.longest_prefix = [_longest_prefix(token, ranks) for token in ranks]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in ranks.items():
            self.automaton.add_word(token, rank)
        self.automaton.make_automaton()

        id_to_bytes = {
            token_id: token.encode("latin-1") for token, token_id in token_to_id.items()
        }
        self.decoder = Decoder(
            id_to_bytes
            | {token_id: token.encode() for token, token_id in self.special_ids.items()}
        )

    def compatible(self, pair: tuple[int, int]) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as that same pair.

        Undoes their merges in reverse rank order. The pair is incompatible if, at any step, the
        tokens at the boundary would have merged before the merge just undone. Ties go to the
        leftmost merge.
        """
        left, right = pair
        rank_limit = len(self.halves)
        while self.merged.get((left, right), rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self.halves[left][1]
            else:
                rank_limit = right + 1
                right = self.halves[right][0]
        return False


class Encoder:
    """Encodes text as token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._piece_ids = _BoundedCache(
            partial(
                _encode_with_backtracking,
                vocabulary,
                _BoundedCache(vocabulary.compatible),
            )
        )

    def encode(self, text: str | None) -> bytes:
        """Return the packed token ids of ``text``. Special token literals map to their own ids."""
        ids = []
        for index, part in enumerate(self._special.split(text or "")):
            if index % 2:
                ids.append(struct.pack("<I", self._vocabulary.special_ids[part]))
            else:
                ids += map(self._piece_ids.__getitem__, self._pieces(part))
        return b"".join(ids)

    def _pieces(self, text: str) -> list[str]:
        bmp_pattern, full_pattern = self._vocabulary.piece_patterns
        is_bmp = text.isascii() or not _NON_BMP_PATTERN.search(text)
        return (bmp_pattern if is_bmp else full_pattern).findall(text)


class Decoder:
    """Decodes token ids using a flat buffer of token bytes and an offset table indexed by id."""

    def __init__(self, id_to_bytes: dict[int, bytes]):
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._offsets = sizes_to_bounds([len(token) for token in tokens])
        self._unknown = len(tokens) - 1

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Decode each list of token ids to a string."""
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        starts = self._offsets[ids]
        sizes = self._offsets[ids + 1] - starts
        data = self._bytes[concat_ranges(starts, sizes)].tobytes()
        byte_bounds = sizes_to_bounds(sizes)[bounds].tolist()
        return [
            data[start:end].decode(errors="replace")
            for start, end in pairwise(byte_bounds)
        ]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Tokenize each text without truncation, adding ``token_ids`` and ``n_tokens``.

    The ids are an array or, if ``packed``, little-endian unsigned 32-bit integers in one binary
    value. Null or empty text has no tokens. Each input row produces one output row, so duplicates
    are preserved and empty input stays empty. Existing columns with the output names are
    overwritten; all others pass through.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    encoder = None

    def encode_batch(texts: pa.Array) -> Columns:
        nonlocal encoder
        encoder = encoder or Encoder(broadcast_vocabulary.value)
        packed_ids = pa.array(map(encoder.encode, texts.to_pylist()), pa.binary())
        ids, bounds = unpack(packed_ids, "<i4")
        return packed_ids if packed else pa.ListArray.from_arrays(bounds, ids), np.diff(
            bounds
        )

    id_type = "binary" if packed else "array<int>"
    return add_columns(
        docs, text_column, encode_batch, f"token_ids {id_type}, n_tokens long"
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` text column from token ids in either format produced by ``encode``.

    Special tokens are included, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    A null or empty list decodes to an empty string. Rows and columns are handled as in ``encode``.
    """
    broadcast_decoder = df.sparkSession.sparkContext.broadcast(vocabulary.decoder)

    def decode_batch(column: pa.Array) -> Columns:
        if not pa.types.is_list(column.type):
            return [broadcast_decoder.value.decode(*unpack(column, "<u4"))]
        bounds = sizes_to_bounds(pc.list_value_length(column).fill_null(0))
        return [
            broadcast_decoder.value.decode(
                column.flatten().fill_null(-1).to_numpy(), bounds
            )
        ]

    return add_columns(df, ids_column, decode_batch, "decoded string")


class _BoundedCache(dict):
    """A memoisation cache that computes missing values on demand and is cleared when full."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function = function

    def __missing__(self, key):
        value = self._function(key)
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        if len(key) <= _LONGEST_MEMO_PIECE:
            self[key] = value
        return value


def _encode_with_backtracking(
    vocabulary: Vocabulary, compatible: _BoundedCache, piece: str
) -> bytes:
    """Encode one pre-tokenized piece as packed token ids."""
    sizes = vocabulary.sizes
    longest_prefix = vocabulary.longest_prefix
    latin1_piece = piece.encode().decode("latin-1")
    num_bytes = len(latin1_piece)
    longest_match_at = [_NO_TOKEN] * (num_bytes + 1)
    for end_index, token in vocabulary.automaton.iter(latin1_piece):
        longest_match_at[end_index + 1 - sizes[token]] = token

    tokens, dead_ends = [], set()
    position, token = 0, longest_match_at[0]
    while position < num_bytes:
        if token == _NO_TOKEN:
            dead_ends.add(position)
            position -= sizes[tokens[-1]]
            token = longest_prefix[tokens.pop()]
        elif (
            position + sizes[token] in dead_ends
            or tokens
            and not compatible[tokens[-1], token]
        ):
            token = longest_prefix[token]
        else:
            tokens.append(token)
            position += sizes[token]
            token = longest_match_at[position]
    return b"".join([vocabulary.packed_ids[token] for token in tokens])


@cache
def _compile_pretokenizer_patterns() -> tuple[re.Pattern, re.Pattern]:
    """Compile pre-tokenizer regexes for BMP-only text (up to U+FFFF, much faster) and for any text.

    Regex engines support different Unicode versions, so the character classes are enumerated with
    the ``tokenizers`` engine, which the vocabulary files are built for.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    runs_by_class = {
        name: Split(Regex(f"[^{char_class}]+"), "removed").pre_tokenize_str(all_chars)
        for name, char_class in _CHAR_CLASSES.items()
    }

    def compile_pattern(max_char: str) -> re.Pattern:
        char_classes = {
            name: "".join(
                f"{run[0]}-{run[-1]}" for run, _ in runs if run[0] <= max_char
            )
            for name, runs in runs_by_class.items()
        }
        return re.compile(_PRETOKENIZER_TEMPLATE.format(**char_classes))

    return compile_pattern("\uffff"), compile_pattern("\U0010ffff")


def _longest_prefix(token: str, ranks: dict[str, int]) -> int:
    prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
    return next((ranks[prefix] for prefix in prefixes if prefix in ranks), _NO_TOKEN)


def _check_supported(config: dict) -> None:
    """Reject tokenizer options that would make this encoder silently produce incorrect ids."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
