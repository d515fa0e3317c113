"""Encode text using a tokenizer file from the ``tokenizers`` library.

Words repeat throughout a corpus, and the library spends most of its time on per-occurrence
overhead. Texts are therefore split at guaranteed token boundaries, and each distinct piece is
encoded once. The resulting token ids are identical to those from encoding the whole text.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from covermill.llm.ragged import from_binary, to_binary
from covermill.sources.files import SharedPath

TOKEN_ID = np.dtype("<u4")

# Larger chunks contain more repeated words to deduplicate.
ENCODING_CHUNK_BYTES = 2 << 20

# Together, these limits keep each worker's piece cache below about 50 MB.
_MAX_REMEMBERED_PIECES = 250_000
_MAX_CACHED_PIECE_BYTES = 48

# The two byte-level configurations for which splitting is known to be safe: one preserves case and
# spaces, the other lowercases and drops whitespace.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPACE_PRESERVING_CONFIG = (None, {**_BYTE_LEVEL, "use_regex": True})
_SPACE_DROPPING_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
)
_ATOMIC_SPECIAL_TOKEN = re.compile(r"<\|\w+\|>")

# A run of Latin-1 letters, which both configurations pass to the model as a single word.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def _build_byte_pair_table(first: bytes, second: bytes) -> np.ndarray:
    """Build a lookup table of byte pairs matching the patterns, indexed by little-endian uint16."""
    matches = [
        [bool(re.match(p, bytes([byte]))) for byte in range(256)]
        for p in (second, first)
    ]
    return np.outer(*matches).ravel()


# No Unicode whitespace character or special token starts with one of these bytes.
_PRINTABLE_BYTE_PATTERN = rb"[!-;=-~\xc3-\xe0\xe4-\xf4]"
# Whitespace and punctuation, excluding characters that may appear in a special token.
_WORD_END_PATTERN = rb"[\t-\r -/:-@\[-^]"

_SPLIT_BEFORE = _build_byte_pair_table(rb"[ \n]", _PRINTABLE_BYTE_PATTERN)
_SPLIT_BETWEEN = _build_byte_pair_table(
    rb"\n", _PRINTABLE_BYTE_PATTERN
) | _build_byte_pair_table(rb"[A-Za-z]", _WORD_END_PATTERN)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes texts as token ids, appending ``end_id`` to each but no other special tokens."""

    definition: Broadcast[str]
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> DocumentEncoder:
        """Load and broadcast a tokenizer file (a few MB), so executors need no local copy."""
        if urlsplit(path).scheme:
            definition = SharedPath(spark, path).read_text()
        else:
            definition = Path(path).read_text(encoding="utf-8")
        return cls(spark.sparkContext.broadcast(definition), end_id)

    @property
    def id_bits(self) -> int:
        """The minimum bit width needed to store any token id."""
        ids = Tokenizer.from_str(self.definition.value).get_vocab().values()
        return max(*ids, self.end_id, 1).bit_length()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        ids, offsets = _get_piece_encoder(self.definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _PieceEncoder:
    """A tokenizer with a bounded cache of encoded pieces."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        config = json.loads(definition)
        pipeline = (config["normalizer"], config["pre_tokenizer"])
        self._drops_spaces = pipeline == _SPACE_DROPPING_CONFIG
        self._can_cut = pipeline in (
            _SPACE_PRESERVING_CONFIG,
            _SPACE_DROPPING_CONFIG,
        ) and all(
            _ATOMIC_SPECIAL_TOKEN.fullmatch(token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = from_binary(texts)
        split_points = (
            _find_safe_split_points(data, text_offsets)
            if self._can_cut
            else np.unique(text_offsets)
        )
        pieces = to_binary(data, split_points).dictionary_encode()
        if len(self._known) > _MAX_REMEMBERED_PIECES:
            self._forget_newer_half()
        get_cached = self._known.get
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            get_cached(piece) or self._learn(piece) for piece in distinct.tolist()
        ]
        in_text_order = pa.array(encoded, pa.large_binary()).take(pieces.indices)
        ids, offsets = from_binary(in_text_order, TOKEN_ID)
        return ids, offsets[np.searchsorted(split_points, text_offsets)]

    def _learn(self, piece: bytes) -> bytes:
        stripped = piece.removeprefix(b" ")
        if self._can_cut and (
            stripped.isalpha() or _PLAIN_WORD.fullmatch(stripped.decode())
        ):
            word = stripped.decode().lower().encode() if self._drops_spaces else piece
            byte_level_word, _ = codecs.charmap_decode(word, "strict", _BYTE_ALPHABET)
            ids = [token.id for token in self._model.tokenize(byte_level_word)]
        else:
            ids = self._tokenizer.encode(piece.decode(), add_special_tokens=False).ids
        packed = array("I", ids).tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_BYTES:
            self._known[piece] = packed
        return packed

    def _forget_newer_half(self) -> None:
        """Evict the newest cache entries, which are mostly rare as common pieces appear early."""
        while len(self._known) > _MAX_REMEMBERED_PIECES // 2:
            self._known.popitem()


@lru_cache(maxsize=1)
def _get_piece_encoder(definition: str) -> _PieceEncoder:
    return _PieceEncoder(definition)


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where text can be split without changing its tokenisation.

    Splits fall before the last space of a whitespace run, on both sides of its last newline, and
    between a word and the punctuation or whitespace that follows it.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_offsets] = True
    byte_pairs = np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=1)
    in_same_text = ~is_split[1:-1]
    is_split[:-2] |= _SPLIT_BEFORE.take(byte_pairs) & in_same_text
    is_split[1:-1] |= _SPLIT_BETWEEN.take(byte_pairs)
    return np.flatnonzero(is_split)
