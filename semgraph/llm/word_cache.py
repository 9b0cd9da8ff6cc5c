"""Per-word token id caching for tokenizers that encode each word independently."""

import os
import string
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from semgraph.llm import arrays
from semgraph.llm.words import Words

CACHE_BYTES = 64 << 20
SLOT_BITS = 22

# Maps a batch of strings to the serialised token ids of each.
Encoder = Callable[[list[str]], list[bytes]]

# Preprocessing config of lower-casing word tokenizers, as it appears in a tokenizer file.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# ASCII letters and accented Latin-1 letters. A run of these is always a single pre-token.
LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# The lowest UTF-8 lead byte of any combining mark.
_COMBINING_MARK_LEAD_BYTE = "\u0300".encode()[0]
_IS_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))
# Lookup table for whether a pair of UTF-8 bytes ends with one of LATIN_LETTERS.
_ENDS_LETTER = np.zeros((256, 256), bool)
_ENDS_LETTER[:, [*string.ascii_letters.encode()]] = True
_ENDS_LETTER[0xC3, [letter.encode()[1] for letter in LATIN_LETTERS if letter > "z"]] = (
    True
)


def read_tokenizer(path: str) -> str:
    """Read a local tokenizer JSON file. A bare filename is resolved against ``TOKENIZER_DIR``."""
    directory = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    with open(os.path.join(directory, path), encoding="utf-8") as file:
        return file.read()


def supports_word_caching(spec: dict) -> bool:
    """Return whether a text's token ids are known to equal its words' ids, concatenated."""
    return (
        (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and all(
            not (token["single_word"] or {*token["content"]} & {*string.whitespace})
            for token in spec["added_tokens"]
        )
    )


class Memo:
    """A direct-mapped cache of word encodings. Every call must use the same encoder.

    A word's hash selects a slot, which points to the entry most recently stored there. A lookup is
    a hit only if the entry's bytes equal the word, so a collision only causes the word to be
    re-encoded. The cache is cleared when it is full.
    """

    def __init__(self):
        self._clear()

    def recall(self, words: Words, encoder: Encoder) -> tuple[np.ndarray, np.ndarray]:
        """Return the serialised token ids of all words and the byte offset of each text."""
        if self._words.nbytes + self._codes.nbytes > CACHE_BYTES:
            self._clear()
        word_bytes = words.take(np.arange(len(words)))
        slots = (words.hashes() >> 64 - SLOT_BITS).view(np.int64)
        entries = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(entries), word_bytes)
        misses = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        new_words = word_bytes.take(misses).dictionary_encode()
        self._codes.extend(
            _encode_texts(new_words.dictionary.cast(pa.large_string()), encoder)
        )
        self._slots[slots[misses]] = entries[misses] = (
            len(self._words) + new_words.indices.to_numpy()
        )
        self._words.extend(new_words.dictionary)
        data, offsets = arrays.from_binary(self._codes.take(entries))
        return data, offsets[words.offsets]

    def _clear(self) -> None:
        self._slots = np.zeros(1 << SLOT_BITS, np.int32)
        self._words, self._codes = _ByteStringPool(), _ByteStringPool()


class WordCache:
    """Encodes texts with per-word caching, or whole if the tokenizer ``spec`` is unsupported."""

    def __init__(self, spec: dict):
        self._by_word = supports_word_caching(spec)
        self._added = [
            token["content"].encode().lower() for token in spec["added_tokens"]
        ]
        self._memo = Memo()

    def encode(
        self, texts: pa.Array, encoder: Encoder
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the serialised token ids of all texts and the byte offset of each text."""
        if not self._by_word:
            return arrays.from_binary(_encode_texts(texts, encoder))
        return self._memo.recall(
            _normalise_words(Words.split(texts), self._added), encoder
        )


class _ByteStringPool:
    """Append-only byte strings in one buffer. Entry 0 is an empty sentinel that matches no word."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + 8 * len(self._offsets)

    def extend(self, values: pa.Array) -> None:
        data, offsets = arrays.from_binary(values)
        self._offsets.frombytes((len(self._data) + offsets[1:]).tobytes())
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.LargeBinaryArray:
        return arrays.as_binary(
            self._data, np.frombuffer(self._offsets, np.int64)
        ).take(indices)


def _encode_texts(texts: pa.Array, encoder: Encoder) -> pa.LargeBinaryArray:
    return pa.array(encoder(texts.to_pylist()), pa.large_binary())


def _normalise_words(words: Words, added_tokens: list[bytes]) -> Words:
    """Apply some of the tokenizer's preprocessing early to reduce the number of distinct words.

    Lower-cases A-Z, except before a combining mark, and splits punctuation from a preceding letter.
    Either step could create or break an added token, so a chunk that contains one (ignoring case) is
    returned unchanged.
    """
    lowered = words.data.lower()
    original = np.frombuffer(words.data, np.uint8)
    if any(token in lowered for token in added_tokens):
        return words
    data = np.frombuffer(lowered, np.uint8).copy()
    base_positions = np.flatnonzero(original[1:] >= _COMBINING_MARK_LEAD_BYTE)
    data[base_positions] = original[base_positions]
    punct_positions = np.flatnonzero(
        np.frombuffer(lowered.translate(_IS_PUNCTUATION), bool)
    )
    splits = punct_positions[
        _ENDS_LETTER[data[punct_positions - 2], data[punct_positions - 1]]
    ]
    word_indices = np.searchsorted(words.ends, splits)
    starts = np.insert(words.starts, word_indices + 1, splits)
    ends = np.insert(words.ends, word_indices, splits)
    return Words(
        data.tobytes(),
        starts,
        ends,
        words.offsets + np.searchsorted(word_indices, words.offsets),
    )
