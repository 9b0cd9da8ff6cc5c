"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text (van Antwerpen and Neubeck, "So many tokens, so little time", 2024). The encoder
therefore needs no merge queue. It takes the longest token matched by an Aho-Corasick automaton,
tries shorter ones while the pair is incompatible, and backtracks when none fits. Dead-end positions
are never revisited, so the running time is linear in the length of the text.

Supports byte-level BPE files from the ``tokenizers`` library, with or without an end-of-word
suffix. That library is used only for normalisation and pre-tokenisation, not for merges.
"""

import json
import math
import re
from array import array
from functools import cached_property
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col
from tokenizers import Tokenizer

from semgraph.llm import arrays
from semgraph.llm.corpus import map_chunks, share, select_texts
from semgraph.llm.word_cache import (
    WORD_PATTERN,
    WordCache,
    read_tokenizer,
    supports_word_caching,
)

CACHED_PIECES = 50_000
CACHED_PAIRS = 300_000
DECODE_TOKENS = 1 << 19

# Byte-level alphabets keep the printable Latin-1 bytes and map the others to U+0100 onwards.
_UNPRINTABLE = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
_TO_SYMBOLS = {byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE)}
_FROM_SYMBOLS = {symbol: byte for byte, symbol in _TO_SYMBOLS.items()}
# Code point offset added to a word's last symbol, so end-of-word needs no separate symbol.
_WORD_END = 0x200


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text; null or empty texts have no ids.

    Special tokens are never added, but are recognised when they appear in the text.
    """
    codec = share(docs.sparkSession, BpeCodec(read_tokenizer(tokenizer_path)))
    return map_chunks(
        select_texts(docs), lambda texts: [codec.value.encode(texts)], "ids array<int>"
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids``, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    codec = share(encoded_df.sparkSession, BpeCodec(read_tokenizer(tokenizer_path)))

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        chunks = arrays.slices(pc.list_value_length(ids).to_numpy(), DECODE_TOKENS)
        return pa.concat_arrays([codec.value.decode(ids[chunk]) for chunk in chunks])

    ids = coalesce(col("ids").cast("array<int>"), F.array())
    return encoded_df.select("doc_id", decode_ids(ids).alias("text"))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in a single pass, returning ``doc_id``, ``ids`` and ``decoded`` text."""
    codec = share(docs.sparkSession, BpeCodec(read_tokenizer(tokenizer_path)))

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.value.encode(texts)
        return [ids, codec.value.decode(ids)]

    return map_chunks(
        select_texts(docs), encode_and_decode, "ids array<int>, decoded string"
    )


class BpeCodec:
    """Encodes and decodes chunks. The tokenizer ships as JSON; workers build their tables once."""

    def __init__(self, tokenizer_json: str):
        self._json = tokenizer_json
        spec = json.loads(tokenizer_json)
        model, added = spec["model"], spec["added_tokens"]
        self._decoder = (spec["decoder"] or {}).get("type")
        if (
            model.get("type") != "BPE"
            or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
            or self._decoder not in (None, "ByteLevel")
            or any(
                map(
                    model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"]
                )
            )
            or any(
                token[flag]
                for token in added
                for flag in ("single_word", "lstrip", "rstrip")
            )
            or any(token["normalized"] and spec["normalizer"] for token in added)
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self._by_word = supports_word_caching(spec)
        self._added = {token["content"]: token["id"] for token in added}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._word_pieces = regex.compile(WORD_PATTERN)
        self._cutter_json = json.dumps(
            spec | {"model": model | {"vocab": {}, "merges": []}}
        )
        self._pieces: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = self._words.encode(texts, self._encode_all)
        return arrays.as_lists(data.view(np.int32), offsets // 4)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy().view(np.uint32)
        clamped_ids = np.minimum(flat_ids, len(self._spellings) - 1)
        data, offsets = arrays.from_binary(self._spellings.take(clamped_ids))
        token_offsets = arrays.lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        texts = arrays.as_binary(data, offsets[token_offsets]).to_pylist()
        end = None if self._decoder else -1
        return pa.array(
            [text[:end].decode(errors="replace") for text in texts], pa.string()
        )

    @cached_property
    def _spellings(self) -> pa.LargeBinaryArray:
        """Offset table mapping token ids to bytes, with a final empty entry for unknown ids.

        Without a decoder, each token keeps its vocabulary form and is followed by a space.
        """
        vocabulary = json.loads(self._json)["model"]["vocab"] | self._added
        decoded = [b""] * (max(vocabulary.values()) + 2)
        for token, id_ in vocabulary.items():
            if not self._decoder:
                decoded[id_] = f"{token} ".encode()
            elif token in self._added:
                decoded[id_] = token.encode()
            else:
                decoded[id_] = token.translate(_FROM_SYMBOLS).encode("latin-1")
        return arrays.as_binary(
            b"".join(decoded), arrays.lengths_to_offsets([*map(len, decoded)])
        )

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(json.loads(self._json))

    @cached_property
    def _encoder(self) -> "BacktrackingEncoder":
        return BacktrackingEncoder(json.loads(self._json)["model"])

    @cached_property
    def _cutter(self) -> Tokenizer:
        return Tokenizer.from_str(self._cutter_json)

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        _evict_newest(self._pieces, CACHED_PIECES)
        _evict_newest(self._encoder.compatible, CACHED_PAIRS)
        return [*map(self._encode_one, texts)]

    def _encode_one(self, text: str) -> bytes:
        encoded_parts = []
        for i, part in enumerate(self._around_added.split(text)):
            if i % 2:
                encoded_parts.append(array("i", [self._added[part]]).tobytes())
                continue
            for piece in self._cut(part):
                if (packed := self._pieces.get(piece)) is None:
                    packed = self._pieces[piece] = array(
                        "i", self._encoder.encode(piece)
                    ).tobytes()
                encoded_parts.append(packed)
        return b"".join(encoded_parts)

    def _cut(self, text: str) -> list[str]:
        """Normalise and pre-tokenise a text into pieces in the byte-level alphabet."""
        if not text:
            return []
        if self._by_word and max(text) <= "\xff" and text.isprintable():
            # Printable Latin-1 is stable across Unicode versions and already NFC-normalised.
            pieces = self._word_pieces.findall(text.lower())
            if text.isascii():
                return pieces
            return [
                piece.encode().decode("latin-1").translate(_TO_SYMBOLS)
                for piece in pieces
            ]
        if self._cutter.normalizer is not None:
            text = self._cutter.normalizer.normalize_str(text)
        return [piece for piece, _ in self._cutter.pre_tokenizer.pre_tokenize_str(text)]


class BacktrackingEncoder:
    """Encodes pre-tokenised pieces into token ids, given a vocabulary and rank-ordered merges."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        patterns = {id_: self._spelling(token) for token, id_ in vocabulary.items()}
        self._lengths = {id_: len(pattern) for id_, pattern in patterns.items()}
        self.compatible = PairTable()
        self._automaton = ahocorasick.Automaton()
        reachable = {id_ for id_, length in self._lengths.items() if length == 1}
        skipped_merges = []
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[
                left + right
            ]
            if not reachable.issuperset(pair):
                skipped_merges.append(pair)
            elif self.compatible.add_merge(*pair, token):
                reachable.add(token)
        if any(map(reachable.issuperset, skipped_merges)):
            raise ValueError(
                "a merge ranks before the merge that makes one of its halves"
            )
        for id_ in reachable:
            self._automaton.add_word(patterns[id_], (id_, self._lengths[id_] - 1))
        self._automaton.make_automaton()

    def encode(self, piece: str) -> list[int]:
        if self._suffix:
            piece = piece[:-1] + chr(ord(piece[-1]) + _WORD_END)
        # Matches are ordered by end position, so each position's candidates are shortest first.
        candidates = [[] for _ in piece]
        for end, (token, lookback) in self._automaton.iter(piece):
            candidates[end - lookback].append(token)
        lengths = self._lengths
        compatible = self.compatible
        tokens = []
        position = 0
        while position < len(piece):
            # Only one compatible sequence can end here, so failed candidates never need a retry.
            remaining = candidates[position]
            while remaining:
                token = remaining.pop()
                if not tokens or compatible[tokens[-1] << 24 | token]:
                    tokens.append(token)
                    position += lengths[token]
                    break
            else:
                if not tokens:
                    raise ValueError(
                        "the vocabulary lacks a symbol of the byte alphabet"
                    )
                position -= lengths[tokens.pop()]
        return tokens

    def _spelling(self, token: str) -> str:
        stem = token.removesuffix(self._suffix)
        return (
            token if stem in (token, "") else stem[:-1] + chr(ord(stem[-1]) + _WORD_END)
        )


class PairTable(dict):
    """Maps ``left << 24 | right`` to whether the two tokens can be adjacent in a BPE encoding.

    The full table would have billions of entries, so they are computed lazily and cached.
    """

    def __init__(self):
        super().__init__()
        self._rank_of_pair: dict[int, int] = {}
        self._origins: dict[int, tuple[int, int, int]] = {}

    def add_merge(self, left: int, right: int, token: int) -> bool:
        """Register the next merge, or return False if earlier merges make it unreachable."""
        if not self._stay_apart(left, right):
            return False
        rank = self._rank_of_pair[left << 24 | right] = len(self._rank_of_pair)
        self._origins[token] = (rank, left, right)
        return True

    def __missing__(self, pair: int) -> bool:
        self[pair] = is_compatible = self._stay_apart(pair >> 24, pair & 0xFFFFFF)
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undo the merges at their boundary in reverse rank order, checking that no merge across the
        boundary would have applied first.
        """
        rank_limit = math.inf
        leaf_origin = (-1, None, None)
        while self._rank_of_pair.get(left << 24 | right, math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origins.get(left, leaf_origin)
            right_rank, right_head, _ = self._origins.get(right, leaf_origin)
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the one across the boundary goes first.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


def _evict_newest(cache: dict, limit: int) -> None:
    """Evict the newest entries of a cache over ``limit``, as frequent keys tend to appear early."""
    if len(cache) > limit:
        for key in list(islice(reversed(cache), len(cache) - limit * 7 // 8)):
            del cache[key]
