"""Tokenise a chunk of texts with two tokenizers and group the tokens at shared byte boundaries.

An alignment is a sequence of *codes*, each equal to ``token_id * 4 + role``. A group lists its A
tokens followed by its B tokens. The last token on each side has role ``CLOSES_A`` or ``CLOSES_B``.
"""

import json
import os
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from semgraph.llm import arrays
from semgraph.llm.word_cache import LATIN_LETTERS, Memo
from semgraph.llm.words import WHITE_SPACE, Words

IN_A, CLOSES_A, IN_B, CLOSES_B = range(4)

# Sentinel code for a segment that does not round-trip through one of the tokenizers.
_LOSSY = -1
# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead byte of the accented Latin-1 letters.
_LATIN_LEAD_BYTE = 0xC3
# Any case, whitespace or Unicode normalisation would change this text.
_NORMALIZATION_TEST_TEXT = "  Aa\t\n  ﬁ é é \x01  "


class TokenAligner:
    """Aligns the tokens of a byte-level tokenizer (A) and a SentencePiece model (B).

    Both files are read on construction; bare file names are resolved against ``TOKENIZER_DIR``.
    Texts are split into *segments* at boundaries that affect neither tokenizer's output, and each
    distinct segment is tokenised once per worker.
    """

    def __init__(self, byte_level_path: str, sentencepiece_path: str):
        self._a_file = _read(byte_level_path).decode()
        self._b_file = _read(sentencepiece_path)

    def align(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Prefix each text with a space and return the alignment codes and per-text offsets.

        Empty texts and texts that do not round-trip through both tokenizers produce no codes.
        """
        prefixed = pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
        data, offsets = arrays.from_binary(prefixed)
        contexts = data[:-1].astype(np.uint32) << 8 | data[1:]
        contexts[np.flatnonzero(data[:-2] == _LATIN_LEAD_BYTE) + 1] += 1 << 16
        is_boundary = np.pad(self._cuts.take(contexts), 1)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segment_offsets = np.searchsorted(bounds, offsets)
        segments = Words(
            data.tobytes() + bytes(8), bounds[:-1], bounds[1:], segment_offsets
        )
        packed, byte_offsets = self._memo.recall(segments, self._tokenise)
        codes = packed.view("<i4")
        code_offsets = byte_offsets // 4
        valid = np.diff(offsets) > 1
        valid[
            np.searchsorted(code_offsets, np.flatnonzero(codes == _LOSSY), "right") - 1
        ] = False
        counts = np.diff(code_offsets)
        return codes[np.repeat(valid, counts)], arrays.lengths_to_offsets(
            counts * valid
        )

    def spell(self, codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Format each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        data, ends = arrays.from_binary(self._spellings.take(codes))
        return pc.binary_slice(arrays.as_binary(data, ends[offsets]), 0, -1).cast(
            pa.string()
        )

    @cached_property
    def a_bytes(self) -> pa.Array:
        """The bytes of each A token, indexed by token id."""
        unprintable = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        to_byte = dict(enumerate(unprintable, 0x100))
        tokens = (
            self._a.id_to_token(id_) or "" for id_ in range(self._a.get_vocab_size())
        )
        decoded = [
            token.translate(to_byte).encode("latin-1", "replace") for token in tokens
        ]
        return pa.array(decoded, pa.large_binary())

    @cached_property
    def b_bytes(self) -> pa.Array:
        """The bytes of each B token, indexed by token id."""
        decoded = [
            (
                bytes.fromhex(piece[3:5])
                if self._b.is_byte(id_)
                else piece.replace("▁", " ").encode()
            )
            for id_, piece in enumerate(map(self._b.id_to_piece, range(len(self._b))))
        ]
        return pa.array(decoded, pa.large_binary())

    @cached_property
    def _a(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._a_file)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._b_file)

    @cached_property
    def _memo(self) -> Memo:
        return Memo()

    @cached_property
    def _spellings(self) -> pa.Array:
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        return pa.array([f"{id_}{separator}" for id_ in ids for separator in ",|,;"])

    @cached_property
    def _cuts(self) -> np.ndarray:
        """Mask of byte pairs that are safe split points; all false for unrecognised tokenizers.

        A's regex always splits before whitespace that follows non-whitespace, and between a letter
        or digit and punctuation. B can only merge bytes that are adjacent in one of its pieces.
        The second of the two tables covers pairs that follow ``_LATIN_LEAD_BYTE``.
        """
        plain, latin = can_split = np.zeros((2, 256, 256), bool)
        spec = json.loads(self._a_file)
        pieces = self.b_bytes.to_pylist()
        expected_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        round_tripped = b"".join(
            pieces[id_] for id_ in self._b.encode(_NORMALIZATION_TEST_TEXT)
        )
        if (
            spec["normalizer"] is None
            and expected_config.items() <= (spec["pre_tokenizer"] or {}).items()
            and all(token["special"] for token in spec["added_tokens"])
            and round_tripped == f" {_NORMALIZATION_TEST_TEXT}".encode()
            and not any(b"\n" in piece and piece != b"\n" for piece in pieces)
        ):
            spaces = {c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace()}
            plain[
                np.ix_(
                    [byte for byte in range(256) if byte not in spaces], [*WHITE_SPACE]
                )
            ] = True
            punctuation = [*string.punctuation.encode()]
            plain[
                np.ix_([*(string.ascii_letters + string.digits).encode()], punctuation)
            ] = True
            accented = [
                letter.encode()[1] for letter in LATIN_LETTERS if not letter.isascii()
            ]
            latin[np.ix_(accented, [*punctuation, *WHITE_SPACE])] = True
            for left, right in {
                pair for piece in pieces for pair in zip(piece, piece[1:])
            }:
                can_split[:, left, right] = False
        return can_split

    def _tokenise(self, segments: list[str]) -> pa.Array:
        """Tokenise each segment with both tokenizers and return its packed alignment codes."""
        encoded = self._a.encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        a = np.array(encoded.ids, np.int32), np.array(encoded.word_ids, np.int64)
        # B prepends a dummy space. Isolate it from the segment with a newline, then drop both.
        n_skip = len(self._b.encode("\n")) if self._cuts.any() else 0
        inputs = ["\n" + segment if n_skip else segment[1:] for segment in segments]
        id_lists = pa.array(self._b.encode(inputs, num_threads=1), pa.list_(pa.int32()))
        ids, offsets = arrays.from_lists(id_lists)
        counts = np.diff(offsets) - n_skip
        b = ids[
            arrays.concat_ranges(offsets[:-1] + n_skip, counts)
        ], arrays.run_indices(counts)

        original = pa.array(segments, pa.large_binary())
        valid = _is_lossless(original, *a, self.a_bytes) & _is_lossless(
            original, *b, self.b_bytes
        )
        (a_ids, a_seg_idx), (b_ids, b_seg_idx) = (
            (i[valid[s]], s[valid[s]]) for i, s in (a, b)
        )
        codes = _interleave(
            a_ids,
            _token_end_offsets(a_ids, self.a_bytes),
            b_ids,
            _token_end_offsets(b_ids, self.b_bytes),
        )
        sizes = np.bincount(np.append(a_seg_idx, b_seg_idx), minlength=len(segments))
        packed = arrays.as_binary(codes, 4 * arrays.lengths_to_offsets(sizes))
        lossy_sentinel = pa.scalar(np.int32(_LOSSY).tobytes(), pa.large_binary())
        return pc.if_else(valid, packed, lossy_sentinel)


def _read(path: str) -> bytes:
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    with open(os.path.join(base_dir, path), "rb") as file:
        return file.read()


def _is_lossless(
    segments: pa.Array, ids: np.ndarray, seg_idx: np.ndarray, vocabulary: pa.Array
) -> np.ndarray:
    """Return a mask of the segments whose concatenated token bytes match the original bytes."""
    data, ends = arrays.from_binary(vocabulary.take(ids))
    decoded = arrays.as_binary(
        data, ends[np.searchsorted(seg_idx, np.arange(len(segments) + 1))]
    )
    return pc.equal(decoded, segments).to_numpy(zero_copy_only=False)


def _token_end_offsets(ids: np.ndarray, vocabulary: pa.Array) -> np.ndarray:
    return pc.binary_length(vocabulary).to_numpy()[ids].cumsum()


def _interleave(
    a_ids: np.ndarray, a_ends: np.ndarray, b_ids: np.ndarray, b_ends: np.ndarray
) -> np.ndarray:
    """Merge two tokenisations of the same bytes into alignment codes, ordered by group."""
    shared_ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
    ends = np.append(a_ends, b_ends)
    group_idx = np.searchsorted(shared_ends, ends)
    codes = np.append(4 * a_ids + IN_A, 4 * b_ids + IN_B) + (
        shared_ends[group_idx] == ends
    )
    return codes[np.argsort(group_idx, kind="stable")].astype("<i4")
