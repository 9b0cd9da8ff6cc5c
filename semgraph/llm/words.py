"""Vectorised word splitting and hashing for chunks of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from semgraph.llm.arrays import (
    GOLDEN_RATIO_64,
    as_binary,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    salt,
)

# Word separator sets: ASCII whitespace, and all ASCII except digits and lower-case letters.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a chunk of texts, stored as slices of one byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` spans words ``offsets[t]:offsets[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts into maximal runs of bytes not in ``separators``."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", separators[:1]
        )
        content, text_offsets = from_binary(terminated)
        data = content.tobytes() + separators[:1] * 8
        in_word = data.translate(bytes(byte not in separators for byte in range(256)))
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(in_word, bool), prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> pa.LargeBinaryArray:
        """Return the bytes of the words at ``indices``."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return as_binary(self.data, boundaries).take(2 * indices)

    def hashes(self, seed: int = 0, first_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its prefix of up to ``first_bytes`` bytes."""
        lengths = self.ends - self.starts
        if first_bytes:
            lengths = np.minimum(lengths, first_bytes)
        hashes = mix64(self._eight_bytes(self.starts, lengths) ^ salt(seed))
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_block_counts)
        block_offsets = 8 * concat_ranges(1, extra_block_counts)
        blocks = self._eight_bytes(
            self.starts[word_indices] + block_offsets,
            lengths[word_indices] - block_offsets,
        )
        blocks = mix64(mix64(blocks ^ salt(seed)) + block_offsets.view(np.uint64))
        hashes[long_words] += np.add.reduceat(
            blocks, lengths_to_offsets(extra_block_counts)[:-1]
        )
        return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64

    def gram_starts(self, width: int) -> np.ndarray:
        """Return the start index of each ``width``-word n-gram that lies within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each full sliding window ``hashes[i:i + width]``, using repeated doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        current_width += step
    return hashes
