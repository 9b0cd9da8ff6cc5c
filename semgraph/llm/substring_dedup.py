"""Substring deduplication: remove repeated passages, using a count-min sketch as a prefilter.

The corpus is hash-partitioned into *blocks*, and window fingerprints are range-partitioned into
*shards*. Both counts scale with the corpus, so the sketch never saturates and is never broadcast.

1. Each block builds a sketch of its windows. The sketches are merged per shard, and each shard
   returns a bitmap to each block that flags the windows estimated to occur more than once.
2. Blocks emit 128-bit fingerprints for those candidates only. Shards group them exactly and clear
   the false positives. Count-min never underestimates, so there are no false negatives.
3. Blocks remove the words covered by the confirmed duplicate windows.

Each block emits each distinct window once, so a very common passage does not become a hot key. A
unique window costs four bytes of shuffle. All three passes reuse one shuffle of the texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from semgraph.llm import arrays
from semgraph.llm.corpus import WORD_SPANS_TYPE, select_texts
from semgraph.llm.words import Words, ngram_hashes
from semgraph.runtime import measure, spill

BLOCK_BYTES = 6 << 20
SHARD_BYTES = 12 << 20

_REPORT_SCHEMA = "shard int, block int, keys binary, twice binary, flags binary"
_REPLY_SCHEMA = "shard int, block int, flags binary"
_RESULT_SCHEMA = f"doc_id bigint, n_words bigint, n_removed bigint, removed {WORD_SPANS_TYPE}, text string"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, depth: int = 3, width: int = 1 << 23
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the input.

    Words are split on ASCII whitespace and compared without normalisation. Each sketch shard has
    ``depth`` rows of ``width`` counters; these affect performance only.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` ranges of word positions and the
    remaining ``text``, joined by single spaces. All occurrences are removed, including the first
    and repeats within a document, so every copy of a duplicate row is emptied. No words are removed
    from null or empty texts, or from texts shorter than a window.
    """
    if min(window, depth, width) < 1:
        raise ValueError("window, depth and width must be positive")
    texts, total_bytes = _assign_blocks(select_texts(docs))
    n_shards = math.ceil(total_bytes / SHARD_BYTES)

    def group_by_block():
        # Re-alias the columns to avoid ambiguity when cogrouping with replies derived from them.
        return texts.select(*(col(name).alias(name) for name in texts.columns)).groupBy(
            "block"
        )

    def build_sketch(block: pa.Table) -> pa.Table:
        return _Tally.of(block, window).sketch(n_shards)

    def estimate_duplicates(sketches: pa.Table) -> pa.Table:
        return _build_replies(
            sketches, _flag_estimated_duplicates(sketches, depth, width)
        )

    def select_candidates(block: pa.Table, replies: pa.Table) -> pa.Table:
        return _Tally.of(block, window).suspects(
            n_shards, _flags(replies.sort_by("shard"))
        )

    def verify_candidates(candidates: pa.Table) -> pa.Table:
        return _build_replies(candidates, _flag_exact_duplicates(candidates))

    def remove_duplicates(block: pa.Table, replies: pa.Table) -> pa.Table:
        is_duplicate = _flags(replies.sort_by("shard"))[_Tally.of(block, window).entry]
        return pa.Table.from_batches(_cut(block, is_duplicate, window))

    sketches = group_by_block().applyInArrow(build_sketch, _REPORT_SCHEMA)
    estimated = sketches.groupBy("shard").applyInArrow(
        estimate_duplicates, _REPLY_SCHEMA
    )
    candidates = (
        group_by_block()
        .cogroup(estimated.groupBy("block"))
        .applyInArrow(select_candidates, _REPORT_SCHEMA)
    )
    confirmed = candidates.groupBy("shard").applyInArrow(
        verify_candidates, _REPLY_SCHEMA
    )
    return (
        group_by_block()
        .cogroup(confirmed.groupBy("block"))
        .applyInArrow(remove_duplicates, _RESULT_SCHEMA)
    )


def _assign_blocks(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the texts with a hash-assigned ``block`` column, and their total size in bytes.

    Identical rows hash to the same block, so a heavily duplicated row can exceed the block size.
    Such rows are salted with a unique id and materialised, so task retries partition them the
    same way.
    """
    hashed = texts.withColumn("draw", xxhash64("doc_id", "text"))
    group_bytes = F.sum(octet_length("text") + arrays.ROW_BYTES).alias("weight")
    groups = hashed.groupBy("draw").agg(group_bytes, count("*").alias("copies"))
    is_hot_key = f"copies > 1 AND weight > {BLOCK_BYTES}"
    groups = measure(groups, is_hot_key, total="nvl(sum(weight), 1)")
    hot_keys = groups.where(is_hot_key)
    total_bytes = groups.metrics["total"]
    if not hot_keys.is_empty:
        hot_rows = hashed.join(hot_keys.for_join, "draw", "left_semi")
        salted = spill(
            hot_rows.withColumn("draw", xxhash64(monotonically_increasing_id()))
        )
        hashed = hashed.join(hot_keys.for_join, "draw", "left_anti").union(salted)
    block = pmod("draw", lit(math.ceil(total_bytes / BLOCK_BYTES))).cast("int")
    return hashed.select("doc_id", "text", block.alias("block")), total_bytes


@dataclass(frozen=True)
class _Tally:
    """The distinct windows of a block, sorted by fingerprint and so independent of row order.

    ``twice`` flags windows repeated within the block; ``entry`` maps each occurrence to the index
    of its distinct window.
    """

    block: int
    prints: np.ndarray
    twice: np.ndarray
    entry: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window: int) -> "_Tally":
        chunks = arrays.iter_chunks(block.to_batches())
        fingerprints = np.concatenate(
            [_fingerprints(chunk["text"], window) for chunk in chunks]
        )
        unique_indices, group_ids = _group_fingerprints(fingerprints)
        return cls(
            block["block"][0].as_py(),
            fingerprints.take(unique_indices, 0),
            np.bincount(group_ids) > 1,
            group_ids,
        )

    def sketch(self, n_shards: int) -> pa.Table:
        """Return the block's sparse sketch: a 32-bit key per window that locates its counters."""
        keys = self._addresses(n_shards).astype(np.uint32)
        return self._report(n_shards, keys, np.ones(len(keys), bool))

    def suspects(self, n_shards: int, flags: np.ndarray) -> pa.Table:
        """Return the full fingerprints of the windows flagged as candidate duplicates."""
        return self._report(n_shards, self.prints, flags)

    def _addresses(self, n_shards: int) -> np.ndarray:
        """Return an ascending 64-bit address per window, with the shard id in the upper 32 bits."""
        return self.prints[:, 0] // np.uint64(math.ceil(2**32 / n_shards))

    def _report(self, n_shards: int, keys: np.ndarray, flags: np.ndarray) -> pa.Table:
        shard_ids = self._addresses(n_shards) >> 32
        starts = np.flatnonzero(arrays.run_start_mask(shard_ids))
        shard_slices = [slice(*bounds) for bounds in zip(starts, [*starts[1:], None])]
        payloads = {
            "keys": [
                keys[part].compress(flags[part], 0).tobytes() for part in shard_slices
            ],
            "twice": [
                _pack_flags(self.twice[part][flags[part]]) for part in shard_slices
            ],
            "flags": [_pack_flags(flags[part]) for part in shard_slices],
        }
        shuffle_keys = {
            "shard": shard_ids[starts],
            "block": np.full(len(starts), self.block),
        }
        return pa.table(
            {
                name: pa.array(values, pa.int32())
                for name, values in shuffle_keys.items()
            }
            | {name: pa.array(values, pa.binary()) for name, values in payloads.items()}
        )


def _fingerprints(texts: pa.Array, window: int) -> np.ndarray:
    words = Words.split(texts)
    starts = words.gram_starts(window)
    return np.column_stack(
        [ngram_hashes(words.hashes(seed), window)[starts] for seed in (0, 1)]
    )


def _group_fingerprints(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a row index per distinct fingerprint, sorted by value, and each row's group id."""
    high, low = fingerprints.T
    order = np.argsort(high)
    is_group_start = arrays.run_start_mask(high[order])
    if (arrays.run_start_mask(low[order]) & ~is_group_start).any():
        order = np.lexsort((low, high))
        is_group_start = arrays.run_start_mask(high[order], low[order])
    group_ids = np.empty(len(order), np.int32)
    group_ids[order] = np.cumsum(is_group_start, dtype=np.int32) - 1
    return order[is_group_start], group_ids


def _flag_estimated_duplicates(
    sketches: pa.Table, depth: int, width: int
) -> np.ndarray:
    """Merge a shard's sketches and flag entries with a count-min estimate of at least two."""
    keys = _keys(sketches, np.uint32)
    counts = 1 + _flags(sketches, "twice").astype(np.uint32)
    is_duplicate = np.ones(len(keys), bool)
    for row in range(depth):
        buckets = (arrays.mix64(keys + arrays.salt(row)) % np.uint64(width)).view(
            np.int64
        )
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        is_duplicate &= counters[buckets] > 1
    return is_duplicate


def _flag_exact_duplicates(candidates: pa.Table) -> np.ndarray:
    _, group_ids = _group_fingerprints(_keys(candidates, np.uint64).reshape(-1, 2))
    return _flags(candidates, "twice") | (np.bincount(group_ids) > 1)[group_ids]


def _build_replies(reports: pa.Table, is_duplicate: np.ndarray) -> pa.Table:
    """Return each report's bitmap with the flags of non-duplicate entries cleared."""
    bitmaps, offset = [], 0
    for flags in map(_unpack_flags, reports["flags"].to_pylist()):
        flagged_indices = np.flatnonzero(flags)
        flags[flagged_indices] = is_duplicate[offset : offset + len(flagged_indices)]
        bitmaps.append(_pack_flags(flags))
        offset += len(flagged_indices)
    return reports.select(["shard", "block"]).append_column(
        "flags", pa.array(bitmaps, pa.binary())
    )


def _cut(
    block: pa.Table, is_duplicate: np.ndarray, window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(block.to_batches()):
        words = Words.split(chunk["text"])
        starts = words.gram_starts(window)
        starts, is_duplicate = (
            starts[is_duplicate[: len(starts)]],
            is_duplicate[len(starts) :],
        )
        is_removed = arrays.coverage_mask(starts, starts + window, len(words))
        n_removed = arrays.run_sums(is_removed, words.offsets)
        kept_words = words.take(np.flatnonzero(~is_removed)).cast(pa.binary())
        words_by_text = arrays.as_lists(
            kept_words, arrays.lengths_to_offsets(words.counts - n_removed)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed": arrays.mask_to_spans(is_removed, words.offsets),
                "text": pc.binary_join(words_by_text, b" ").view(pa.string()),
            }
        )


def _keys(reports: pa.Table, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(reports["keys"].to_pylist()), kind)


def _flags(messages: pa.Table, column: str = "flags") -> np.ndarray:
    return np.concatenate(
        [np.zeros(0, bool), *map(_unpack_flags, messages[column].to_pylist())]
    )


def _pack_flags(flags: np.ndarray) -> bytes:
    """Pack flags into a bitmap, prefixed by one byte holding the number of padding bits."""
    return bytes([-len(flags) % 8]) + np.packbits(flags).tobytes()


def _unpack_flags(packed: bytes) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(packed, np.uint8)[1:])
    return bits[: len(bits) - packed[0]].view(bool)
