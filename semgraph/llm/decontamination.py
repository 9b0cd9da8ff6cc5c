"""Benchmark decontamination as a prefix-filtered set join between item windows and documents.

An item window is a set of word shingles, each with its offset. A document span of the same length
*contains* the window if enough of the shingles match at those offsets.

1. A first pass counts the corpus frequency of each benchmark shingle.
2. Each window's shingles are sorted by ascending frequency. If m mismatches are allowed, a match
   must include one of the first m + 1, the *prefix*; an exact match must include the rarest.
3. A second pass joins document shingles to the prefixes, keeping candidates where the whole window,
   aligned on the matched shingle, fits within the document.
4. The candidates are verified by comparing the actual words.

A small benchmark is broadcast, which avoids shuffling the corpus. A larger one stays distributed,
and the same steps run as shuffle joins.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    least,
    lit,
    octet_length,
    size,
    struct,
)

from semgraph.llm import arrays
from semgraph.llm.corpus import (
    WORD_SPANS_TYPE,
    map_chunks,
    select_texts_with_hash,
    share,
)
from semgraph.llm.words import NOT_ALPHANUMERIC, Words, ngram_hashes
from semgraph.operators.keyed import join_facts
from semgraph.runtime import measure, spill

BENCHMARK_BLOCK_BYTES = 4 << 20
SHINGLE_WORDS = 3
VERIFY_WORDS = 1 << 19


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Find passages from ``benchmark`` (``item_id``, ``text``) in each document.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Items are split
    into sliding windows of ``window_size`` words; a shorter item is one window, unless it has no
    words. ``containment`` is the fraction of a window's shingles that must match; 1 means verbatim.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``hit`` (matched word spans), ``n_hit`` (matched
    word count), ``items`` (distinct matched item ids, as sorted strings) and ``contaminated``.
    Null and empty texts have no words. Items with the same id count as one, and items with a null
    id contribute to ``hit`` but not to ``items``. An empty benchmark produces no matches.
    """
    if window_size < 1 or not 0 < containment <= 1:
        raise ValueError("window must be positive and containment must lie in (0, 1]")
    texts = select_texts_with_hash(docs)
    items = benchmark.selectExpr("string(item_id) AS item_id", "text").where(
        "text IS NOT NULL"
    )
    items = items.distinct()
    size_bytes = (
        items.agg(F.sum(octet_length("text") + arrays.ROW_BYTES)).first()[0] or 1
    )
    if size_bytes <= BENCHMARK_BLOCK_BYTES:
        matches = _broadcast_join(
            texts, _BenchmarkWindows(items.toArrow(), window_size, containment)
        )
    else:
        matches = _shuffle_join(
            texts, _build_window_table(items, window_size, containment), window_size
        )
    return matches.withColumns(
        {
            "items": array_sort(array_distinct(array_compact("items"))),
            "n_hit": expr(
                "aggregate(hit, 0L, (total, span) -> total + span.end - span.start)"
            ),
            "contaminated": size("hit") > 0,
        }
    )


class _BenchmarkWindows:
    """In-memory index of a small benchmark: each window's start, length and allowed mismatches."""

    def __init__(self, items: pa.Table, window_size: int, containment: float):
        self.item_ids = items["item_id"].combine_chunks()
        self.words = _words(items["text"].combine_chunks())
        lengths = np.minimum(self.words.counts, window_size)
        windows_per_item = np.where(lengths > 0, self.words.counts - lengths + 1, 0)
        self.item = arrays.run_indices(windows_per_item)
        self.start = arrays.concat_ranges(self.words.offsets[:-1], windows_per_item)
        self.length = lengths[self.item]
        self.width = np.minimum(self.length, SHINGLE_WORDS)
        self.size = self.length - self.width + 1
        self.slack = self.size - np.ceil(containment * self.size - 1e-9).astype(
            np.int64
        )
        self.widths = np.unique(self.width).tolist()
        self.shingles = arrays.HashLookup(self._shingle_at())

    def occurrences(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and ids of the benchmark shingles found in ``words``."""
        hashes = words.hashes()
        for width in self.widths:
            yield self.shingles.find(ngram_hashes(hashes, width))

    def prefixes(
        self, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build an inverted index of prefix shingles: posting list bounds, window ids and offsets."""
        ids_by_position = self.shingles.find(self._shingle_at())[1]
        postings = [np.zeros((3, 0), np.int64)]
        for batch in arrays.slices(self.size, VERIFY_WORDS):
            window_ids = batch.start + arrays.run_indices(self.size[batch])
            offsets = arrays.concat_ranges(0, self.size[batch])
            shingle_ids = ids_by_position[self.start[window_ids] + offsets]
            by_frequency = np.lexsort(
                (shingle_ids, frequencies[shingle_ids], window_ids)
            )
            prefix_idx = by_frequency[offsets <= self.slack[window_ids]]
            postings.append(
                np.array(
                    [
                        shingle_ids[prefix_idx],
                        window_ids[prefix_idx],
                        offsets[prefix_idx],
                    ]
                )
            )
        shingle_ids, window_ids, offsets = np.hstack(postings)
        order = np.argsort(shingle_ids)
        bounds = arrays.lengths_to_offsets(
            np.bincount(shingle_ids, minlength=len(self.shingles))
        )
        return bounds, window_ids[order], offsets[order]

    def matches(
        self, words: Words, prefix_index: tuple
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded batches of verified matches: text indices, start positions and window ids."""
        bounds, posting_windows, posting_offsets = prefix_index
        for positions, shingle_ids in self.occurrences(words):
            fanout = bounds[shingle_ids + 1] - bounds[shingle_ids]
            for batch in arrays.slices(fanout * self.length.max(), VERIFY_WORDS):
                posting_idx = arrays.concat_ranges(
                    bounds[shingle_ids[batch]], fanout[batch]
                )
                shingle_starts = positions[batch].repeat(fanout[batch])
                window_ids = posting_windows[posting_idx]
                text_idx = np.searchsorted(words.offsets, shingle_starts, "right") - 1
                starts = shingle_starts - posting_offsets[posting_idx]
                max_offsets = words.counts[text_idx] - self.length[window_ids]
                offsets_in_text = starts - words.offsets[text_idx]
                in_bounds = np.flatnonzero(
                    (0 <= offsets_in_text) & (offsets_in_text <= max_offsets)
                )
                verified = in_bounds[
                    self._contained(words, starts[in_bounds], window_ids[in_bounds])
                ]
                yield text_idx[verified], starts[verified], window_ids[verified]

    def _contained(
        self, words: Words, starts: np.ndarray, window_ids: np.ndarray
    ) -> np.ndarray:
        lengths = self.length[window_ids]
        n_shingles = self.size[window_ids]
        word_mismatches = pc.not_equal(
            words.take(arrays.concat_ranges(starts, lengths)),
            self.words.take(arrays.concat_ranges(self.start[window_ids], lengths)),
        )
        mismatch_cumsum = arrays.lengths_to_offsets(
            word_mismatches.to_numpy(zero_copy_only=False)
        )
        shingle_starts = arrays.concat_ranges(
            arrays.lengths_to_offsets(lengths)[:-1], n_shingles
        )
        shingle_mismatches = (
            mismatch_cumsum[shingle_starts + self.width[window_ids].repeat(n_shingles)]
            > mismatch_cumsum[shingle_starts]
        )
        return (
            arrays.run_sums(shingle_mismatches, arrays.lengths_to_offsets(n_shingles))
            <= self.slack[window_ids]
        )

    def _shingle_at(self) -> np.ndarray:
        """Return the hash of the shingle starting at each word, or 0 if it would overrun its item."""
        hashes = self.words.hashes()
        counts = self.words.counts
        shingles = np.zeros(len(hashes), np.uint64)
        for width in self.widths:
            shingles_per_item = np.where(
                np.minimum(counts, self.widths[-1]) == width, counts - width + 1, 0
            )
            starts = arrays.concat_ranges(self.words.offsets[:-1], shingles_per_item)
            shingles[starts] = ngram_hashes(hashes, width)[starts]
        return shingles


def _broadcast_join(texts: DataFrame, windows: _BenchmarkWindows) -> DataFrame:
    """Match each text against a broadcast index of benchmark windows."""
    windows_bc = share(texts.sparkSession, windows)

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(windows_bc.value.shingles), np.int64)
        for chunk in arrays.iter_chunks(batches):
            for _, shingle_ids in windows_bc.value.occurrences(_words(chunk["text"])):
                np.add.at(counts, shingle_ids, 1)
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_occurrences, "shingle bigint, n bigint"
    )
    totals = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(len(windows.shingles), np.int64)
    frequencies[totals["shingle"].to_numpy()] = totals["n"].to_numpy()
    prefix_index_bc = share(texts.sparkSession, windows.prefixes(frequencies))

    def find_matches(chunk: pa.Array) -> list:
        words = _words(chunk)
        item_ids = windows_bc.value.item_ids
        hit_mask = np.zeros(len(words), bool)
        text_item_pairs = np.zeros(0, np.int64)
        for text_idx, starts, window_ids in windows_bc.value.matches(
            words, prefix_index_bc.value
        ):
            hit_mask[
                arrays.concat_ranges(starts, windows_bc.value.length[window_ids])
            ] = True
            text_item_pairs = np.union1d(
                text_item_pairs, text_idx << 32 | windows_bc.value.item[window_ids]
            )
        pair_offsets = np.searchsorted(text_item_pairs >> 32, np.arange(len(chunk) + 1))
        items = arrays.as_lists(
            item_ids.take(text_item_pairs & 0xFFFFFFFF), pair_offsets
        )
        return [words.counts, arrays.mask_to_spans(hit_mask, words.offsets), items]

    return map_chunks(
        texts,
        find_matches,
        f"n_words bigint, hit {WORD_SPANS_TYPE}, items array<string>",
    )


def _with_words(rows: DataFrame) -> DataFrame:
    """Tokenize ``text`` and replace it with a ``words`` array column."""

    def tokenize(chunk: pa.Array) -> list[pa.Array]:
        words = _words(chunk)
        return [
            arrays.as_lists(
                words.take(np.arange(len(words))).cast(pa.string()), words.offsets
            )
        ]

    return map_chunks(rows, tokenize, "words array<string>")


def _build_window_table(
    items: DataFrame, window_size: int, containment: float
) -> DataFrame:
    """Return one row per distinct window of each item.

    The columns are ``item_id``, ``passage``, ``width`` (words per shingle) and ``slack`` (allowed
    shingle mismatches).
    """
    starts_sql = (
        f"explode(sequence(1, greatest(size(words) - {window_size} + 1, 1))) AS start"
    )
    n_shingles = size("passage") - col("width") + 1
    return spill(
        _with_words(items)
        .where("size(words) > 0")
        .selectExpr("*", starts_sql)
        .selectExpr("item_id", f"slice(words, start, {window_size}) AS passage")
        .distinct()
        .withColumn("width", least(size("passage"), lit(SHINGLE_WORDS)))
        .withColumn("slack", n_shingles - ceil(containment * n_shingles - 1e-9))
    )


def _explode_shingles(rows: DataFrame, words: str, place: str) -> DataFrame:
    """Explode ``words`` into ``shingle`` hashes of ``width`` words, with offsets in ``place``."""
    return (
        rows.where(f"size({words}) >= width")
        .selectExpr("*", f"explode(sequence(0, size({words}) - width)) AS {place}")
        .selectExpr("*", f"xxhash64(slice({words}, {place} + 1, width)) AS shingle")
    )


def _count_shingles(
    doc_shingles: DataFrame, benchmark_shingles: DataFrame
) -> DataFrame:
    """Count the occurrences of each benchmark ``shingle`` in the documents.

    If the benchmark shingles are too many to broadcast, all document shingles are counted before
    the join, so partial aggregation reduces a skewed key to one row per task.
    """
    distinct_shingles = measure(benchmark_shingles.select("shingle").distinct())
    if distinct_shingles.is_small:
        return (
            doc_shingles.join(distinct_shingles.for_join, "shingle", "left_semi")
            .groupBy("shingle")
            .count()
        )
    return (
        doc_shingles.groupBy("shingle").count().join(distinct_shingles.rows, "shingle")
    )


def _shuffle_join(texts: DataFrame, windows: DataFrame, window_size: int) -> DataFrame:
    """Match each text against a benchmark window table of any size using shuffle joins."""
    docs = _with_words(texts).withColumn("key", struct("doc_id", "text_hash"))
    widths = lit(windows.agg(collect_set("width")).first()[0]).cast("array<int>")
    doc_shingles = _explode_shingles(
        docs.withColumn("width", explode(widths)), "words", "place"
    )
    doc_shingles = doc_shingles.selectExpr(
        "key", "size(words) AS n_words", "place", "shingle"
    )
    benchmark_shingles = _explode_shingles(windows, "passage", "shift")
    frequency_rank_sql = "row_number() OVER (PARTITION BY item_id, passage ORDER BY count NULLS FIRST, shift)"
    frequencies = _count_shingles(doc_shingles, benchmark_shingles)
    prefixes = (
        join_facts(
            benchmark_shingles,
            frequencies,
            ["shingle"],
            spread_by="item_id, passage",
            how="left",
        )
        .withColumn("rank", expr(frequency_rank_sql))
        .where("rank <= slack + 1 AND count > 0")
    )
    candidates = spill(
        join_facts(doc_shingles, prefixes, ["shingle"], spread_by="key")
        .where("place - shift BETWEEN 0 AND n_words - size(passage)")
        .selectExpr("key", "place - shift AS start", *windows.columns)
        .distinct()
    )
    candidate_starts = candidates.groupBy("key").agg(
        collect_set("start").alias("starts")
    )
    doc_windows = (
        join_facts(docs, candidate_starts, ["key"], spread_by="doc_id")
        .selectExpr("key", "words", "explode(starts) AS start")
        .selectExpr(
            "key", "start", f"slice(words, start + 1, {window_size}) AS stretch"
        )
        .distinct()
    )
    mismatches_sql = """filter(sequence(1, size(passage) - width + 1),
        i -> slice(stretch, i, width) != slice(passage, i, width))"""
    spans_sql = "array_sort(collect_set(struct(start, start + size(passage) AS end)))"
    empty_spans_sql = f"CAST(array() AS {WORD_SPANS_TYPE})"
    merged_spans_sql = f"""aggregate(CAST({spans_sql} AS {WORD_SPANS_TYPE}), {empty_spans_sql}, (done, span) ->
        IF(try_element_at(done, -1).end >= span.start,
           array_append(slice(done, 1, size(done) - 1), named_struct(
               'start', element_at(done, -1).start,
               'end', greatest(element_at(done, -1).end, span.end))),
           array_append(done, span)))"""
    hits = (
        candidates.join(doc_windows, ["key", "start"])
        .where(f"size({mismatches_sql}) <= slack")
        .groupBy("key")
        .agg(expr(merged_spans_sql).alias("hit"), collect_set("item_id").alias("items"))
    )
    doc_lengths = docs.withColumn("n_words", size("words").cast("bigint")).drop("words")
    return join_facts(
        doc_lengths, hits, ["key"], spread_by="doc_id", how="left"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "n_words",
        f"coalesce(hit, {empty_spans_sql}) AS hit",
        "coalesce(items, array()) AS items",
    )


def _words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts), NOT_ALPHANUMERIC)
