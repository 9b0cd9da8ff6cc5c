"""Token alignment between two tokenizers, with corpus-wide counts of aligned token ID pairs.

Each text is split into *groups* at the byte offsets where both tokenizers have a token boundary.
A *link* is the pair of tokens that end a group. Corpus-wide link counts map one vocabulary to the
other, for example for cross-tokenizer model distillation.

In every link, one token is a suffix of the other, so the number of distinct pairs is bounded by
the total byte length of the two vocabularies (a few hundred thousand), regardless of corpus size.
The pairs are indexed with a minimal perfect hash, and per-task counts are converted to dense
vectors and summed by tree aggregation. A second pass realigns the documents and looks up their
link counts. Token sequences are never persisted or shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, make_valid_utf8, spark_partition_id

from semgraph.llm import arrays
from semgraph.llm.aligner import CLOSES_A, CLOSES_B, IN_B, TokenAligner
from semgraph.llm.corpus import map_chunks, share, select_texts
from semgraph.llm.perfect_hash import PerfectHash
from semgraph.runtime import spill

# Number of vectors summed at each node of the aggregation tree.
FAN_IN = 8
# Number of partial count tables a task buffers before merging them.
PENDING_TALLIES = 32

_ALIGNMENT_SCHEMA = """n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint,
    count_sum bigint, groups string"""


def align_tokens(
    docs: DataFrame, byte_level_path: str, sentencepiece_path: str
) -> DataFrame:
    """Count links across the corpus, then align each document. See ``LinkCounts.align``."""
    return LinkCounts.of(docs, byte_level_path, sentencepiece_path).align(docs)


@dataclass(frozen=True)
class LinkCounts:
    """Corpus-wide link counts per token ID pair, keyed by ``a_id << 32 | b_id``."""

    spark: SparkSession
    aligner: Broadcast
    pairs: PerfectHash
    counts: np.ndarray

    @classmethod
    def of(
        cls, docs: DataFrame, byte_level_path: str, sentencepiece_path: str
    ) -> "LinkCounts":
        """Count links using a byte-level tokenizer file (A) and a SentencePiece model (B).

        Both tokenizers receive each text with a leading space and treat special token strings as
        plain text. Duplicate rows are all counted.
        """
        aligner = share(
            docs.sparkSession, TokenAligner(byte_level_path, sentencepiece_path)
        )

        def count_partition_links(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partials = []
            for chunk in arrays.iter_chunks(batches):
                links, _ = _extract_links(*aligner.value.align(chunk["text"]))
                partials.append(
                    pa.table([*np.unique(links, return_counts=True)], ["pair", "n"])
                )
                if len(partials) == PENDING_TALLIES:
                    partials = [_merge_counts(partials)]
            if partials:
                yield from _merge_counts(partials).to_batches()

        texts = select_texts(docs).select(make_valid_utf8("text").alias("text"))
        return cls._summed(
            texts.mapInArrow(count_partition_links, "pair bigint, n bigint"), aligner
        )

    @classmethod
    def from_table(
        cls, table: DataFrame, byte_level_path: str, sentencepiece_path: str
    ) -> "LinkCounts":
        """Load link counts from ``table``, given the tokenizers that produced them.

        Counts are summed per pair, so a union of tables yields the counts of the combined corpora
        and a growing corpus can be counted incrementally. Rows with a null ID or count are ignored.
        """
        keyed_df = table.selectExpr(
            "shiftleft(bigint(a_id), 32) | b_id AS pair", "count"
        ).dropna()
        counts_df = keyed_df.groupBy("pair").agg(F.sum("count").alias("n"))
        return cls._summed(
            counts_df,
            share(
                table.sparkSession, TokenAligner(byte_level_path, sentencepiece_path)
            ),
        )

    @classmethod
    def _summed(cls, counts_df: DataFrame, aligner: Broadcast) -> "LinkCounts":
        """Aggregate partial counts ``n``. Expects at most one row per ``pair`` per partition."""
        counts_df = spill(counts_df.withColumn("branch", spark_partition_id()))
        distinct_pairs = (
            counts_df.groupBy("pair").agg(F.max("branch").alias("branch")).toArrow()
        )
        pairs = PerfectHash(distinct_pairs["pair"].to_numpy())
        num_tasks = distinct_pairs["branch"].to_numpy().max(initial=0) + 1
        return cls(
            counts_df.sparkSession,
            aligner,
            pairs,
            _tree_sum(counts_df, pairs, num_tasks),
        )

    @property
    def is_best(self) -> np.ndarray:
        """Mask of hash slots whose pair has the highest count for its ``b_id``, including ties."""
        b_ids = self.pairs.keys & 0xFFFFFFFF
        max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
        np.maximum.at(max_counts, b_ids, self.counts)
        return self.counts == max_counts[b_ids]

    def table(self) -> DataFrame:
        """Return one row per linked pair, with ``a_id``, ``b_id``, ``count`` and ``is_best``."""
        columns = [*np.divmod(self.pairs.keys, 1 << 32), self.counts, self.is_best]
        return self.spark.createDataFrame(
            pa.table(columns, ["a_id", "b_id", "count", "is_best"])
        )

    def align(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, alignment statistics and token ``groups`` for each document.

        The statistics are ``n_a`` and ``n_b`` (token counts), ``n_groups``, ``n_links``, ``n_best``
        (links whose pair ``is_best``, including ties) and ``count_sum`` (the sum of the corpus
        counts of the document's links). ``groups`` lists the token IDs as ``a1,a2|b1;a3|b2,b3``.
        Pairs not seen in the counted corpus have a count of 0.

        Texts are never truncated. Null and empty texts produce no tokens, as do texts that a
        tokenizer cannot round-trip byte for byte: all statistics are 0 and ``groups`` is empty.
        Each input row yields one output row. Columns other than ``doc_id`` and ``text`` are ignored.
        """
        aligner = self.aligner
        lookup = self.pairs, np.append(self.counts, 0), np.append(self.is_best, False)
        lookup = share(self.spark, lookup)

        def align_chunk(texts: pa.Array) -> list:
            pairs, counts, is_best = lookup.value
            codes, offsets = aligner.value.align(texts)
            links, link_offsets = _extract_links(codes, offsets)
            slots = pairs.slots(links)
            n_b = arrays.run_sums(codes & 3 >= IN_B, offsets)
            sizes = (
                np.diff(offsets) - n_b,
                n_b,
                np.diff(link_offsets),
                np.diff(link_offsets),
            )
            sums = (
                arrays.run_sums(values[slots], link_offsets)
                for values in (is_best, counts)
            )
            return [*sizes, *sums, aligner.value.spell(codes, offsets)]

        return map_chunks(select_texts(docs), align_chunk, _ALIGNMENT_SCHEMA)


def _extract_links(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pair key of each link and the per-text offsets into that array."""
    a_last, b_last = (
        np.flatnonzero(codes & 3 == role) for role in (CLOSES_A, CLOSES_B)
    )
    pairs = (codes[a_last] >> 2).astype(np.int64) << 32 | codes[b_last] >> 2
    return pairs, np.searchsorted(a_last, offsets)


def _merge_counts(partials: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(partials)
        .group_by("pair", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return pa.table({"pair": totals["pair"], "n": totals["n_sum"]})


def _tree_sum(
    counts_df: DataFrame, pairs: PerfectHash, num_branches: int
) -> np.ndarray:
    """Sum counts per hash slot, merging ``FAN_IN`` branches per node until one vector remains."""
    pairs_bc = share(counts_df.sparkSession, pairs)
    schema = "branch bigint, counts array<bigint>"

    def to_vector_row(group: pa.Table, counts: np.ndarray) -> pa.Table:
        vector = arrays.as_lists(counts, [0, len(counts)])
        return pa.table({"branch": group["branch"][:1], "counts": vector})

    def scatter_add(group: pa.Table) -> pa.Table:
        counts = np.zeros(len(pairs_bc.value), np.int64)
        np.add.at(
            counts,
            pairs_bc.value.slots(group["pair"].to_numpy()),
            group["n"].to_numpy(),
        )
        return to_vector_row(group, counts)

    def sum_vectors(group: pa.Table) -> pa.Table:
        stacked = arrays.from_lists(group["counts"])[0].reshape(len(group), -1)
        return to_vector_row(group, stacked.sum(axis=0))

    def aggregate_level(level_df: DataFrame, agg_func) -> DataFrame:
        parent_df = level_df.withColumn("branch", expr(f"branch DIV {FAN_IN}"))
        return parent_df.groupBy("branch").applyInArrow(agg_func, schema)

    level_df = aggregate_level(counts_df, scatter_add)
    while (num_branches := -(-num_branches // FAN_IN)) > 1:
        level_df = aggregate_level(level_df, sum_vectors)
    return arrays.from_lists(level_df.toArrow()["counts"])[0]
