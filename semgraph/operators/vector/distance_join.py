"""Cosine distance join between two vector tables, with no index or training required.

1. Each vector gets a signature of hyperplane signs, which determines one bucket per hash table.
2. The signatures, not the vectors, are joined on the bucket, one *shard* of many buckets at a time.
   Large shards are split into tiles, where pairs with too high a Hamming distance are dropped.
3. Each vector is replicated once to every block of the other table in which it has a candidate,
   and a matrix product gives the exact distances. Each pair belongs to exactly one such tile, so
   the output has no duplicates.

Each namespace uses the number of bits with the lowest estimated cost for its row counts. If one
side is small, that is zero bits: an exact join that compares every pair of blocks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from semgraph.functions.hyperplanes import (
    MAX_BITS,
    HyperplaneLSH,
    find_candidate_pairs,
    hamming_distances,
)
from semgraph.functions.matrices import (
    SCORE_SCALE,
    UnitRows,
    batch_slices,
    to_lists,
    to_matrix,
    round_scores,
)
from semgraph.functions.vectors import query_validation_error
from semgraph.model import DIMENSION
from semgraph.operators.blocks import BlockedInput, Tiling
from semgraph.runtime import Measured, run_concurrently, measure, spill

BLOCK_ROWS = 1024
# The exact join replicates every vector to each block of the other side, so it uses larger blocks.
EXACT_BLOCK_ROWS = 8192
DEFAULT_RECALL = 0.97
# Approximate cost in microseconds of comparing two vectors, computing a signature, shuffling a
# signature to a bucket, and comparing two signatures.
PAIR_COST = 0.2
SIGNING_COST = 150
ENTRY_COST = 3
COLLISION_COST = 0.02

_TILE_KEY = ["left_block", "right_block"]


def distance_join(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    *,
    left_id: str,
    right_id: str,
    scope: Sequence[str] = ("db_id",),
    dim: int = DIMENSION,
    recall: float = DEFAULT_RECALL,
    bits: int | None = None,
) -> DataFrame:
    """Return the ids, ``scope`` and ``score`` of pairs whose ``embedding`` is within ``radius``.

    The ``scope`` columns are equi-join keys, and ids must be unique within a scope. There are no
    false positives, and each score is the exact cosine distance rounded to six decimals. A pair at
    the radius is found with probability ``recall``, and closer pairs with higher probability.
    ``bits`` overrides the cost-based choice; 0 makes the join exact. Invalid and zero vectors
    never match.
    """
    if not (radius >= 0 and 0 < recall < 1) or left_id == right_id:
        raise ValueError(
            "radius must not be negative, recall must lie in (0, 1), the ids differ"
        )
    lsh = HyperplaneLSH(radius, recall)
    keys = [*scope] or ["_everywhere"]
    candidate_bits = range(MAX_BITS + 1) if bits is None else [bits]
    options = {
        num_bits: num_tables
        for num_bits in candidate_bits
        if (num_tables := lsh.tables(num_bits))
    }
    if not options or not 0 <= max(options) <= MAX_BITS:
        raise ValueError(f"{bits} bits cannot reach this recall at this radius")
    valid_embedding = when(
        isnull(query_validation_error("embedding", dim)), col("embedding")
    )
    sides = [
        df.withColumns({"embedding": valid_embedding, "_everywhere": lit(0)}).select(
            *keys, col(id_column).alias("id"), "embedding"
        )
        for df, id_column in ((left, left_id), (right, right_id))
    ]
    join = _DistanceJoin(*sides, keys, lsh, dim)
    plans = measure(join.cheapest(options), "bits = 0", "bits > 0")
    pairs = join.exactly(plans.where("bits = 0"))
    if not plans.where("bits > 0").is_empty:
        pairs = pairs.union(join.by_hashing(plans.where("bits > 0")))
    return pairs.toDF(left_id, right_id, *keys, "score").drop("_everywhere")


def measure_pair_recall(
    exact_pairs: DataFrame, found_pairs: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the number of exact ``pairs``, the number ``found`` and the ``recall`` per ``scope``."""
    combined = exact_pairs.selectExpr(*scope, "true AS exact").union(
        found_pairs.selectExpr(*scope, "false")
    )
    counts = expr("count_if(exact) AS pairs"), expr("count_if(NOT exact) AS found")
    return (
        combined.groupBy(*scope).agg(*counts).selectExpr("*", "found / pairs AS recall")
    )


@dataclass(frozen=True)
class _DistanceJoin:
    """A join between two tables of ``keys``, ``id`` and ``embedding`` (null if invalid)."""

    left: DataFrame
    right: DataFrame
    keys: list[str]
    hashing: HyperplaneLSH
    dim: int

    def cheapest(self, options: dict[int, int]) -> DataFrame:
        """Choose the lowest-cost plan for each join key present on both sides.

        A plan has ``bits``, ``tables``, ``shards`` and each side's block count. With one shard, a
        signature is replicated once per block of the other side; with many, once per hash table.
        """

        def build_cost_expr(bits: int, num_tables: int) -> str:
            row_cost = SIGNING_COST + num_tables * ENTRY_COST if bits else 0
            pair_cost = num_tables * COLLISION_COST / 2**bits if bits else PAIR_COST
            total_cost = (
                f"{row_cost}D * (lefts + rights) + {pair_cost}D * lefts * rights"
            )
            return f"named_struct('cost', {total_cost}, 'bits', {bits}, 'tables', {num_tables})"

        cost_exprs = ", ".join(
            build_cost_expr(bits, num_tables) for bits, num_tables in options.items()
        )
        block_columns = "left_blocks, right_blocks"
        shard_count_expr = f"2 * tables * greatest({block_columns})"
        combined = self.left.selectExpr(*self.keys, "true AS is_left").union(
            self.right.selectExpr(*self.keys, "false")
        )
        return (
            combined.groupBy(*self.keys)
            .agg(
                expr("count_if(is_left) AS lefts"),
                expr("count_if(NOT is_left) AS rights"),
            )
            .where("lefts > 0 AND rights > 0")
            .selectExpr("*", f"array_min(array({cost_exprs})) AS best")
            .selectExpr(
                *self.keys,
                "best.bits",
                "best.tables",
                *(
                    f"ceil({side}s / {BLOCK_ROWS}) AS {side}_blocks"
                    for side in ("left", "right")
                ),
            )
            .selectExpr(
                "*",
                f"IF(least({block_columns}) <= tables, 1, {shard_count_expr}) AS shards",
            )
        )

    def exactly(self, plans: Measured) -> DataFrame:
        left = self.left.join(plans.for_join, self.keys, "left_semi")
        sides = (BlockedInput(df, "id", EXACT_BLOCK_ROWS) for df in (left, self.right))
        kernel = partial(_within, keys=self.keys, radius=self.hashing.radius)
        return Tiling(*sides, self.keys).apply(kernel, self._pairs("score double"))

    def by_hashing(self, plans: Measured) -> DataFrame:
        keys, radius = self.keys, self.hashing.radius
        signature_jobs = (
            partial(self._entries, side, plans) for side in ("left", "right")
        )
        shard_tiling = Tiling(
            *run_concurrently(self.left.sparkSession, *signature_jobs), [*keys, "shard"]
        )
        find_candidates = partial(
            _candidates, keys=keys, limit=self.hashing.max_differences
        )
        candidate_pairs = spill(
            shard_tiling.apply(
                find_candidates, self._pairs("left_block bigint, right_block bigint")
            )
        )
        schema = self._pairs("score double")
        arrow_schema = to_arrow_schema(schema)

        def group_by_tile(side: str):
            tile_assignments = candidate_pairs.selectExpr(
                *keys, *_TILE_KEY, f"{side}_id AS id"
            ).distinct()
            df = tile_assignments.join(getattr(self, side).hint("merge"), ["id", *keys])
            # Both sides derive from the same table, so re-alias to avoid ambiguous columns.
            return df.selectExpr(*(f"{c} AS {c}" for c in df.columns)).groupBy(
                *keys, *_TILE_KEY
            )

        def verify_candidates(lefts: pa.Table, rights: pa.Table) -> pa.Table:
            return _within(lefts, rights, keys, radius).cast(arrow_schema)

        return (
            group_by_tile("left")
            .cogroup(group_by_tile("right"))
            .applyInArrow(verify_candidates, schema)
        )

    def _pairs(self, extra_ddl: str) -> StructType:
        id_fields = StructType()
        for side in ("left", "right"):
            id_fields.add(f"{side}_id", getattr(self, side).schema["id"].dataType)
        return StructType(
            [
                *id_fields,
                *self.left.select(self.keys).schema,
                *StructType.fromDDL(extra_ddl),
            ]
        )

    def _entries(self, side: str, plans: Measured) -> BlockedInput:
        """Return each vector's ``id``, ``block`` and ``signature``, with its ``buckets`` by shard."""
        lsh = self.hashing
        dim = self.dim
        passthrough_columns = [*self.keys, "id", "block", "shards"]

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            planes = lsh.planes(dim)
            for batch in batches:
                bits = batch["bits"].to_numpy()
                for num_bits in np.unique(bits):
                    for chunk in pa.table(batch.filter(bits == num_bits)).to_batches(
                        BLOCK_ROWS
                    ):
                        signs = to_matrix(chunk["embedding"]) @ planes > 0
                        signatures = np.packbits(signs, axis=1).view(np.int64)
                        buckets = lsh.buckets(
                            signs, num_bits, chunk["tables"][0].as_py()
                        )
                        hashed_chunk = chunk.select(passthrough_columns).append_column(
                            "signature", to_lists(signatures)
                        )
                        yield hashed_chunk.append_column("buckets", to_lists(buckets))

        df = getattr(self, side).dropna().join(plans.for_join, self.keys)
        df = df.withColumn("block", expr(f"pmod(xxhash64(id), {side}_blocks)"))
        hash_fields = StructType.fromDDL(
            "signature array<bigint>, buckets array<bigint>"
        )
        hashed = spill(
            df.mapInArrow(
                compute_signatures,
                StructType([*df.select(passthrough_columns).schema, *hash_fields]),
            )
        )
        bucket_lists_expr = "IF(shards = 1, array(buckets), transform(buckets, bucket -> array(bucket)))"
        entries = hashed.selectExpr(
            *passthrough_columns,
            "signature",
            f"explode({bucket_lists_expr}) AS buckets",
        )
        shard_expr = "pmod(xxhash64(buckets[0]), shards) AS shard"
        return BlockedInput(
            entries.selectExpr("* EXCEPT (shards)", shard_expr), "id", BLOCK_ROWS
        )


def _candidates(
    lefts: pa.Table, rights: pa.Table, keys: list[str], limit: int
) -> pa.Table:
    """Find pairs that share a bucket and whose signatures are within Hamming distance ``limit``.

    Only enough pairs to assign each vector to all of its tiles are returned.
    """

    def iter_matrices(column_name: str) -> Iterator[np.ndarray]:
        for side in (lefts, rights):
            yield side[column_name].combine_chunks().flatten().to_numpy().reshape(
                len(side), -1
            )

    rows, columns = find_candidate_pairs(*iter_matrices("buckets"))
    within_limit = (
        hamming_distances(*iter_matrices("signature"), rows, columns) <= limit
    )
    rows = rows[within_limit]
    columns = columns[within_limit]
    blocks = lefts["block"].to_numpy()[rows], rights["block"].to_numpy()[columns]
    tile_assignments = (rows << 32 | blocks[1], columns << 32 | blocks[0])
    pair_indices = np.union1d(
        *(
            np.unique(assignments, return_index=True)[1]
            for assignments in tile_assignments
        )
    )
    tile_columns = {name: block[pair_indices] for name, block in zip(_TILE_KEY, blocks)}
    return _build_pair_table(
        lefts, rights, rows[pair_indices], columns[pair_indices], keys, **tile_columns
    )


def _within(
    lefts: pa.Table, rights: pa.Table, keys: list[str], radius: float
) -> pa.Table:
    """Find pairs within ``radius``: prefilter conservatively in float32, then score in float64."""
    lefts, rights = (
        (
            side.filter(side["embedding"].is_valid())
            if side["embedding"].null_count
            else side
        )
        for side in (lefts, rights)
    )
    left_vectors, right_vectors = (
        UnitRows.of(side["embedding"]) for side in (lefts, rights)
    )
    right_float32 = np.empty(right_vectors.values.shape, np.float32)
    for batch_slice in batch_slices(len(right_vectors)):
        right_float32[batch_slice] = right_vectors[batch_slice]
    min_similarity = (
        1
        - radius
        - 1 / SCORE_SCALE
        - (right_float32.shape[1] + 2) * float(np.finfo(np.float32).eps)
    )
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for batch_slice in batch_slices(
        len(left_vectors) if len(right_vectors) else 0, len(right_vectors)
    ):
        left_batch = left_vectors[batch_slice]
        is_candidate = left_batch.astype(np.float32) @ right_float32.T >= min_similarity
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        scores = round_scores(1 - right_vectors.take(columns).dots(left_batch[rows]))
        match_rows, match_columns = np.nonzero(scores <= radius)
        matches.append(
            (
                batch_slice.start + rows[match_rows],
                columns[match_columns],
                scores[match_rows, match_columns],
            )
        )
    rows, columns, scores = map(np.concatenate, zip(*matches))
    return _build_pair_table(lefts, rights, rows, columns, keys, score=scores)


def _build_pair_table(
    lefts: pa.Table,
    rights: pa.Table,
    rows: np.ndarray,
    columns: np.ndarray,
    keys: list,
    **extra_columns,
) -> pa.Table:
    ids = {"left_id": lefts["id"].take(rows), "right_id": rights["id"].take(columns)}
    return pa.table(ids | {key: lefts[key].take(rows) for key in keys} | extra_columns)
