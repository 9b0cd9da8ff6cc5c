"""Utilities for partitioning arbitrarily large groups into bounded-size blocks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from semgraph.functions.matrices import to_lists, to_matrix
from semgraph.runtime import Measured, count_input_files, measure, row_size_expr

PART_ROWS = 2048
# Every task emits results for the broadcast side, so above this size a shuffle is cheaper.
IN_PLACE_BYTES = 4 << 20
MANY_FILES = 16

TileKernel = Callable[[pa.Table, pa.Table], pa.Table]
Combiner = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class BlockedInput:
    """Rows whose groups are hashed on ``split_by`` into blocks of about ``block_rows`` rows.

    Without ``split_by``, groups are not split, so the caller must ensure their size is bounded.

    In a ``Tiling``, ``derived`` columns are computed once per participating row. Their SQL may
    reference ``_flags``, the bitwise OR of the ``flags`` expression over the group's left rows.
    """

    rows: DataFrame
    split_by: str | None = None
    block_rows: int = 0
    flags: str = "0L"
    derived: Mapping[str, str] = field(default_factory=dict)

    def complete(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the input columns, the derived columns and ``extra_columns`` from ``rows``."""
        derived_exprs = (f"{expr} AS {name}" for name, expr in self.derived.items())
        return rows.selectExpr(*self.rows.columns, *derived_exprs, *extra_columns)

    def block_count(self, count: str) -> str:
        """Return a SQL expression for the number of blocks in a group of ``count`` rows."""
        num_blocks = (
            f"ceil({count} / {self.block_rows})"
            if self.split_by
            else f"least({count}, 1)"
        )
        return f"int({num_blocks})"

    def block(self, num_blocks: str) -> str:
        """Return a SQL expression that assigns a row to one of ``num_blocks`` blocks."""
        return f"int(pmod(xxhash64({self.split_by or 0}), {num_blocks}))"


class Tiling:
    """Pairs each left block with each right block of the same group exactly once.

    The layout follows block matrix multiplication. A task holds one tile at a time regardless of
    group size, and its kernel returns a reduced result, never a row per pair. Groups present on
    only one side are dropped first. Keys must be scalars; with no keys, all rows form one group.

    If the left side is small and the right scans many files, the left is broadcast and the right
    is processed batch by batch without a shuffle. A left side of up to ``shared_bytes`` is also
    broadcast if it would otherwise be replicated to several blocks. In broadcast mode, each task
    passes the results of all its batches through ``combine`` for optional map-side aggregation.
    """

    def __init__(
        self,
        left: BlockedInput,
        right: BlockedInput,
        keys: Sequence[str] = (),
        shared_bytes: int = -1,
        combine: Combiner = iter,
    ):
        self._left = left
        self._right = right
        self._keys = list(keys)
        self._combine = combine
        left_stats_exprs = (
            f"{row_size_expr(left.rows)} AS _bytes",
            f"{left.flags} AS _flags",
        )
        row_stats = left.rows.selectExpr(*keys, *left_stats_exprs).union(
            right.rows.selectExpr(*keys, "NULL", "0L")
        )
        grid = row_stats.groupBy(*keys).agg(
            F.expr(f"{left.block_count('count(_bytes)')} AS _lefts"),
            F.expr(f"{right.block_count('count_if(_bytes IS NULL)')} AS _rights"),
            F.expr("sum(_bytes) AS _bytes"),
            F.expr("bit_or(_flags) AS _flags"),
        )
        self._grid = measure(
            grid.where("_lefts > 0 AND _rights > 0"),
            _lefts="nvl(max(_lefts), 1)",
            _rights="nvl(max(_rights), 1)",
            _bytes="nvl(sum(_bytes), 0)",
            _flags="nvl(bit_or(_flags), 0)",
        )
        left_bytes = self._grid.metrics["_bytes"]
        max_right_blocks = self._grid.metrics["_rights"]
        self._in_place = right.split_by is not None and (
            (left_bytes <= shared_bytes and max_right_blocks > 1)
            or (
                left_bytes <= IN_PLACE_BYTES
                and count_input_files(right.rows) >= MANY_FILES
            )
        )

    @property
    def splits_right(self) -> bool:
        """Whether a left row may appear in several tiles, whose results must then be merged."""
        return self._in_place or self._grid.metrics["_rights"] > 1

    def apply(self, kernel: TileKernel, schema: StructType | str) -> DataFrame:
        """Run ``kernel(left_block, right_block)`` on each tile with rows on both sides."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        empty_table = to_arrow_schema(schema).empty_table()

        def process_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            if not (len(left) and len(right)):
                return empty_table
            result = kernel(left.combine_chunks(), right.combine_chunks())
            return result.select(empty_table.column_names).cast(empty_table.schema)

        if self._in_place:
            return self._apply_in_place(process_tile, schema)
        left_tiles = self._tiles(self._left, "_left", "_right")
        return left_tiles.cogroup(
            self._tiles(self._right, "_right", "_left")
        ).applyInArrow(process_tile, schema)

    def _apply_in_place(self, kernel: TileKernel, schema: StructType) -> DataFrame:
        keys = self._keys
        right_block_rows = self._right.block_rows
        combine = self._combine
        left, right = (
            side.complete(_with_block_counts(side.rows, self._grid, keys, "inner"))
            for side in (self._left, self._right)
        )
        left_block_rows = self._left.block_rows if self._left.split_by else None
        blocks_by_key = {}
        for key, block in _blocks(left.toArrow(), keys, left_block_rows):
            blocks_by_key.setdefault(key, []).append(block)
        left_broadcast = right.sparkSession.sparkContext.broadcast(blocks_by_key)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key, right_block in _blocks(
                    pa.Table.from_batches([batch]), keys, right_block_rows
                ):
                    for left_block in left_broadcast.value.get(key, ()):
                        yield from kernel(left_block, right_block).to_batches()

        return right.mapInArrow(
            lambda batches: combine(process_partition(batches)), schema
        )

    def _tiles(self, side: BlockedInput, block_column: str, other_block_column: str):
        """Group rows by tile, replicating them for each block of the other side.

        Derived columns are computed before replication. If no replication is needed, they are
        computed after repartitioning by tile, where the load is balanced.
        """
        rows = _with_block_counts(side.rows, self._grid, self._keys, "inner")
        tile_keys = [*self._keys, "_left", "_right"]
        input_columns = side.rows.columns
        derive_after_shuffle = (
            side.derived and self._grid.metrics[f"{other_block_column}s"] == 1
        )
        if side.derived and not derive_after_shuffle:
            rows = side.complete(rows, "_lefts", "_rights")
        rows = rows.selectExpr(
            # Re-alias to avoid ambiguous columns when both sides come from the same table.
            *(f"{column} AS {column}" for column in input_columns),
            *(["_flags"] if derive_after_shuffle else side.derived),
            f"{side.block(f'{block_column}s')} AS {block_column}",
            f"explode(sequence(0, {other_block_column}s - 1)) AS {other_block_column}",
        )
        if derive_after_shuffle:
            rows = side.complete(
                rows.repartition(*tile_keys), block_column, other_block_column
            )
        return rows.groupBy(tile_keys)


class SaltedTable:
    """One side of a many-to-many join, with its hot keys salted to mitigate skew.

    Adaptive query execution detects skew from input sizes, so it misses small inputs that fan out
    on a hot key. Each probe row is replicated once per salt value of its key, and each copy
    matches about ``PART_ROWS`` rows. Small tables are broadcast instead.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], split_by: str):
        table = measure(rows)
        self.rows = table.rows
        self._matches = table.for_join
        self._keys, self._hot = list(keys), None
        if not table.is_small:
            salt_count = F.expr(f"ceil(count(*) / {PART_ROWS}) AS _parts")
            hot_keys = measure(
                self.rows.groupBy(*keys).agg(salt_count).where("_parts > 1")
            )
            if not hot_keys.is_empty:
                self._hot = hot_keys.for_join
                self._matches = self._with_part(
                    self.rows, f"pmod(xxhash64({split_by}), _parts)"
                )

    def join(self, probes: DataFrame) -> DataFrame:
        """Inner join ``probes`` with this table on its join keys."""
        if self._hot is None:
            return probes.join(self._matches, self._keys)
        salted_probes = self._with_part(probes, "explode(sequence(0L, _parts - 1))")
        return salted_probes.join(self._matches, [*self._keys, "_part"]).drop("_part")

    def _with_part(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = rows.join(self._hot, self._keys, "left").fillna(
            {"_parts": 1}
        )
        return with_salt_counts.selectExpr("* EXCEPT (_parts)", f"{salt_expr} AS _part")


def combine_blocks(
    source: BlockedInput,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Partially aggregate rows a few blocks at a time; the caller must merge the results.

    A group that fits in one block is passed to the kernel whole. Larger groups are
    hash-partitioned across blocks.
    """
    block_counts = source.rows.groupBy(*keys).agg(
        F.expr(f"{source.block_count('count(*)')} AS _blocks")
    )
    large_groups = measure(
        block_counts.where("_blocks > 1"), _blocks="nvl(max(_blocks), 1)"
    )
    block_id_expr = (
        f"xxhash64({', '.join([*keys, source.block('nvl(_blocks, 1)')])}) AS _block"
    )
    blocked_rows = _with_block_counts(source.rows, large_groups, keys, "left")
    blocked_rows = blocked_rows.selectExpr(*source.rows.columns, block_id_expr)
    target_rows = source.block_rows

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count, current_block_id = [], 0, None
        for batch in batches:
            block_ids, starts = np.unique(batch["_block"].to_numpy(), return_index=True)
            for block_id, start, end in zip(
                block_ids, starts, [*starts[1:], len(batch)]
            ):
                if block_id != current_block_id and 2 * row_count >= target_rows:
                    yield from kernel(pa.Table.from_batches(buffer)).to_batches()
                    buffer, row_count = [], 0
                buffer.append(batch[start:end])
                row_count = row_count + end - start
                current_block_id = block_id
        if buffer:
            yield from kernel(pa.Table.from_batches(buffer)).to_batches()

    return (
        blocked_rows.repartition("_block")
        .sortWithinPartitions("_block")
        .mapInArrow(process_partition, schema)
    )


def sum_vectors(rows: DataFrame, column: str, combine_first: bool = False) -> DataFrame:
    """Sum the equal-length arrays in ``column`` element-wise, grouped by all other columns.

    Spark has no such aggregate and one sum per element is slow, so sorted rows are streamed
    through NumPy in batches. Unless the rows are already partial sums, set ``combine_first`` to
    pre-aggregate large groups before the shuffle.
    """
    keys = [name for name in rows.columns if name != column]

    def sum_sorted_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*carryover, batch])
            key_codes = [
                pc.dictionary_encode(batch[key], "encode").indices for key in keys
            ]
            starts = np.flatnonzero(np.diff(key_codes, prepend=-1).any(axis=0))
            sums = to_lists(np.add.reduceat(to_matrix(batch[column]), starts))
            totals = [
                sums if c == column else batch[c].take(starts)
                for c in batch.schema.names
            ]
            totals = pa.RecordBatch.from_arrays(totals, schema=batch.schema)
            yield totals[:-1]
            carryover = [totals[-1:]]
        yield from carryover

    if combine_first:
        rows = rows.sortWithinPartitions(*keys).mapInArrow(
            sum_sorted_groups, rows.schema
        )
    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(sum_sorted_groups, rows.schema)
    )


def _with_block_counts(
    rows: DataFrame, counts: Measured, keys: Sequence[str], how: str
) -> DataFrame:
    """Join each group's block counts, or add the observed metrics as literals if ungrouped."""
    if not keys:
        return rows.withColumns(
            {name: lit(count) for name, count in counts.metrics.items()}
        )
    pruned_rows = counts.prune(rows, *keys) if how == "inner" else rows
    return pruned_rows.join(counts.for_join, list(keys), how)


def _blocks(
    table: pa.Table, keys: list[str], most: int | None
) -> Iterator[tuple[tuple, pa.Table]]:
    """Yield ``(key, block)`` pairs for each group, with up to ``most`` rows per block if set."""
    table, row_indices = table.combine_chunks(), np.arange(len(table))
    groups = [{"_row_list": row_indices}] if len(table) else []
    if keys:
        indexed_keys = table.select(keys).append_column("_row", pa.array(row_indices))
        indices_by_key = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "list")]
        )
        groups = indices_by_key.to_pylist()
    for group in groups:
        group_indices = group["_row_list"]
        block_size = most or len(table)
        for start in range(0, len(group_indices), block_size):
            block_indices = group_indices[start : start + block_size]
            block = (
                table if len(block_indices) == len(table) else table.take(block_indices)
            )
            yield tuple(group[key] for key in keys), block
