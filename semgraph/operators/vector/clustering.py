"""Spherical k-means per namespace: ``n`` non-zero vectors go into about ``sqrt(n)`` cells.

A cell's centroid is the mean direction of its members. The initial centroids are the distinct
vectors with the lowest sampling hashes (``draw``), and each namespace converges independently.

A namespace that fits in one block is clustered within a single task. Larger ones are spilled once,
and each iteration scans them against their centroids to compute partial sums per cell. Both paths
produce the same cells, regardless of the other namespaces. The largest namespaces, which have too
many centroids to compare at once, are handled by ``regions``.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from semgraph.functions.kmeans import (
    CONVERGENCE_THRESHOLD,
    nearest_centroids,
    kmeans,
    estimate_probe_counts,
    required_sample_size,
)
from semgraph.functions.matrices import (
    UnitRows,
    batch_slices,
    row_dots,
    sum_by_label,
    to_lists,
    to_matrix,
    round_scores,
    normalize_rows,
)
from semgraph.functions.vectors import is_nonzero, norm
from semgraph.model import MAX_K, VECTOR_KEY
from semgraph.operators.blocks import Combiner, BlockedInput, Tiling, sum_vectors
from semgraph.operators.keyed import (
    first_row_per_key,
    join_facts,
    with_running_aggregate,
    top_n_per_key,
)
from semgraph.operators.vector.knn import nearest
from semgraph.operators.vector.search import build_self_queries
from semgraph.runtime import (
    prepare_skew_join_side,
    materialize,
    measure,
    spill,
    repartition_small_scan,
)

BLOCK_ROWS = 16384
# Consecutive cells are grouped into pages of about this many vectors. Queries are routed by page.
PAGE_ROWS = 7000
# Centroids up to this measured size are broadcast instead of shuffled.
CENTRE_BYTES = 32 << 20
DEFAULT_RECALL = 0.97

CELL_KEY = ["db_id", "cell"]
PAGE_KEY = ["db_id", "page"]
CELL_COLUMNS = [*CELL_KEY, "page", "size", "centre", "probes"]
_SAMPLING_HASH_EXPR = "xxhash64(embedding) AS draw"


class Clustering(NamedTuple):
    """The cells, and the vectors with their ``cell``, ``page`` and ``distance`` to the centroid.

    Each cell stores a copy of its namespace's ``probes``: see ``kmeans.estimate_probe_counts``.
    """

    cells: DataFrame
    members: DataFrame
    regions: DataFrame | None = None


def assign_to_cells(
    vectors: DataFrame, cells: DataFrame, chooser: str = "centre"
) -> DataFrame:
    """Assign each vector to the nearest centroid in column ``chooser``, if its namespace has cells."""

    def assign_block(block: pa.Table, namespace_cells: pa.Table) -> pa.Table:
        namespace_cells = namespace_cells.sort_by("cell")
        unit_vectors = _to_unit_rows(block)
        return _append_cell_columns(
            block,
            unit_vectors,
            nearest_centroids(unit_vectors, to_matrix(namespace_cells[chooser])),
            namespace_cells,
        )

    return apply_with_cells(
        BlockedInput(vectors, "vector_id", BLOCK_ROWS),
        cells,
        assign_block,
        _build_member_schema(vectors),
    )


def with_distances(
    vectors: DataFrame, labels: DataFrame, cells: DataFrame
) -> DataFrame:
    """Join ``cell`` and ``page`` from ``labels`` and compute centroid distances page by page."""

    def add_distances(page_cells: pa.Table, block: pa.Table) -> pa.Table:
        cell_indices = pc.index_in(
            block["cell"], page_cells["cell"].combine_chunks()
        ).to_numpy()
        return _append_cell_columns(
            block.drop_columns(["cell", "page"]),
            _to_unit_rows(block),
            cell_indices,
            page_cells,
        )

    labelled = vectors.join(labels.select(*VECTOR_KEY, "cell", "page"), VECTOR_KEY)
    blocks = BlockedInput(labelled, "vector_id", BLOCK_ROWS)
    return Tiling(BlockedInput(cells), blocks, PAGE_KEY).apply(
        add_distances, _build_member_schema(vectors)
    )


def apply_with_cells(
    blocks: BlockedInput,
    cells: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    combine: Combiner = iter,
) -> DataFrame:
    """Apply ``kernel(block, namespace_cells)`` to each block.

    If a namespace has several blocks, the cells are broadcast to avoid shuffling the blocks.
    """
    tiling = Tiling(
        BlockedInput(cells),
        blocks,
        ["db_id"],
        shared_bytes=CENTRE_BYTES,
        combine=combine,
    )
    return tiling.apply(
        lambda namespace_cells, block: kernel(block, namespace_cells), schema
    )


def _to_unit_rows(block: pa.Table) -> UnitRows:
    return UnitRows.of(block["embedding"])


def _build_member_schema(vectors: DataFrame) -> StructType:
    return StructType(
        [*vectors.schema, *StructType.fromDDL("cell int, page int, distance double")]
    )


def _append_cell_columns(
    block: pa.Table, unit_vectors: UnitRows, labels: np.ndarray, cells: pa.Table
) -> pa.Table:
    is_zero = ~unit_vectors.nonzero
    centroids = UnitRows.of(cells["centre"])
    distances = np.empty(len(block))
    cell_indices = pa.array(labels, mask=is_zero)
    for batch_slice in batch_slices(len(block)):
        distances[batch_slice] = round_scores(
            1 - row_dots(unit_vectors[batch_slice], centroids[labels[batch_slice]])
        )
    return (
        block.append_column("cell", cells["cell"].take(cell_indices))
        .append_column("page", cells["page"].take(cell_indices))
        .append_column("distance", pa.array(distances, mask=is_zero))
    )


def cluster_in_blocks(vectors: DataFrame, recall: float) -> Clustering:
    """Cluster each namespace within a single task.

    Cell-level columns are stored on each cell's first member, so one pass yields cells and members.
    """

    def cluster_namespace(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _iter_batches_by_cell(
            _cluster_block(pa.Table.from_batches(batches).combine_chunks(), recall)
        )

    cell_fields = StructType.fromDDL(
        "size bigint, centre array<float>, probes array<int>"
    )
    schema = StructType([*_build_member_schema(vectors), *cell_fields])
    clustered = (
        vectors.selectExpr("*", _SAMPLING_HASH_EXPR)
        .groupBy("db_id")
        .applyInArrow(cluster_namespace, schema)
    )
    clustered = materialize(clustered)
    cells = clustered.where("size IS NOT NULL").selectExpr(*CELL_COLUMNS)
    return Clustering(cells, clustered.drop(*cell_fields.names))


def _cluster_block(block: pa.Table, recall: float) -> pa.Table:
    unit_vectors = _to_unit_rows(block)
    id_order = pc.sort_indices(block["vector_id"]).to_numpy()
    nonzero_indices = id_order[unit_vectors.nonzero[id_order]]
    labels = np.zeros(len(block), np.int64)
    centroids = unit_vectors[:1]
    probes = np.ones(1, np.int32)
    if len(nonzero_indices):
        distinct_indices = np.unique(
            block["draw"].to_numpy()[nonzero_indices], return_index=True
        )[1]
        labels[nonzero_indices], centroids, probes = _fit_cells(
            unit_vectors.take(nonzero_indices), distinct_indices, recall
        )
    cell_ids = np.arange(len(centroids), dtype=np.int32)
    page_ids = cell_ids // max(PAGE_ROWS // len(centroids), 1)
    cells = pa.table(
        {"cell": cell_ids, "page": page_ids, "centre": to_lists(centroids)}
    )
    null_mask = np.ones(len(block), bool)
    null_mask[
        nonzero_indices[np.unique(labels[nonzero_indices], return_index=True)[1]]
    ] = False
    first_member_labels = pa.array(labels, mask=null_mask)
    return (
        _append_cell_columns(block.drop_columns("draw"), unit_vectors, labels, cells)
        .append_column(
            "size",
            pa.array(np.bincount(labels[nonzero_indices], minlength=1)).take(
                first_member_labels
            ),
        )
        .append_column(
            "centre", to_lists(centroids.astype(np.float32)).take(first_member_labels)
        )
        .append_column(
            "probes",
            to_lists(np.tile(probes, (len(centroids), 1))).take(first_member_labels),
        )
    )


def _iter_batches_by_cell(members: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield the members in cell order, in small batches to avoid a full sorted copy."""
    order = pc.sort_indices(
        members, [("cell", "ascending"), ("vector_id", "ascending")]
    )
    for batch_slice in batch_slices(len(order)):
        yield from members.take(order[batch_slice]).to_batches()


def _fit_cells(
    unit_vectors: UnitRows, distinct_indices: np.ndarray, recall: float
) -> tuple[np.ndarray, ...]:
    """Return the labels, centroids and probe counts for vectors sorted by id.

    ``distinct_indices`` lists the distinct vectors in sampling hash order.
    """
    labels, centroids = kmeans(
        unit_vectors,
        unit_vectors[distinct_indices[: math.ceil(math.sqrt(len(unit_vectors)))]],
    )
    sample_indices = distinct_indices[: required_sample_size(recall)]
    hits = np.empty((len(sample_indices), min(MAX_K, len(unit_vectors) - 1)), np.int64)
    for batch_slice in batch_slices(len(sample_indices), len(unit_vectors)):
        for query_index, similarities, query_hits in zip(
            sample_indices[batch_slice],
            unit_vectors.dots(unit_vectors[sample_indices[batch_slice]]),
            hits[batch_slice],
        ):
            scores = round_scores(1 - similarities)
            scores[query_index] = np.inf
            query_hits[:] = np.argsort(scores, kind="stable")[: len(query_hits)]
    return (
        labels,
        centroids,
        estimate_probe_counts(
            unit_vectors[sample_indices], labels[hits], centroids, recall
        ),
    )


def cluster_across_blocks(vectors: DataFrame, recall: float) -> Clustering:
    """Run distributed k-means, scanning each block against its namespace's centroids per iteration."""
    nonzero_vectors, zero_vectors = split_zero_vectors(vectors)
    embeddings = nonzero_vectors.selectExpr(*VECTOR_KEY, "embedding")
    cell_id = expr("row_number() OVER (PARTITION BY db_id ORDER BY cell) - 1")
    cells = materialize(
        _run_kmeans(embeddings)
        .withColumn("cell", cell_id)
        .selectExpr("*", cell_page_expr("cell"))
    )
    assigned_vectors = materialize(
        assign_to_cells(nonzero_vectors, cells, chooser="previous")
    )
    return finalize_clustering(
        cells.join(_calibrate_probes(assigned_vectors, cells, recall), "db_id"),
        assigned_vectors,
        zero_vectors,
    )


def split_zero_vectors(vectors: DataFrame) -> list[DataFrame]:
    """Spill the vectors once and split them into non-zero and zero vectors."""
    vectors = spill(
        repartition_small_scan(vectors, "vector_id").withColumn(
            "usable", is_nonzero("embedding")
        )
    )
    return [
        vectors.where(predicate).drop("usable")
        for predicate in ("usable", "NOT usable")
    ]


def cell_page_expr(cell: str) -> str:
    """Build the SQL expression that derives ``page`` from the cell id in a table of cells."""
    return f"int({cell} DIV greatest({PAGE_ROWS} DIV count(*) OVER (PARTITION BY db_id), 1)) page"


def finalize_clustering(
    cells: DataFrame, assigned_vectors: DataFrame, zero_vectors: DataFrame
) -> Clustering:
    """Normalize the centroids to unit length and sort all members by cell."""
    normalize_expr = (
        "transform(centre, x -> float(nvl(try_divide(x, length), 0))) AS centre"
    )
    cells = cells.withColumn("length", norm("centre")).selectExpr(
        "* EXCEPT (centre)", normalize_expr
    )
    # Sorting the files by cell lets small query batches skip the pages they do not need.
    members = (
        assigned_vectors.unionByName(zero_vectors, allowMissingColumns=True)
        .repartitionByRange(*CELL_KEY, "vector_id")
        .sortWithinPartitions(*CELL_KEY)
    )
    return Clustering(materialize(cells.select(CELL_COLUMNS)), members)


def _run_kmeans(vectors: DataFrame) -> DataFrame:
    """Return the converged cells, each with the ``previous`` centroid used to assign its members."""
    cells, converged_cells = spill(seeds(vectors)), []
    while True:
        totals = _compute_cell_totals(vectors, cells)
        is_converged = expr(
            f"sum(settled) / sum(size) >= {CONVERGENCE_THRESHOLD}D AS done"
        )
        convergence = measure(totals.groupBy("db_id").agg(is_converged), "NOT done")
        unconverged = convergence.where("NOT done")
        updated_cells = totals.join(
            cells.selectExpr(*CELL_KEY, "centre AS previous"), CELL_KEY
        )
        if "previous" in cells.columns and unconverged.size < convergence.size:
            converged_cells.append(
                cells.join(unconverged.for_join, "db_id", "left_anti")
            )
        if unconverged.is_empty:
            return reduce(DataFrame.unionByName, converged_cells or [updated_cells])
        cells = spill(updated_cells.join(unconverged.for_join, "db_id", "left_semi"))


def seeds(vectors: DataFrame) -> DataFrame:
    """Select the initial ``centre`` of each ``cell``, numbering cells in sampling hash order."""
    hashed = vectors.selectExpr("*", _SAMPLING_HASH_EXPR)
    cell_counts = vectors.groupBy("db_id").agg(expr("ceil(sqrt(count(*))) AS cells"))
    window_kwargs = {"keys": ["db_id"], "order": ["draw"], "slices": ["draw >> 52"]}
    ranked_hashes = with_running_aggregate(
        hashed.select("db_id", "draw").distinct(), "cell", "sum", "1", **window_kwargs
    )
    seed_hashes = join_facts(
        ranked_hashes, cell_counts, ["db_id"], spread_by="draw"
    ).where("cell < cells")
    seed_vectors = join_facts(
        hashed, seed_hashes, ["db_id", "draw"], spread_by="vector_id"
    )
    return first_row_per_key(seed_vectors, CELL_KEY, "vector_id").selectExpr(
        "db_id", "int(cell) AS cell", "CAST(embedding AS array<double>) AS centre"
    )


def _calibrate_probes(members: DataFrame, cells: DataFrame, recall: float) -> DataFrame:
    """Estimate ``probes`` for large namespaces from exact searches on sampled queries."""

    def calibrate(queries: pa.Table, namespace_cells: pa.Table) -> pa.Table:
        hit_cells = np.array(queries["hit_cells"].to_pylist(), np.int64)
        centroids = to_matrix(namespace_cells.sort_by("cell")["centre"])
        probe_counts = estimate_probe_counts(
            _to_unit_rows(queries)[:], hit_cells, centroids, recall
        )
        return pa.table({"db_id": queries["db_id"][:1], "probes": [probe_counts]})

    sample_hits = materialize(sample_trial_hits(members, recall))
    cell_centroids = cells.select(*CELL_KEY, "centre")
    return apply_with_cells(
        BlockedInput(sample_hits),
        cell_centroids,
        calibrate,
        "db_id string, probes array<int>",
    )


def sample_trial_hits(members: DataFrame, recall: float) -> DataFrame:
    """Sample enough members to estimate recall, adding the ``hit_cells`` of their exact searches."""
    hashed = members.selectExpr(*VECTOR_KEY, _SAMPLING_HASH_EXPR)
    deduplicated = hashed.groupBy("db_id", "draw").agg(
        expr("min(vector_id) AS vector_id")
    )
    sample_keys = top_n_per_key(
        deduplicated, ["db_id"], "draw", required_sample_size(recall)
    ).select(VECTOR_KEY)
    embeddings = members.select(*VECTOR_KEY, "embedding")
    samples = materialize(
        embeddings.join(prepare_skew_join_side(sample_keys), VECTOR_KEY)
    )
    hits = (
        nearest(
            build_self_queries(samples, MAX_K),
            members,
            by=["exclude_id", "db_id"],
            keep=["cell"],
        )
        .groupBy(expr("exclude_id AS vector_id"), "db_id")
        .agg(expr("sort_array(collect_list(struct(rank, cell))).cell AS found"))
    )
    return samples.join(hits, VECTOR_KEY, "left").selectExpr(
        "*", "nvl(found, array()) hit_cells"
    )


def _compute_cell_totals(vectors: DataFrame, cells: DataFrame) -> DataFrame:
    """Run one iteration, returning each cell's vector sum, size and count of unchanged members.

    Partial sums are combined within the same task. A second Python step would double the workers
    on every executor, and they would all stay alive and be reused in turn by later stages.
    """
    schema = "db_id string, cell int, sums array<double>"
    partial_sums = apply_with_cells(
        BlockedInput(vectors, "vector_id", BLOCK_ROWS),
        cells,
        _compute_block_sums,
        schema,
        _merge_partial_sums,
    )
    return materialize(
        sum_vectors(partial_sums, "sums").selectExpr(
            *CELL_KEY,
            "bigint(sums[0]) AS size",
            "sums[1] AS settled",
            "slice(sums, 3, size(sums)) AS centre",
        )
    )


def _compute_block_sums(block: pa.Table, cells: pa.Table) -> pa.Table:
    cells = cells.sort_by("cell")
    unit_vectors = _to_unit_rows(block)
    labels = nearest_centroids(unit_vectors, to_matrix(cells["centre"]))
    is_unchanged = np.zeros(len(block))
    if "previous" in cells.column_names:
        is_unchanged = labels == nearest_centroids(
            unit_vectors, to_matrix(cells["previous"])
        )
    cell_indices, counts = sum_by_label(
        np.column_stack([np.ones(len(block)), is_unchanged]), labels
    )
    sums = np.hstack([counts, sum_by_label(unit_vectors, labels)[1]])
    return (
        cells.select(CELL_KEY).take(cell_indices).append_column("sums", to_lists(sums))
    )


def _merge_partial_sums(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the partial ``sums`` into one row per cell.

    The cells were broadcast, so their size is bounded by ``CENTRE_BYTES``.
    """
    totals = {}
    for batch in parts:
        cell_keys = zip(*(batch[key].to_pylist() for key in CELL_KEY))
        for cell_key, sums in zip(cell_keys, to_matrix(batch["sums"])):
            totals[cell_key] = totals.get(cell_key, 0) + sums
    if totals:
        columns = [*map(list, zip(*totals)), to_lists(np.stack([*totals.values()]))]
        yield pa.record_batch(columns, schema=batch.schema)
