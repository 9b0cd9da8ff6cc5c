"""Approximate nearest neighbor search with an inverted file (IVF) index of cells and members.

The index is stored as two regular tables. A query is compared with the centroids of its namespace,
then only with the members of the nearest cells. The number of probes needed to reach the target
recall is calibrated per namespace at build time. Queries return ``k`` hits whenever enough vectors
qualify, and both filters and scores are exact. The largest namespaces use a third table to route
queries to centroids: see ``regions``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from semgraph.functions.kmeans import OVERSAMPLING
from semgraph.functions.matrices import ROW_BATCH_SIZE, to_matrix, normalize_rows
from semgraph.model import DEFAULT_K, MAX_K, VECTOR_KEY
from semgraph.operators.blocks import BlockedInput
from semgraph.operators.keyed import split_by_keys, top_n_per_key
from semgraph.operators.vector import clustering, regions
from semgraph.operators.vector.changes import compute_final_rows
from semgraph.operators.vector.clustering import (
    CELL_KEY,
    DEFAULT_RECALL,
    PAGE_KEY,
    Clustering,
    assign_to_cells,
    apply_with_cells,
)
from semgraph.operators.vector.filters import FILTER_KEY, find_matching_vectors
from semgraph.operators.vector.knn import candidates, nearest
from semgraph.operators.vector.search import build_anchor_queries, build_self_queries
from semgraph.runtime import (
    Measured,
    run_concurrently,
    prepare_skew_join_side,
    materialize,
    measure,
)
from semgraph.sources.versions import REMOVED_COLUMN, Merge, VersionedFolder

QUERY_BLOCK_ROWS = 2048
# Cells larger than this multiple of the balanced cell size are checked for duplicate embeddings.
MAX_CELL_SKEW = 8


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index over any number of namespaces."""

    cells: DataFrame
    members: DataFrame
    regions: DataFrame | None = None

    @classmethod
    def build(cls, vectors: DataFrame, recall: float = DEFAULT_RECALL) -> "VectorIndex":
        """Train an index for the target ``recall`` without saving it."""
        return cls(*_cluster_namespaces(vectors.drop("payload"), recall))

    @classmethod
    def open(cls, folder: VersionedFolder) -> "VectorIndex":
        has_regions = folder.has("regions") and not folder.read("regions").isEmpty()
        region_table = folder.read("regions") if has_regions else None
        return cls(folder.read("cells"), folder.read("members"), region_table)

    @classmethod
    def rebuild(
        cls, folder: VersionedFolder, vectors: DataFrame, recall: float = DEFAULT_RECALL
    ) -> "VectorIndex":
        """Train and save an index, replacing any existing index in the folder."""
        tables = vars(cls.build(vectors, recall))
        truncated = (
            {"regions": folder.read("regions").limit(0)}
            if folder.has("regions")
            else {}
        )
        folder.commit(
            truncated
            | {name: rows for name, rows in tables.items() if rows is not None}
        )
        return cls.open(folder)

    @classmethod
    def open_or_build(
        cls, folder: VersionedFolder, vectors: DataFrame
    ) -> "VectorIndex":
        return cls.open(folder) if folder.has("cells") else cls.rebuild(folder, vectors)

    @classmethod
    def fold(cls, folder: VersionedFolder, items: DataFrame) -> "VectorIndex":
        """Merge validated writes of any type into a saved index, writing only changed members.

        Existing centroids are not retrained; only namespaces with no centroids are clustered.
        Rebuild the index once a large share of the data has changed.
        """
        index = cls.open(folder)
        changed_keys = measure(items.select(VECTOR_KEY).distinct())
        unchanged, affected = split_by_keys(index.members, changed_keys, VECTOR_KEY)
        final_rows = compute_final_rows(
            affected.selectExpr("*", "string(NULL) AS payload"), items
        )
        upserts = materialize(
            final_rows.selectExpr(*VECTOR_KEY, "embedding", "metadata")
        )
        new_clusters = _cluster_namespaces(
            upserts.join(index.cells, "db_id", "left_anti")
        )
        deleted_keys = changed_keys.rows.join(upserts, VECTOR_KEY, "left_anti")
        tombstones = deleted_keys.selectExpr(*VECTOR_KEY, f"true AS {REMOVED_COLUMN}")
        changes = materialize(
            index._assign(upserts)
            .unionByName(new_clusters.members)
            .unionByName(tombstones, allowMissingColumns=True)
        )
        sizes = (
            unchanged.select(CELL_KEY)
            .union(changes.select(CELL_KEY))
            .groupBy(CELL_KEY)
            .count()
        )
        cells = (
            index.cells.unionByName(new_clusters.cells)
            .join(sizes, CELL_KEY, "left")
            .withColumn("size", expr("coalesce(count, 0)"))
            .drop("count")
        )
        tables = {"cells": cells, "members": Merge(changes, VECTOR_KEY)}
        if new_clusters.regions is not None:
            tables["regions"] = _union_non_null([index.regions, new_clusters.regions])
        folder.commit(tables)
        return cls.open(folder)

    def nearest(
        self,
        queries: DataFrame,
        *,
        by: Sequence[str] = ("request_id",),
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Run an approximate ``knn.nearest`` search, with the same inputs and outputs."""
        return nearest(*self._plan(queries, by), by=by, keep=keep, scope=PAGE_KEY)

    def nearest_by_id(
        self, requests: DataFrame, *, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Find approximate nearest neighbors of each request's ``source_id``, excluding itself."""
        return self.nearest(build_anchor_queries(requests, self.members), keep=keep)

    def candidates(self, queries: DataFrame, *, by: Sequence[str]) -> DataFrame:
        """Return each query's top ``k`` per probed page, leaving the final top-k to the caller."""
        return candidates(*self._plan(queries, by), by=by, scope=PAGE_KEY).rows

    def neighbor_table(self, k: int = DEFAULT_K) -> DataFrame:
        """Return the ``k`` nearest neighbors of every non-zero vector, excluding itself."""
        assigned = self.members.where("cell IS NOT NULL")
        queries = build_self_queries(assigned.select(*VECTOR_KEY, "embedding"), k)
        return self.nearest(queries, by=["db_id", "exclude_id"]).selectExpr(
            "db_id",
            "exclude_id AS vector_id",
            "rank",
            "vector_id AS neighbor_id",
            "score",
        )

    def describe(self, spaces: DataFrame) -> DataFrame:
        """Summarize index status, cell balance and mean distance to centroid per namespace."""
        cell_stats = self.members.groupBy(*CELL_KEY).agg(
            expr("count(*) AS size"), expr("sum(distance) AS distance")
        )
        rows = cell_stats.unionByName(spaces.select("db_id"), allowMissingColumns=True)
        return rows.groupBy("db_id").agg(
            expr("coalesce(sum(size), 0) AS vectors"),
            expr("count(cell) > 0 AS has_index"),
            expr("count(cell) AS cells"),
            expr("max(nvl2(cell, size, 0)) AS largest_cell"),
            expr("sum(distance) / sum(nvl2(cell, size, NULL)) AS mean_distance"),
        )

    def _by_routing(self, rows: DataFrame) -> list[DataFrame]:
        """Split rows by namespace into those without regions and those with regions."""
        routed_namespaces = prepare_skew_join_side(
            self.regions.select("db_id").distinct()
        )
        return [
            rows.join(routed_namespaces, "db_id", how)
            for how in ("left_anti", "left_semi")
        ]

    def _assign(self, vectors: DataFrame) -> DataFrame:
        if self.regions is None:
            return assign_to_cells(vectors, self.cells)
        flat, routed = self._by_routing(vectors)
        assigned = regions.assign_in_regions(routed, self.cells, self.regions)
        return assign_to_cells(flat, self.cells).unionByName(assigned)

    def _plan(
        self, queries: DataFrame, by: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the probe plan for the queries and the candidate members to score."""
        if "metadata_filter" in queries.columns:
            return self._visits(queries, by).rows, self.members
        probes, skewed_cells = run_concurrently(
            queries.sparkSession,
            partial(self._visits, queries, by),
            self._crowded_cells,
        )
        if skewed_cells.is_empty:
            return probes.rows, self.members
        # Clustering cannot split duplicate embeddings. They tie on score and ties are broken by
        # ascending id, so keep only the first max(k) + 1 (one extra, as a query may exclude one).
        skewed_members = self.members.join(skewed_cells.for_join, CELL_KEY, "left_semi")
        duplicate_key = [*CELL_KEY, "xxhash64(embedding)", "embedding"]
        pruned = top_n_per_key(
            skewed_members, duplicate_key, "vector_id", probes.metrics["largest_k"] + 1
        )
        other_members = self.members.join(skewed_cells.for_join, CELL_KEY, "left_anti")
        return probes.rows, other_members.unionByName(pruned.drop("rank"))

    def _visits(self, queries: DataFrame, by: Sequence[str]) -> Measured:
        """Return one row per query and probed ``page``, with the ``cells`` to probe in it."""
        if self.regions is None:
            probes = self._flat_visits(queries, by)
        else:
            flat, routed = self._by_routing(queries)
            matches = (
                self._filter_counts(routed)
                if "metadata_filter" in queries.columns
                else None
            )
            plan_routed = partial(
                regions.plan_visits, routed, self.cells, self.regions, matches
            )
            plan_flat = partial(self._flat_visits, flat, by)
            flat_probes, routed_probes = run_concurrently(
                queries.sparkSession, plan_flat, plan_routed
            )
            nest_exprs = (
                "* EXCEPT (page, cells)",
                "array(struct(page, cells)) AS visits",
            )
            probes = flat_probes.unionByName(routed_probes.selectExpr(*nest_exprs))
        # Materialize before exploding to avoid storing a copy of the query for every page.
        measured = measure(probes, largest_k="nvl(max(k), 0)")
        return replace(
            measured,
            rows=measured.rows.selectExpr("* EXCEPT (visits)", "inline(visits)"),
        )

    def _flat_visits(self, queries: DataFrame, by: Sequence[str]) -> DataFrame:
        probe_fields = StructType.fromDDL(
            "visits array<struct<page int, cells array<int>>>"
        )
        schema = StructType([*queries.schema, *probe_fields])
        if "metadata_filter" in queries.columns:
            queries = self._with_filter_counts(queries)
        blocks = BlockedInput(queries, ", ".join(by), QUERY_BLOCK_ROWS)
        return apply_with_cells(blocks, self.cells, _plan_cell_probes, schema)

    def _crowded_cells(self) -> Measured:
        balanced_size_expr = "sqrt(sum(size) OVER (PARTITION BY db_id)) AS even_size"
        sizes = self.cells.selectExpr(*CELL_KEY, "size", balanced_size_expr)
        return measure(
            sizes.where(f"size > greatest({MAX_K + 1}, {MAX_CELL_SKEW} * even_size)")
        )

    def _filter_counts(self, queries: DataFrame) -> DataFrame:
        matches = find_matching_vectors(
            queries, self.members.where("cell IS NOT NULL"), keep=["cell"]
        )
        return matches.groupBy(*FILTER_KEY, "cell").count()

    def _with_filter_counts(self, queries: DataFrame) -> DataFrame:
        """Add ``matches``: counts of members matching the filter, at most one entry per cell."""
        counts = (
            self._filter_counts(queries)
            .groupBy(*FILTER_KEY)
            .agg(expr("collect_list(struct(cell, count)) AS matches"))
        )
        with_counts = queries.join(prepare_skew_join_side(counts), FILTER_KEY, "left")
        return with_counts.where("metadata_filter IS NULL OR matches IS NOT NULL")


def measure_recall(exact: DataFrame, approximate: DataFrame) -> DataFrame:
    """Compute recall per request, counting approximate hits no farther than the last exact hit."""
    targets = exact.groupBy("request_id").agg(
        expr("int(count(*)) AS expected"), expr("max(score) AS cutoff")
    )
    return (
        targets.join(approximate.select("request_id", "score"), "request_id", "left")
        .groupBy("request_id", "expected", "cutoff")
        .agg(expr("int(count_if(score <= cutoff)) AS found"))
        .selectExpr("*", "found / expected AS recall")
    )


def _cluster_namespaces(
    vectors: DataFrame, recall: float = DEFAULT_RECALL
) -> Clustering:
    """Cluster each namespace into cells, choosing the strategy by its vector count."""
    max_flat_rows = regions.FLAT_CELLS**2
    strategies = {
        f"count <= {max_flat_rows}": clustering.cluster_across_blocks,
        f"count > {max_flat_rows}": regions.cluster_in_regions,
    }
    sizes = vectors.groupBy("db_id").count()
    large = measure(
        sizes.where(f"count > {min(clustering.BLOCK_ROWS, max_flat_rows)}"), *strategies
    )
    if large.is_empty:
        return clustering.cluster_in_blocks(vectors, recall)
    small = vectors.join(large.for_join, "db_id", "left_anti")
    jobs = [partial(clustering.cluster_in_blocks, small, recall)] + [
        partial(
            cluster_fn,
            vectors.join(large.where(condition).for_join, "db_id", "left_semi"),
            recall,
        )
        for condition, cluster_fn in strategies.items()
        if not large.where(condition).is_empty
    ]
    return Clustering(
        *map(_union_non_null, zip(*run_concurrently(vectors.sparkSession, *jobs)))
    )


def _union_non_null(tables: Sequence[DataFrame | None]) -> DataFrame | None:
    non_null = [table for table in tables if table is not None]
    return reduce(DataFrame.unionByName, non_null) if non_null else None


def _plan_cell_probes(queries: pa.Table, cells: pa.Table) -> pa.Table:
    cells = cells.sort_by("cell")
    centroids = normalize_rows(to_matrix(cells["centre"])).T
    batches = queries.to_batches(ROW_BATCH_SIZE)
    return pa.Table.from_batches(
        _group_probes_by_page(
            batch, cells, _select_probe_cells(batch, cells, centroids)
        )
        for batch in batches
    )


def _select_probe_cells(
    queries: pa.RecordBatch, cells: pa.Table, centroids: np.ndarray
) -> np.ndarray:
    """Return a query-by-cell mask of the nearest cells that contain candidates."""
    sizes = np.tile(cells["size"].to_numpy(), (len(queries), 1))
    total = max(sizes[0].sum(), 1)
    if "matches" in queries.schema.names:
        matches = queries["matches"]
        cell_ids, counts = (field.to_numpy() for field in matches.flatten().flatten())
        sizes[matches.is_valid().to_numpy(zero_copy_only=False)] = 0
        sizes[pc.list_parent_indices(matches).to_numpy(), cell_ids] = counts
    # Use k + 1 because the query's excluded anchor vector may be among the candidates.
    min_hits = queries["k"].to_numpy()[:, None] + 1.0
    # Scale by filter selectivity: a 10% match rate means searching 10x as many neighbors.
    depths = min_hits * total / np.maximum(sizes.sum(axis=1, keepdims=True), 1)
    curve = cells["probes"][0].as_py()
    num_probes = np.maximum(
        np.interp(np.log2(depths), range(len(curve)), curve), math.sqrt(len(cells))
    )
    order = np.argsort(
        -(to_matrix(queries["query_vector"]) @ centroids), axis=1, kind="stable"
    )
    sizes = np.take_along_axis(sizes, order, axis=1)
    sorted_mask = (np.arange(len(cells)) < num_probes) | (
        sizes.cumsum(axis=1) - sizes < OVERSAMPLING * min_hits
    )
    probe_mask = np.empty_like(sorted_mask)
    np.put_along_axis(probe_mask, order, sorted_mask & (sizes > 0), axis=1)
    return probe_mask


def _group_probes_by_page(
    queries: pa.RecordBatch, cells: pa.Table, probe_mask: np.ndarray
) -> pa.RecordBatch:
    rows, cell_ids = np.nonzero(probe_mask)
    pages = cells["page"].to_numpy()[cell_ids]
    starts = np.flatnonzero(np.diff(rows * len(cells) + pages, prepend=-1))
    page_offsets = np.append(starts, len(rows)).astype(np.int32)
    cell_lists = pa.ListArray.from_arrays(page_offsets, cell_ids.astype(np.int32))
    probes = pa.StructArray.from_arrays(
        [pa.array(pages[starts]), cell_lists], ["page", "cells"]
    )
    query_offsets = np.searchsorted(rows[starts], np.arange(len(queries) + 1)).astype(
        np.int32
    )
    return queries.append_column(
        "visits", pa.ListArray.from_arrays(query_offsets, probes)
    )
