"""Two-level routing for namespaces with too many centroids for a single task.

A coarse quantiser groups the centroids into *regions*. Each vector or query is compared with the
small set of coarse centroids, then only with the cell centroids of its nearest regions. The number
of regions to probe is calibrated on sample queries. Training, vector assignment and search all use
this routing, so no task ever loads all the centroids of such a namespace.

The regions table has ``db_id``, ``region``, ``centre``, ``cells`` and ``probes``, the namespace's
region-level probe counts: see ``kmeans.estimate_probe_counts``.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from semgraph.functions.kmeans import (
    OVERSAMPLING,
    CONVERGENCE_THRESHOLD,
    probe_curve,
    required_sample_size,
)
from semgraph.functions.matrices import (
    sum_by_label,
    to_lists,
    to_matrix,
    normalize_rows,
)
from semgraph.model import VECTOR_KEY
from semgraph.operators.blocks import BlockedInput, sum_vectors
from semgraph.operators.keyed import join_facts
from semgraph.operators.vector import clustering
from semgraph.operators.vector.clustering import CELL_KEY, Clustering
from semgraph.operators.vector.knn import candidates
from semgraph.runtime import prepare_skew_join_side, measure, spill

# Namespaces with more than FLAT_CELLS cells are split into regions of about REGION_CELLS cells.
FLAT_CELLS = 2048
REGION_CELLS = 512
COARSE_PASSES = 2
# Fraction of the allowed recall loss (1 - recall) allocated to skipping regions.
ROUTING_LOSS = 1 / 3

REGION_KEY = ["db_id", "region"]
_UNLIMITED = 1 << 30


def cluster_in_regions(vectors: DataFrame, recall: float) -> Clustering:
    """Run spherical k-means, comparing each vector with the cells of its nearest regions."""
    nonzero, zero = clustering.split_zero_vectors(vectors)
    embeddings = nonzero.select(*VECTOR_KEY, "embedding")
    seeds = spill(clustering.seeds(embeddings))
    coarse = _fit_coarse_quantiser(seeds, _routing_recall(recall))
    cells, labels = _run_regional_kmeans(
        spill(_with_nearest_regions(embeddings, coarse)), seeds, coarse
    )

    cell_id_expr = "int(row_number() OVER (PARTITION BY db_id ORDER BY region, cell) - 1) AS number"
    id_mapping = cells.selectExpr(*CELL_KEY, cell_id_expr).selectExpr(
        "*", clustering.cell_page_expr("number")
    )
    id_mapping = measure(id_mapping)

    def remap_cell_ids(rows: DataFrame, spread_by: str) -> DataFrame:
        joined = join_facts(rows, id_mapping, CELL_KEY, spread_by=spread_by)
        return joined.drop("cell").withColumnRenamed("number", "cell")

    cells = spill(remap_cell_ids(cells, "cell"))
    assigned = spill(
        clustering.with_distances(nonzero, remap_cell_ids(labels, "vector_id"), cells)
    )
    probes = prepare_skew_join_side(_calibrate_probes(assigned, cells, coarse, recall))
    regions = (
        cells.groupBy(REGION_KEY)
        .agg(expr("sort_array(collect_list(cell)) AS cells"))
        .join(coarse, REGION_KEY)
        .join(probes, "db_id")
        .selectExpr(*REGION_KEY, "centre", "cells", "region_probes AS probes")
    )
    result = clustering.finalize_clustering(cells.join(probes, "db_id"), assigned, zero)
    return result._replace(regions=spill(regions))


def assign_in_regions(
    vectors: DataFrame, cells: DataFrame, regions: DataFrame
) -> DataFrame:
    """Assign each vector of a namespace with regions to the nearest cell in its nearest regions."""
    nonzero, zero = clustering.split_zero_vectors(vectors)
    coarse = regions.selectExpr("*", "probes[0] AS reach")
    routed = spill(
        _with_nearest_regions(nonzero.select(*VECTOR_KEY, "embedding"), coarse)
    )
    labels = spill(
        _find_nearest_cells(_visits(routed), _join_cell_regions(cells, regions), "page")
    )
    assigned = clustering.with_distances(
        nonzero, labels.select(*VECTOR_KEY, "cell", "page"), cells
    )
    return assigned.unionByName(zero, allowMissingColumns=True)


def plan_visits(
    queries: DataFrame, cells: DataFrame, regions: DataFrame, matches: DataFrame | None
) -> DataFrame:
    """Return one row per query and probed ``page``, with the ``cells`` to probe in it.

    ``matches`` holds the ``count`` of matching members per ``metadata_filter`` and ``cell``. Both
    regions and cells are probed nearest first, up to the calibrated probe count and then further
    until there are enough candidates for a full result.
    """
    null_filter_hash = "xxhash64(string(NULL)) AS _filter"
    filter_hash = (
        null_filter_hash if matches is None else "xxhash64(metadata_filter) AS _filter"
    )
    keyed_queries = spill(
        queries.selectExpr("*", "monotonically_increasing_id() AS _query", filter_hash)
    )
    region_cells = _join_cell_regions(cells, regions)
    sizes = cells.selectExpr(*CELL_KEY, null_filter_hash, "size")
    if matches is not None:
        sizes = sizes.union(matches.selectExpr(*CELL_KEY, filter_hash, "count"))
    cell_locations = region_cells.select(*CELL_KEY, "region", "page")
    sizes = measure(sizes.where("size > 0").join(cell_locations, CELL_KEY))
    curves = region_cells.groupBy("db_id").agg(
        expr("sum(size) total"), expr("first(probes) fine")
    )
    curves = curves.join(
        regions.groupBy("db_id").agg(expr("first(probes) coarse")), "db_id"
    )

    query_vectors = keyed_queries.selectExpr(
        "_query AS vector_id",
        "db_id",
        "query_vector AS embedding",
        "_filter",
        "k + 1 AS hits",
    )
    region_sizes = sizes.rows.groupBy(*REGION_KEY, "_filter").agg(
        expr("sum(size) AS size")
    )
    # Scale by filter selectivity: a 10% match rate means searching 10x as many neighbors.
    depth_expr = (
        "ceil(log2(hits * total / sum(size) OVER (PARTITION BY vector_id))) AS depth"
    )
    candidate_regions = (
        _with_nearest_regions(
            query_vectors, regions.withColumn("reach", lit(_UNLIMITED))
        )
        .selectExpr(
            "* EXCEPT (embedding, regions)", "posexplode(regions) AS (place, region)"
        )
        .join(prepare_skew_join_side(region_sizes), [*REGION_KEY, "_filter"])
        .join(prepare_skew_join_side(curves), "db_id")
        .selectExpr("*", depth_expr)
        .withColumn("probes", expr(_value_at_depth_expr("coarse")))
    )
    region_probes = _select_probes(candidate_regions, "place").selectExpr(
        "vector_id", "region", _value_at_depth_expr("fine")
    )
    region_probes = spill(region_probes.toDF("vector_id", "region", "probes")).join(
        query_vectors, "vector_id"
    )
    scored = _score_region_cells(
        region_probes, region_cells, _UNLIMITED, ["_filter", "hits", "probes"]
    )
    pages = (
        _select_probes(
            scored.join(sizes.for_join, [*CELL_KEY, "_filter"]), "score, cell"
        )
        .groupBy(expr("vector_id AS _query"), "page")
        .agg(expr("collect_list(cell) AS cells"))
    )
    return keyed_queries.join(pages, "_query").select(*queries.columns, "page", "cells")


def _value_at_depth_expr(curve: str) -> str:
    return f"{curve}[int(least(depth, size({curve}) - 1))]"


def _select_probes(options: DataFrame, order_by: str) -> DataFrame:
    """Select each query's nearest ``probes`` options, plus more until their ``size`` suffices."""
    window = f"OVER (PARTITION BY vector_id ORDER BY {order_by})"
    below_target = f"sum(size) {window} - size < {OVERSAMPLING} * hits"
    return options.selectExpr(
        "*", f"row_number() {window} <= probes OR {below_target} due"
    ).where("due")


def _routing_recall(recall: float) -> float:
    return 1 - ROUTING_LOSS * (1 - recall)


def _join_cell_regions(cells: DataFrame, regions: DataFrame) -> DataFrame:
    return cells.join(
        regions.selectExpr(*REGION_KEY, "explode(cells) AS cell"), CELL_KEY
    )


def _cells_as_vectors(cells: DataFrame) -> DataFrame:
    return cells.withColumnsRenamed({"cell": "vector_id", "centre": "embedding"})


def _with_nearest_regions(
    vectors: DataFrame, coarse: DataFrame, block_rows: int = 0
) -> DataFrame:
    """Add a ``regions`` column, sorted nearest first and limited to the namespace's ``reach``."""

    def route_block(block: pa.Table, region_table: pa.Table) -> pa.Table:
        region_table = region_table.sort_by("region")
        unit_vectors, centroids = (
            normalize_rows(to_matrix(c))
            for c in (block["embedding"], region_table["centre"])
        )
        order = np.argsort(
            -(unit_vectors @ centroids.T).round(10), axis=1, kind="stable"
        )
        nearest = region_table["region"].to_numpy()[
            order[:, : region_table["reach"][0].as_py()]
        ]
        return block.append_column("regions", to_lists(nearest))

    blocks = BlockedInput(vectors, "vector_id", block_rows or clustering.BLOCK_ROWS)
    schema = StructType([*vectors.schema, *StructType.fromDDL("regions array<int>")])
    region_centroids = coarse.select(*REGION_KEY, "centre", "reach")
    return clustering.apply_with_cells(blocks, region_centroids, route_block, schema)


def _locate(cells: DataFrame, coarse: DataFrame) -> DataFrame:
    """Add the nearest ``region`` for each cell centroid."""
    routed = _with_nearest_regions(
        _cells_as_vectors(cells), coarse.withColumn("reach", lit(1)), REGION_CELLS
    )
    routed = routed.withColumnsRenamed({"vector_id": "cell", "embedding": "centre"})
    return routed.selectExpr(*cells.columns, "regions[0] AS region")


def _visits(routed: DataFrame) -> DataFrame:
    return routed.selectExpr("*", "explode(regions) AS region")


def _score_region_cells(
    probes: DataFrame, cells: DataFrame, k: int, keep: Sequence[str]
) -> DataFrame:
    """Return each vector's ``score`` for at least the ``k`` nearest cells in its ``region``."""
    queries = probes.withColumnsRenamed(
        {"vector_id": "visitor", "embedding": "query_vector"}
    )
    scored = candidates(
        queries.withColumn("k", lit(k)),
        _cells_as_vectors(cells),
        by=["visitor", "db_id"],
        keep=keep,
        scope=REGION_KEY,
    )
    return scored.rows.withColumnsRenamed({"vector_id": "cell", "visitor": "vector_id"})


def _find_nearest_cells(probes: DataFrame, cells: DataFrame, *keep: str) -> DataFrame:
    """Find each vector's nearest ``cell`` across all of its probed regions."""
    nearest_expr = expr(f"min(struct(score, cell, {', '.join(keep)})) AS best")
    nearest_cells = (
        _score_region_cells(probes, cells, 1, keep)
        .groupBy(VECTOR_KEY)
        .agg(nearest_expr)
    )
    return nearest_cells.select(*VECTOR_KEY, "best.*").drop("score")


def _aggregate_by_label(vectors: DataFrame, label: str) -> DataFrame:
    """Compute the vector count (``size``) and sum of unit vectors (``centre``) per ``label``."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            namespace_codes = (
                batch["db_id"].dictionary_encode().indices.to_numpy().astype(np.int64)
            )
            group_ids = namespace_codes << 32 | batch[label].to_numpy()
            unit_vectors = normalize_rows(to_matrix(batch["embedding"]))
            _, sums = sum_by_label(
                np.column_stack([np.ones(len(batch)), unit_vectors]), group_ids
            )
            keys = batch.select(["db_id", label]).take(
                np.unique(group_ids, return_index=True)[1]
            )
            yield keys.append_column("sums", to_lists(sums))

    rows = vectors.select("db_id", label, "embedding").sortWithinPartitions(
        label, "db_id"
    )
    partial_sums = rows.mapInArrow(
        sum_batches, f"db_id string, {label} int, sums array<double>"
    )
    output_exprs = "bigint(sums[0]) AS size", "slice(sums, 2, size(sums)) AS centre"
    return spill(
        sum_vectors(partial_sums, "sums").selectExpr("db_id", label, *output_exprs)
    )


def _fit_coarse_quantiser(seeds: DataFrame, recall: float) -> DataFrame:
    """Cluster the seeds into regions and calibrate ``reach``.

    ``reach`` is the number of regions to probe to find a vector's nearest seed at the target
    ``recall``. Seed ids are assigned randomly, so the lowest ids serve as the calibration sample.
    """
    region_seeds = seeds.where(f"cell % {REGION_CELLS} = 0")
    coarse = region_seeds.selectExpr(
        "db_id", f"int(cell DIV {REGION_CELLS}) AS region", "centre"
    )
    for _ in range(COARSE_PASSES):
        coarse = _aggregate_by_label(
            _cells_as_vectors(_locate(seeds, coarse)), "region"
        ).drop("size")
    assigned_seeds = spill(_locate(seeds, coarse))
    coarse = spill(coarse.join(assigned_seeds, REGION_KEY, "left_semi"))
    samples = _cells_as_vectors(seeds.where(f"cell < {required_sample_size(recall)}"))
    samples = spill(
        _with_nearest_regions(
            samples, coarse.withColumn("reach", lit(_UNLIMITED)), REGION_CELLS
        )
    )
    probes = _visits(samples).withColumn("exclude_id", col("vector_id"))
    reach_expr = expr(
        f"int(ceil(percentile(array_position(regions, region), {recall}))) AS reach"
    )
    probe_counts = (
        _find_nearest_cells(probes, assigned_seeds, "region", "regions")
        .groupBy("db_id")
        .agg(reach_expr)
    )
    return spill(coarse.join(probe_counts, "db_id", "left").fillna({"reach": 1}))


def _run_regional_kmeans(
    vectors: DataFrame, seeds: DataFrame, coarse: DataFrame
) -> list[DataFrame]:
    """Return the converged cells and the exact ``cell`` assignments their centroids came from.

    Centroids can move between regions. Each vector also probes the region of its current cell, so
    no iteration makes its assignment worse, which guarantees convergence.
    """
    cells, labels, results = seeds.selectExpr("*", "0L AS size"), None, []
    while True:
        cells, probes = spill(_locate(cells, coarse)), _visits(vectors)
        if labels is None:
            labels = spill(_find_nearest_cells(probes, cells, "regions"))
        else:
            current_regions = cells.select(*CELL_KEY, "region")
            current_regions = join_facts(
                labels, current_regions, CELL_KEY, spread_by="vector_id"
            )
            extra_regions = current_regions.where(
                "NOT array_contains(regions, region)"
            ).select(*VECTOR_KEY, "region")
            probes = probes.unionByName(
                vectors.join(prepare_skew_join_side(extra_regions), VECTOR_KEY)
            )
            new_labels = spill(_find_nearest_cells(probes, cells, "regions"))
            label_pairs = new_labels.join(
                labels.selectExpr(*VECTOR_KEY, "cell AS previous"), VECTOR_KEY
            )
            converged_expr = expr(
                f"avg(int(cell = previous)) >= {CONVERGENCE_THRESHOLD}D AS done"
            )
            convergence = measure(
                label_pairs.groupBy("db_id").agg(converged_expr), "done", "NOT done"
            )
            converged, unconverged = convergence.where("done"), convergence.where(
                "NOT done"
            )
            if unconverged.is_empty or not converged.is_empty:
                results.append(
                    [
                        df.join(converged.for_join, "db_id", "semi")
                        for df in (cells, labels)
                    ]
                )
            if unconverged.is_empty:
                return [reduce(DataFrame.unionByName, parts) for parts in zip(*results)]
            labels = new_labels.join(unconverged.for_join, "db_id", "left_semi")
        cells = _aggregate_by_label(
            vectors.join(labels.drop("regions"), VECTOR_KEY), "cell"
        )


def _calibrate_probes(
    members: DataFrame, cells: DataFrame, coarse: DataFrame, recall: float
) -> DataFrame:
    """Estimate cell-level ``probes`` and ``region_probes`` per namespace from sample queries."""

    def calibrate(samples: pa.Table) -> pa.Table:
        def compute_curve(level: str, target_recall: float) -> list[np.ndarray]:
            count = samples[f"{level}s"][0].as_py()
            return [
                probe_curve(to_matrix(samples[f"{level}_places"]), count, target_recall)
            ]

        cell_curve = compute_curve("cell", recall)
        region_curve = compute_curve("region", _routing_recall(recall))
        return pa.table(
            {
                "db_id": samples["db_id"][:1],
                "probes": cell_curve,
                "region_probes": region_curve,
            }
        )

    samples = spill(clustering.sample_trial_hits(members, recall))
    samples = spill(
        _with_nearest_regions(samples, coarse.withColumn("reach", lit(_UNLIMITED)))
    )
    ranked = (
        _score_region_cells(_visits(samples), cells, _UNLIMITED, ["region"])
        .groupBy(VECTOR_KEY)
        .agg(expr("sort_array(collect_list(struct(score, cell, region))) AS ranked"))
    )
    cell_ranks_expr = "transform(hit_cells, cell -> array_position(ranked.cell, cell))"
    region_ranks_expr = "transform(cell_places, n -> array_position(regions, ranked[int(n) - 1].region))"
    hit_ranks = (
        samples.join(ranked, VECTOR_KEY)
        .withColumn("cell_places", expr(cell_ranks_expr))
        .selectExpr(
            "db_id",
            "cell_places",
            f"{region_ranks_expr} AS region_places",
            "size(ranked) AS cells",
            "size(regions) AS regions",
        )
    )
    schema = "db_id string, probes array<int>, region_probes array<int>"
    return hit_ranks.groupBy("db_id").applyInArrow(calibrate, schema)
