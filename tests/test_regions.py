"""Vector index tests with limits lowered so that 2,500 unclustered vectors require regions."""

import json

import numpy as np
import pyarrow as pa
import pytest

from semgraph.operators import blocks
from semgraph.operators.vector import clustering, regions
from semgraph.operators.vector.changes import validate_items
from semgraph.operators.vector.index import VectorIndex
from semgraph.sources.tables import from_rows
from semgraph.sources.versions import VersionedFolder
from tests.tables import make_uuid

SIZE, CELLS, DIM = 2500, 50, 12
EMBEDDINGS = np.random.default_rng(0).normal(size=(SIZE, DIM)).astype(np.float32)
UNIT_VECTORS = EMBEDDINGS / np.linalg.norm(
    EMBEDDINGS.astype(float), axis=1, keepdims=True
)


@pytest.fixture(scope="module", autouse=True)
def no_task_holds_all_centres():
    """Lower the index limits and fail any kernel that receives more than half of the centroids."""
    original_apply = blocks.Tiling.apply

    def checked_apply(tiling, kernel, schema):
        def checked_kernel(*tables):
            for table in tables:
                column_types = dict(zip(table.column_names, table.schema.types))
                if (
                    "centre" in column_types
                    or column_types.get("vector_id") == pa.int32()
                ):
                    if len(table) > 25:
                        raise ValueError(f"{len(table)} centres in one task")
            return kernel(*tables)

        return original_apply(tiling, checked_kernel, schema)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocks.Tiling, "apply", checked_apply)
        patch.setattr(regions, "FLAT_CELLS", 20)
        patch.setattr(regions, "REGION_CELLS", 5)
        patch.setattr(clustering, "PAGE_ROWS", 200)
        patch.setattr(clustering, "CENTRE_BYTES", CELLS * DIM * 4)
        yield


@pytest.fixture(scope="module")
def folder(spark, no_task_holds_all_centres):
    def make_metadata(n):
        return json.dumps({"fifth": n % 5, "hundredth": n % 100})

    large = [
        ("large", n, embedding)
        for n, embedding in enumerate([*EMBEDDINGS, [0.0] * DIM])
    ]
    small = [("small", n, embedding) for n, embedding in enumerate(EMBEDDINGS[:30])]
    zeros = [("zeros", n, [0.0] * DIM) for n in range(450)]
    rows = [
        {
            "db_id": db_id,
            "vector_id": make_uuid(n),
            "embedding": embedding,
            "metadata": make_metadata(n),
        }
        for db_id, n, embedding in large + small + zeros
    ]
    folder = VersionedFolder(spark)
    VectorIndex.rebuild(folder, from_rows(spark, "kg_vectors", rows).coalesce(2))
    return folder


def ask(spark, index, requests):
    rows = [
        {"request_id": n, "db_id": "large"} | request
        for n, request in enumerate(requests)
    ]
    queries_df = from_rows(spark, "search_requests", rows).select(*rows[0])
    results = [[] for _ in requests]
    for hit in index.nearest(queries_df).orderBy("rank").collect():
        results[hit.request_id].append(hit.vector_id)
    return results


def test_clustering_with_regions_converges(folder):
    index = VectorIndex.open(folder)
    assert index.members.count() == SIZE + 1 + 30 + 450
    *members, zero_vector = (
        index.members.where("db_id = 'large'").orderBy("vector_id").collect()
    )
    labels = np.array([member.cell for member in members])
    assert zero_vector.cell is None and len({*labels}) == labels.max() + 1 <= CELLS
    centroids = np.array(
        [UNIT_VECTORS[labels == cell].mean(axis=0) for cell in range(labels.max() + 1)]
    )
    distances = 1 - UNIT_VECTORS @ centroids.T / np.linalg.norm(centroids, axis=1)
    assigned_distances = distances[np.arange(SIZE), labels]
    assert [member.distance for member in members] == pytest.approx(
        assigned_distances, abs=5.1e-7
    )
    assert np.mean(labels == distances.argmin(axis=1)) >= 0.92
    region_rows = index.regions.collect()
    assert {region.db_id for region in region_rows} == {"large"} and len(
        region_rows
    ) >= 8
    assert sorted(cell for region in region_rows for cell in region.cells) == sorted(
        {*labels}
    )
    assert region_rows[0].probes[0] < len(region_rows)


def test_recall_meets_threshold_with_and_without_filters(
    spark, folder, record_property
):
    queries = np.random.default_rng(1).normal(size=(300, DIM)).astype(np.float32)
    filters = {1: None, 5: '{"fifth": 0}', 100: '{"hundredth": 0, "fifth": 0}'}
    strides = [*filters] * 100
    requests = [
        {"query_vector": query, "k": 1 + n % 20, "metadata_filter": filters[strides[n]]}
        for n, query in enumerate(queries)
    ]
    small_request = {"db_id": "small", "query_vector": EMBEDDINGS[7], "k": 1}
    *results, small_result = ask(
        spark, VectorIndex.open(folder), [*requests, small_request]
    )
    assert small_result == [make_uuid(7)]
    hits_by_stride = {stride: [] for stride in filters}
    for request, stride, result in zip(requests, strides, results):
        exact_top_k = (
            stride
            * np.argsort(-UNIT_VECTORS[::stride] @ request["query_vector"])[
                : request["k"]
            ]
        )
        assert len({*result}) == len(result) == len(exact_top_k)
        hits_by_stride[stride] += [make_uuid(n) in result for n in exact_top_k.tolist()]
    recalls = {stride: np.mean(hits) for stride, hits in hits_by_stride.items()}
    record_property("recall", recalls)
    assert min(recalls.values()) >= 0.94


def test_writes_are_routed_to_cells_and_rebuild_can_drop_regions(spark, folder):
    folder_copy = VersionedFolder(spark)
    folder_copy.commit(
        {name: folder.read(name) for name in ("cells", "members", "regions")}
    )
    new_vectors = np.random.default_rng(2).normal(size=(40, DIM)).astype(np.float32)
    changes = [
        {"op": "upsert", "vector_id": make_uuid(5000 + n), "embedding": embedding}
        for n, embedding in enumerate([*new_vectors, [0.0] * DIM])
    ]
    changes.append({"op": "delete", "vector_id": make_uuid(0)})
    change_log = [
        {"seq": n, "db_id": "large"} | change for n, change in enumerate(changes)
    ]
    validated = validate_items(from_rows(spark, "vector_changes", change_log), dim=DIM)
    index = VectorIndex.fold(folder_copy, validated.rows)
    assert index.members.where("db_id = 'large'").count() == SIZE + 1 + 41 - 1
    *upserted_hits, deleted_hits = ask(
        spark,
        index,
        [{"query_vector": v, "k": 1} for v in [*new_vectors, EMBEDDINGS[0]]],
    )
    assert upserted_hits == [
        [make_uuid(5000 + n)] for n in range(40)
    ] and deleted_hits != [make_uuid(0)]
    small_df = index.members.where("db_id = 'small'").drop("cell", "page", "distance")
    assert VectorIndex.rebuild(folder_copy, small_df).regions is None
