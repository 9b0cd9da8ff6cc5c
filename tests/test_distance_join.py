import numpy as np
import pyarrow as pa
import pytest

from semgraph.functions.hyperplanes import HyperplaneLSH
from semgraph.functions.matrices import to_lists, normalize_rows
from semgraph.operators import blocks
from semgraph.operators.vector import distance_join as joins
from semgraph.operators.vector.distance_join import distance_join
from tests.brute_force import is_valid

DIM = 64


def rotate_by_cosine_distance(rng, unit_vectors, distance):
    """Rotate each unit vector in a random direction by exactly the given cosine distance."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return (1 - distance) * unit_vectors + np.sqrt(1 - (1 - distance) ** 2) * orthogonal


def join(spark, left, right, radius=0.3, **options):
    """Run the distance join and return the actual and expected pairs with their scores."""
    left, right = (np.asarray(side, np.float32) for side in (left, right))
    right_ids = [f"r{i}" for i in range(len(right))]
    input_dfs = (
        spark.createDataFrame(pa.table({id_column: ids, "embedding": to_lists(side)}))
        for id_column, ids, side in (
            ("id", np.arange(len(left)), left),
            ("name", right_ids, right),
        )
    )
    id_columns = {"left_id": "id", "right_id": "name"}
    result = distance_join(
        *input_dfs, radius, scope=[], dim=DIM, **id_columns, **options
    ).toArrow()
    scores = np.abs(
        (
            1
            - normalize_rows(left.astype(float)) @ normalize_rows(right.astype(float)).T
        ).round(6)
    )
    within_radius = (scores <= radius) & left.any(axis=1)[:, None] & right.any(axis=1)
    actual = {*zip(*result.to_pydict().values())}
    assert len(actual) == len(result)
    return actual, {
        (a, right_ids[b], scores[a, b]) for a, b in np.argwhere(within_radius).tolist()
    }


@pytest.mark.parametrize("radius, bits", [(0.02, 24), (0.3, 6), (0.3, 14), (0.8, 5)])
def test_lsh_collision_rate_at_radius_matches_target_recall(radius, bits):
    rng = np.random.default_rng(0)
    lsh = HyperplaneLSH(radius, recall=0.95)
    left = normalize_rows(rng.normal(size=(4000, 768)))
    signatures = [
        side @ lsh.planes(768) > 0
        for side in (left, rotate_by_cosine_distance(rng, left, radius))
    ]
    left_buckets, right_buckets = (
        lsh.buckets(side, bits, lsh.tables(bits)) for side in signatures
    )
    within_hamming_limit = (signatures[0] != signatures[1]).sum(
        axis=1
    ) <= lsh.max_differences
    assert (
        0.93
        < np.mean((left_buckets == right_buckets).any(axis=1) & within_hamming_limit)
        < 0.98
    )


def test_large_tables_use_lsh_to_prune_comparisons(spark, monkeypatch, record_property):
    comparison_count = spark.sparkContext.accumulator(0)
    original_within = joins._within

    def spy_within(left, right, *args):
        comparison_count.add(len(left) * len(right))
        return original_within(left, right, *args)

    monkeypatch.setattr(joins, "_within", spy_within)
    monkeypatch.setattr(joins, "BLOCK_ROWS", 256)
    rng = np.random.default_rng(1)
    left = normalize_rows(rng.normal(size=(4000, DIM)))
    actual, expected = join(spark, left, rotate_by_cosine_distance(rng, left, 0.299))
    record_property("recall", len(actual) / len(expected))
    assert actual <= expected and len(actual) >= 0.94 * len(expected) >= 0.94 * 4000
    assert comparison_count.value < 0.01 * 4000**2


def test_skewed_bucket_is_split_without_losing_pairs(spark, monkeypatch):
    original_candidates = joins._candidates

    def size_checked_candidates(left, right, **kwargs):
        if max(len(left), len(right)) > 100:
            raise ValueError("a whole bucket in one tile")
        return original_candidates(left, right, **kwargs)

    monkeypatch.setattr(joins, "_candidates", size_checked_candidates)
    monkeypatch.setattr(joins, "BLOCK_ROWS", 50)
    random_vectors = np.random.default_rng(2).normal(size=(20, DIM))
    vectors = np.vstack([np.ones((300, DIM)), np.zeros((2, DIM)), random_vectors])
    actual, expected = join(spark, vectors, 2 * vectors, radius=0, bits=16)
    assert actual == expected and len(actual) == 300**2 + 20


@pytest.mark.parametrize(
    "radius, block_rows, most", [(0.3, 1024, 8), (0.001, 100, 400)]
)
def test_candidate_generation_batches_small_buckets(
    spark, monkeypatch, radius, block_rows, most
):
    call_count = spark.sparkContext.accumulator(0)
    original_candidates = joins._candidates

    def spy_candidates(left, right, **kwargs):
        call_count.add(1)
        return original_candidates(left, right, **kwargs)

    monkeypatch.setattr(joins, "_candidates", spy_candidates)
    monkeypatch.setattr(joins, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(blocks, "IN_PLACE_BYTES", -1)
    vectors = np.random.default_rng(3).normal(size=(600, DIM))
    actual, expected = join(spark, vectors, 2 * vectors, radius=radius, bits=12)
    assert actual == expected and len(actual) == 600 and 0 < call_count.value <= most


def test_exact_join_distinguishes_scores_at_radius_boundary(spark):
    rng = np.random.default_rng(4)
    left = normalize_rows(rng.normal(size=(600, DIM)))
    right = np.vstack(
        [
            rotate_by_cosine_distance(rng, left, distance)
            for distance in (0.3000004, 0.3000006)
        ]
    )
    actual, expected = join(spark, left, right, bits=0)
    assert actual == expected and len(actual) == 600


def test_broadcast_side_is_split_into_blocks(spark, monkeypatch):
    def get_tile_sizes(left, right):
        return pa.table({"lefts": [len(left)], "rights": [len(right)]})

    monkeypatch.setattr(blocks, "MANY_FILES", 0)
    blocked_input = blocks.BlockedInput(spark.range(300), "id", 50)
    tiles = (
        blocks.Tiling(blocked_input, blocked_input)
        .apply(get_tile_sizes, "lefts long, rights long")
        .collect()
    )
    assert sum(a * b for a, b in tiles) == 300**2 and max(map(max, tiles)) == 50


def test_accepts_max_radius_and_rejects_invalid_arguments(spark):
    vectors = np.vstack([np.eye(DIM)[:2], -np.eye(DIM)[:1], np.zeros((1, DIM))])
    actual, expected = join(spark, vectors, vectors, radius=2)
    assert actual == expected and len(actual) == 9
    for options in ({"radius": -1}, {"recall": 1}, {"radius": 1.5, "bits": 20}):
        with pytest.raises(ValueError):
            join(spark, vectors, vectors, **options)
