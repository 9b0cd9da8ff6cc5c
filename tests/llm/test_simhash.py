import random

import numpy as np
import pytest
import xxhash

from semgraph.llm import bk_tree, jobs, simhash
from semgraph.llm.bk_tree import Forest
from semgraph.llm.corpus import filter_kept_docs
from semgraph.llm.simhash import simhash_components, spanning_links
from semgraph.operators.graph.components import find_link_components
from tests.llm.rows import sort_null_safe, make_edge_case_rows, generate_words, table
from tests.tables import read_table_rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(values, radius=2):
    """Map each value to its connected component, linking values within Hamming distance ``radius``."""
    components, unvisited = {}, set(values)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {
                v for v in unvisited if ((v ^ member) % 2**64).bit_count() <= radius
            }
            members += neighbours
            unvisited -= neighbours
        components |= dict.fromkeys(members, frozenset(members))
    return components


def reference_simhash_dedup(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components(value for _, value in fingerprints)
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value]
        ]
        yield doc_id, value, min(
            (id_ for id_ in ids if id_ is not None), default=None
        ), len(ids)


def generate_fingerprint_clusters(rng, n_clusters, max_cluster_size, n_bits):
    """Generate clusters of fingerprints that vary from their centre only at ``n_bits`` positions."""
    values = set()
    for centre in rng.integers(0, 2**64, n_clusters, np.uint64).tolist():
        variable_bits = rng.choice(64, n_bits, replace=False).tolist()
        values |= {
            centre ^ sum(1 << b for b in variable_bits if rng.random() < 0.2)
            for _ in range(max_cluster_size)
        }
    return np.array(sorted(values), np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_finds_all_neighbours_and_prunes_comparisons(
    monkeypatch, radius
):
    values = np.append(
        generate_fingerprint_clusters(np.random.default_rng(1), 150, 15, 12), [0, -1]
    )
    tree_ids = np.arange(len(values)) % 2 - 5
    forest = Forest.grow(tree_ids, values)
    comparison_counts = []
    is_neighbour = (bk_tree.distances(values[:, None], values) <= radius) & (
        tree_ids[:, None] == tree_ids
    )
    original_distances = bk_tree.distances
    monkeypatch.setattr(
        bk_tree,
        "distances",
        lambda a, b: comparison_counts.append(len(a)) or original_distances(a, b),
    )
    actual = zip(*forest.search(tree_ids, values, radius))
    assert sorted(actual) == sorted(
        zip(*(values[indices] for indices in np.nonzero(is_neighbour)))
    )
    assert (
        sum(comparison_counts)
        < {0: 0.01, 2: 0.15, 5: 0.6}[radius] * len(values) ** 2 / 2
    )


@pytest.mark.parametrize("route", ["broadcast", "nothing_is_small"])
def test_splitting_oversized_buckets_preserves_components(
    spark, monkeypatch, request, route
):
    if route != "broadcast":
        request.getfixturevalue(route)
    monkeypatch.setattr(simhash, "TREE_NODES", 40)
    rng = np.random.default_rng(2)
    values = np.append(
        generate_fingerprint_clusters(rng, 1, 900, 22),
        generate_fingerprint_clusters(rng, 40, 6, 9),
    ).tolist()
    nodes_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    bucket_sizes_df = simhash._assign_buckets(nodes_df, 2).groupBy("bucket").count()
    assert bucket_sizes_df.where("count > 40").isEmpty()
    component_ids = dict(find_link_components(spanning_links(nodes_df, 2)).collect())
    expected = find_connected_components(values)
    assert {v: component_ids.get(v, v) for v in values} == {
        v: min(expected[v]) for v in values
    }


def test_components_match_reference(spark):
    rng = random.Random(5)
    rows = [
        (1, "One"),
        (2, " ONE\n"),
        (3, "one two"),
        (4, "É"),
        (5, "é"),
        (6, "a b c d"),
    ]
    for base_id in range(100, 700, 60):
        words = generate_words(rng, 500)
        for doc_id in range(base_id + 30, base_id, -1):
            words[rng.randrange(500)] = "edited"
            rows.append((doc_id, " \t"[doc_id % 2].join(words)))
    docs_df = table(spark, rows + make_edge_case_rows())
    result_df = simhash_components(docs_df)
    unsigned_rows = ((row[0], row[1] % 2**64, *row[2:4]) for row in result_df.collect())
    expected = [*reference_simhash_dedup(rows + make_edge_case_rows())]
    assert sort_null_safe(unsigned_rows) == sort_null_safe(expected)
    components = find_connected_components(row[1] for row in expected)
    assert max(map(len, components.values())) > 5
    assert filter_kept_docs(docs_df, result_df).count() == len(set(components.values()))


def test_incremental_batch_merges_into_saved_components(spark, tmp_path):
    text = "the only text of the new batch"
    new_fingerprint = int(np.uint64(fingerprint(text)).view(np.int64))
    stored = [
        (1, 0, new_fingerprint ^ 0b0011),
        (2, 0, new_fingerprint ^ 0b1100),
        (3, 0, ~new_fingerprint),
        (4, 0, None),
    ]
    stored = table(spark, stored, "doc_id bigint, text_hash bigint, fingerprint bigint")
    simhash.fingerprint_components(stored).write.parquet(f"{tmp_path}/earlier")
    previous_df = spark.read.parquet(f"{tmp_path}/earlier")
    assert previous_df.where("kept").count() == 4
    batch_df = simhash.fingerprint_table(table(spark, [(9, text), (10, "")]))
    merged_df = simhash.fingerprint_components(
        previous_df.unionByName(batch_df, allowMissingColumns=True)
    )
    actual = dict(merged_df.select("doc_id", "component_id").collect())
    assert actual == {1: 1, 2: 1, 9: 1, 3: 3, 4: 4, 10: 4}


def test_job_matches_reference_on_sample_documents(spark, sample):
    expected = reference_simhash_dedup(
        (doc.doc_id, doc.text) for doc in read_table_rows(sample, "documents")
    )
    expected_hex = [
        (doc_id, f"{value:016x}", *rest) for doc_id, value, *rest in expected
    ]
    assert sort_null_safe(
        jobs.simhash_duplicates(spark, sample).collect()
    ) == sort_null_safe(expected_hex)


def test_handles_empty_input_and_rejects_negative_radius(spark):
    assert simhash_components(table(spark, [])).collect() == []
    with pytest.raises(ValueError):
        simhash_components(table(spark, []), radius=-1)
