import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from semgraph.llm import near_dedup, shingles
from semgraph.llm.near_dedup import near_duplicate_classes
from semgraph.llm.shingles import WeightedShingles
from semgraph.operators.graph import components
from tests.llm.rows import sort_null_safe, make_edge_case_rows, generate_words, table


def weights(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    counts = Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def probability_jaccard(x, y):
    weight_pair_counts = Counter(
        (x[shingle], y[shingle]) for shingle in x.keys() | y.keys()
    )
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in weight_pair_counts.items())
        for (a, b), n in weight_pair_counts.items()
        if a and b
    )


def reference_near_dedup(rows):
    doc_weights, labels = [weights(text) for _, text in rows], [*range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] == labels[b] or doc_weights[a].keys().isdisjoint(
            doc_weights[b].keys()
        ):
            continue
        if probability_jaccard(doc_weights[a], doc_weights[b]) > 0.8 - 1e-9:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for component in set(labels):
        ids = [doc_id for (doc_id, _), label in zip(rows, labels) if label == component]
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        yield from (
            (doc_id, ids[0], len(ids), not rank) for rank, doc_id in enumerate(ids)
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)

    def mutate_words(words, count):
        positions = rng.sample(range(len(words)), count)
        return [
            generate_words(rng, 1)[0] if n in positions else word
            for n, word in enumerate(words)
        ]

    base_doc = generate_words(rng, 200)
    footer = generate_words(rng, 120)
    threshold_doc = generate_words(rng, 104)
    edit_chain = [generate_words(rng, 150)]
    while len(edit_chain) < 15:
        edit_chain.append(mutate_words(edit_chain[-1], 2))
    texts = [
        base_doc,
        base_doc,
        *(mutate_words(base_doc, 1 + n % 6) for n in range(50)),
        *edit_chain,
    ]
    texts += [generate_words(rng, 25) + footer for _ in range(20)]
    texts += [
        threshold_doc,
        threshold_doc[:84],
        threshold_doc[21:],
        ["Short", "one"],
        ["short", "ONE"],
        ["short"],
    ]
    texts += [["spam"] * 2000 + generate_words(rng, 1 + n // 2) for n in range(4)]
    rng.shuffle(texts)
    return [*enumerate(map(" ".join, texts)), *make_edge_case_rows()]


def test_classes_match_connected_components_of_similar_pairs(spark, rows):
    actual = near_duplicate_classes(table(spark, rows)).collect()
    assert sort_null_safe(row[:4] for row in actual) == sort_null_safe(
        reference_near_dedup(rows)
    )


def test_small_blocks_preserve_connected_components(
    spark, rows, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 15_000)
    monkeypatch.setattr(components, "BLOCK_EDGES", 25)
    actual = near_duplicate_classes(table(spark, rows)).collect()
    assert sort_null_safe(row[:4] for row in actual) == sort_null_safe(
        reference_near_dedup(rows)
    )


def test_scales_linearly_on_pages_with_shared_footer(spark, monkeypatch):
    tile_row_counts = []
    original_open_tiles = near_dedup._open_tiles

    def spy_open_tiles(*args):
        tile_row_counts.append(original_open_tiles(*args).count())
        return original_open_tiles(*args)

    monkeypatch.setattr(near_dedup, "_open_tiles", spy_open_tiles)
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 50_000)
    rng = random.Random(7)
    footer = generate_words(rng, 120)
    short_pages = [generate_words(rng, 12) + footer, generate_words(rng, 16) + footer]
    pages = [generate_words(rng, 25) + footer for _ in range(1200)]
    for n_pages in (600, 1200):
        rows = [
            *enumerate(
                map(" ".join, [*short_pages, *pages[:n_pages], [*pages[0], "edited"]])
            )
        ]
        duplicates = (
            near_duplicate_classes(table(spark, rows)).where("NOT kept").collect()
        )
        assert sorted(row[:2] for row in duplicates) == [(1, 0), (n_pages + 2, 2)]
    assert (
        tile_row_counts[1] <= 2.2 * tile_row_counts[0]
        and tile_row_counts[1] < 25 * 1200
    )


@pytest.mark.parametrize("rows", [[], [(1, "all alone")]])
def test_handles_empty_and_single_row_input(spark, rows):
    actual = near_duplicate_classes(table(spark, rows)).collect()
    assert sort_null_safe(row[:4] for row in actual) == sort_null_safe(
        reference_near_dedup(rows)
    )


def test_signatures_approximate_exact_similarity_and_upper_bounds_hold(monkeypatch):
    monkeypatch.setattr(shingles, "MATRIX_CELLS", 40)
    rng = random.Random(6)
    texts = [
        " ".join(rng.choices("abcdefghi", range(1, 10), k=1 + 9 * n)) for n in range(12)
    ]
    doc_shingles = WeightedShingles.of(pa.array(texts), width=1)
    indices = np.arange(len(texts))
    signatures = doc_shingles.signatures(4096)
    upper_bounds = doc_shingles.similarity_ceilings(indices, indices)
    for a, b in combinations(indices, 2):
        exact = probability_jaccard(weights(texts[a], 1), weights(texts[b], 1))
        assert (
            doc_shingles.similarity(a, b) == pytest.approx(exact)
            and exact <= upper_bounds[a, b] + 1e-9
        )
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            exact, abs=0.035
        )
    single_doc_signatures = WeightedShingles.of(
        pa.array(texts[5:6]), width=1
    ).signatures(4096)
    assert (single_doc_signatures[0] == signatures[5]).all()
