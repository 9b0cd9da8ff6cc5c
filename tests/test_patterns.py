"""Tests for cyclic pattern matching against a brute-force reference implementation."""

import random
from collections import Counter

import pytest

from semgraph.model import Graph
from semgraph.operators.graph import cycles
from semgraph.operators.graph.patterns import Edge, Node, match
from semgraph.sources.tables import from_rows

EVEN_KEY_PREDICATE = "node_key % 2 = 0"
PATTERNS = {
    "loop": [Node("a"), Edge("x"), Node("a", where=EVEN_KEY_PREDICATE)],
    "triangle between tails": [
        *(
            Node("t"),
            Edge("w", "A"),
            Node("a"),
            Edge("x", (), "both"),
            Node("b", where=EVEN_KEY_PREDICATE),
        ),
        *(
            Edge("y", "A", "in"),
            Node("c", None),
            Edge("z"),
            Node("a"),
            Edge("v", "B"),
            Node("u"),
        ),
    ],
    "variable lengths": [
        *(Node("a"), Edge("x", "A", "both", 0, 2), Node("b", where=EVEN_KEY_PREDICATE)),
        *(Edge("y", (), "out", 0, 2), Node("a")),
    ],
    "cycle within a cycle": [
        *(Node("a"), Edge("w"), Node("b"), Edge("x", (), "both"), Node("c")),
        *(Edge("y", (), "both"), Node("b"), Edge("z", (), "both", 1, 2), Node("a")),
    ],
}


def build_graph(spark, labels, edge_list):
    nodes = [
        {"node_key": key, "db_id": "d", "label": label}
        for key, label in enumerate(labels)
    ]
    edges = [
        {"edge_key": key, "db_id": "d", "src": src, "dst": dst, "label": label}
        for key, (src, dst, label) in enumerate(edge_list)
    ]
    return Graph(
        from_rows(spark, "kg_nodes", nodes), from_rows(spark, "kg_edges", edges)
    )


def reference_pattern_matches(labels, edge_list, pattern):
    def find_trails(edge, vertex, used, trail=()):
        if len(trail) >= edge.min_hops:
            yield vertex, trail
        for key, (src, dst, label) in enumerate(
            edge_list if len(trail) < edge.max_hops else []
        ):
            endpoints = {
                "out": [(src, dst)],
                "in": [(dst, src)],
                "both": {(src, dst), (dst, src)},
            }
            for start, end in endpoints[edge.direction]:
                if (
                    start == vertex
                    and key not in used + trail
                    and label in (edge.labels or [label])
                ):
                    yield from find_trails(edge, end, used, (*trail, key))

    def extend(bindings, vertex, used, node, edge=None, *rest):
        is_match = node.label in (None, labels[vertex]) and (
            node.where != EVEN_KEY_PREDICATE or vertex % 2 == 0
        )
        if not is_match or bindings.get(node.name, vertex) != vertex:
            return
        if edge is None:
            yield tuple((bindings | {node.name: vertex}).values())
            return
        for end, trail in find_trails(edge, vertex, used):
            keys = trail[0] if edge.min_hops == edge.max_hops == 1 else trail
            yield from extend(
                bindings | {node.name: vertex, edge.name: keys},
                end,
                used + trail,
                *rest,
            )

    return Counter(
        result
        for vertex in range(len(labels))
        for result in extend({}, vertex, (), *pattern)
    )


def count_match_keys(matches_df):
    def to_key(value):
        return (
            tuple(value)
            if isinstance(value, list)
            else getattr(value, "node_key", value)
        )

    return Counter(tuple(map(to_key, row)) for row in matches_df.collect())


@pytest.mark.parametrize("name", PATTERNS)
def test_cyclic_patterns_match_reference(spark, request, name):
    if name == "cycle within a cycle":
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(4)
    labels = ["Entity"] * 9 + ["kg_type"] * 2
    edge_list = [
        (rng.randrange(11), rng.randrange(11), rng.choice("AAB")) for _ in range(40)
    ]
    edge_list.append((2, 2, "A"))
    expected = reference_pattern_matches(labels, edge_list, PATTERNS[name])
    assert (
        expected
        and count_match_keys(
            match(build_graph(spark, labels, edge_list), *PATTERNS[name])
        )
        == expected
    )


@pytest.mark.parametrize("names", ["abca", "abcda"])
def test_cycle_through_hub_does_not_materialize_neighbor_pairs(
    spark, monkeypatch, names
):
    node_count = 3000
    spilled_row_counts = []
    original_spill = cycles.spill

    def spill_and_count(df):
        df = original_spill(df)
        spilled_row_counts.append(df.count())
        return df

    monkeypatch.setattr(cycles, "spill", spill_and_count)
    edge_list = [(leaf, 0, "A") for leaf in range(1, node_count)] + [
        (1, 2, "A"),
        (2, 3, "A"),
    ]
    pattern = [Node(names[0])]
    for name in names[1:]:
        pattern += [Edge(f"to_{name}", direction="both"), Node(name)]
    matches = count_match_keys(
        match(build_graph(spark, ["Entity"] * node_count, edge_list), *pattern)
    )
    assert len(matches) == {"abca": 2 * 6, "abcda": 8}[names]
    assert max(spilled_row_counts) < 3 * node_count
