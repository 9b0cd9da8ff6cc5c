"""Brute-force, per-call reference implementations used to verify the set-based operators."""

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np

from semgraph.operators.graph.changes import REQUIRED_ARGUMENTS
from tests.tables import read_table_rows


def normalize_uuid(text: str | None) -> str | None:
    is_uuid = re.fullmatch(
        r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", (text or "").lower()
    )
    return text.lower() if is_uuid else None


def is_valid(vector: list | None) -> bool:
    return (
        vector is not None
        and len(vector) == 768
        and np.isfinite(np.array(vector, float)).all()
    )


def contains(document, subset) -> bool:
    if isinstance(subset, dict):
        is_object = isinstance(document, dict)
        return is_object and all(
            k in document and contains(document[k], subset[k]) for k in subset
        )
    if isinstance(subset, list):
        is_array = isinstance(document, list)
        return is_array and all(any(contains(d, s) for d in document) for s in subset)
    return document == subset and isinstance(document, bool) == isinstance(subset, bool)


def rank_by_distance(
    query: list, vectors: list, metadata_filter: dict | None = None
) -> list[tuple[float, str]]:
    """Return (cosine distance, id) for each non-zero vector matching the filter, nearest first."""
    unit_query = _normalize_vector(query)
    return sorted(
        (
            abs(round(float(1 - unit_query @ _normalize_vector(v.embedding)), 6)),
            v.vector_id,
        )
        for v in vectors
        if any(v.embedding)
        and contains(json.loads(v.metadata or "{}"), metadata_filter or {})
    )


def _normalize_vector(vector: list) -> np.ndarray:
    values = np.array(vector, np.float32).astype(float)
    return values / np.linalg.norm(values)


class GraphModel:
    """In-memory reference graph. Newly created vertices are keyed as 'c<seq>'."""

    def __init__(self, nodes: list, edges: list):
        self.nodes = {node.node_key: node for node in nodes}
        self.edges = edges
        for edge in edges:
            edge.props = {pair["key"]: pair["value"] for pair in edge.props or []}

    @classmethod
    def load(cls, data_dir: str) -> "GraphModel":
        return cls(
            read_table_rows(data_dir, "kg_nodes"), read_table_rows(data_dir, "kg_edges")
        )

    def find(self, db_id: str, label: str, field: str, value: str | None) -> list:
        candidates = (
            n for n in self.nodes.values() if (n.db_id, n.label) == (db_id, label)
        )
        return [
            n.node_key
            for n in candidates
            if value is not None and getattr(n, field) == value
        ]

    def entities(self, db_id: str, entity_id: str | None) -> list:
        return self.find(db_id, "Entity", "entity_id", entity_id)

    def steps(self, edge_filter=lambda edge: True) -> dict:
        """Return the undirected adjacency map as {vertex key: {edge key: neighbor key}}."""
        adjacency = defaultdict(dict)
        for edge in filter(edge_filter, self.edges):
            adjacency[edge.src][edge.edge_key], adjacency[edge.dst][edge.edge_key] = (
                edge.dst,
                edge.src,
            )
        return adjacency

    def entity_edges(self) -> list:
        return [
            e
            for e in self.edges
            if self.nodes[e.src].label == self.nodes[e.dst].label == "Entity"
        ]

    def neighbors(
        self, db_id: str, entity_id: str, depth: int, relation: str | None = None
    ) -> dict:
        """Return the minimum hop count to each reachable entity by enumerating all trails."""
        adjacency = self.steps(lambda edge: not relation or edge.label == relation)

        def traverse(node, visited_edges: tuple) -> Iterator[tuple]:
            for edge, neighbor in (
                adjacency[node].items() if len(visited_edges) < depth else ()
            ):
                if edge not in visited_edges:
                    yield len(visited_edges) + 1, neighbor
                    yield from traverse(neighbor, (*visited_edges, edge))

        min_hops = {}
        for start in self.entities(db_id, entity_id):
            for hops, node in traverse(start, ()):
                min_hops[node] = min(hops, min_hops.get(node, hops))
        return {
            node: hops
            for node, hops in min_hops.items()
            if self.nodes[node].label == "Entity"
        }

    def apply(self, call: SimpleNamespace, namespaces: set[str]) -> None:
        required_args = [getattr(call, name) for name in REQUIRED_ARGUMENTS[call.op]]
        if (
            call.db_id in namespaces
            and None not in required_args
            and call.op != "upsert_person"
        ):
            getattr(self, call.op)(
                call, {pair["key"]: pair["value"] for pair in call.props or []}
            )

    def create_entity(self, call, props):
        self._add_node(call, "Entity", call.entity_id, call.description)

    def update_entity(self, call, props):
        for key in self.entities(call.db_id, call.entity_id):
            for name in props.keys() & {"name", "description", "type"}:
                setattr(
                    self.nodes[key],
                    "entity_type" if name == "type" else name,
                    props[name],
                )

    def delete_entity(self, call, props):
        self._detach(self.entities(call.db_id, call.entity_id))

    def create_type(self, call, props):
        if not self.find(call.db_id, "kg_type", "name", call.name):
            self._add_node(call, "kg_type", None, None)

    def delete_type(self, call, props):
        self._detach(self.find(call.db_id, "kg_type", "name", call.name))

    def assign_type(self, call, props):
        for src in self.entities(call.db_id, call.entity_id):
            for dst in self.find(call.db_id, "kg_type", "name", call.name):
                if not any(
                    (e.src, e.dst, e.label) == (src, dst, "HAS_TYPE")
                    for e in self.edges
                ):
                    self._add_edge(call, src, dst, "HAS_TYPE", None, {})

    def create_relationship(self, call, props):
        non_null_props = {
            key: value for key, value in props.items() if value is not None
        }
        for src in self.entities(call.db_id, call.entity_id) if call.relation else ():
            for dst in self.entities(call.db_id, call.target_id):
                self._add_edge(
                    call, src, dst, call.relation, call.rel_id, dict(non_null_props)
                )

    def update_relationship(self, call, props):
        for edge in self.edges:
            if (edge.db_id, edge.rel_id) == (call.db_id, call.rel_id):
                merged = (edge.props | props).items()
                edge.props = {
                    k: v for k, v in merged if v is not None or k not in props
                }

    def delete_relationship(self, call, props):
        self.edges = [
            e for e in self.edges if (e.db_id, e.rel_id) != (call.db_id, call.rel_id)
        ]

    def _add_node(self, call, label, entity_id, description):
        key = f"c{call.seq}"
        self.nodes[key] = SimpleNamespace(
            node_key=key,
            db_id=call.db_id,
            label=label,
            entity_id=entity_id,
            name=call.name,
            description=description,
            entity_type=None,
        )

    def _add_edge(self, call, src, dst, label, rel_id, props):
        key_fields = {"edge_key": f"c{call.seq} {src} {dst}", "src": src, "dst": dst}
        self.edges.append(
            SimpleNamespace(
                db_id=call.db_id, label=label, rel_id=rel_id, props=props, **key_fields
            )
        )

    def _detach(self, keys):
        self.nodes = {key: node for key, node in self.nodes.items() if key not in keys}
        self.edges = [e for e in self.edges if e.src not in keys and e.dst not in keys]


def shortest_trail_length(
    adjacency: dict, sources: list, targets: list, depth: int
) -> int | None:
    """Return the minimum hop count, running one BFS per starting edge without reusing that edge."""
    lengths = []
    for first_edge, neighbor in (
        step for source in sources for step in adjacency[source].items()
    ):
        frontier = {neighbor}
        for hops in range(1, depth + 1):
            if not frontier.isdisjoint(targets):
                lengths.append(hops)
                break
            frontier = {
                v
                for u in frontier
                for edge, v in adjacency[u].items()
                if edge != first_edge
            }
    return min(lengths, default=None)


def assert_is_trail(
    adjacency: dict, sources: list, targets: list, nodes: list, edges: list
) -> None:
    assert nodes[0] in sources and nodes[-1] in targets
    assert len(set(edges)) == len(edges) == len(nodes) - 1
    assert [adjacency[node][edge] for node, edge in zip(nodes, edges)] == nodes[1:]
