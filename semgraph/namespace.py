"""Single-namespace convenience API for notebooks, scripts and tests.

Each method builds a small request table and passes it to a set-based operator. For batch
workloads, call the operators directly with all requests so they share the same joins.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from semgraph.model import DIMENSION, MAX_DEPTH, Screened, Store
from semgraph.operators.graph import changes as graph_changes
from semgraph.operators.graph import lookups, patterns, summaries, traversal
from semgraph.operators.graph.paths import shortest_paths, with_path_ids
from semgraph.operators.graph.similarity import neighbor_overlap
from semgraph.operators.hybrid import RelationalTable, hybrid_search
from semgraph.operators.namespaces import create_empty_store
from semgraph.operators.vector import changes as vector_changes
from semgraph.operators.vector import search
from semgraph.runtime import spill
from semgraph.sources.tables import from_rows

Vector = Sequence[float]


@dataclass(frozen=True)
class Namespace:
    """An immutable view of a store filtered to ``db_id``. Writes return a new namespace."""

    store: Store
    db_id: str
    dim: int = DIMENSION

    @classmethod
    def create(cls, spark: SparkSession, dim: int = DIMENSION) -> "Namespace":
        """Create an empty namespace with a random id."""
        space_row = {"db_id": uuid.uuid4().hex, "created_at": datetime.now(UTC)}
        return cls(
            create_empty_store(from_rows(spark, "kg_spaces", [space_row])),
            space_row["db_id"],
            dim,
        )

    @classmethod
    def of(cls, store: Store, db_id: str, dim: int = DIMENSION) -> "Namespace":
        """Return an existing namespace, raising ``KeyError`` if ``db_id`` is unknown."""
        filtered_store = Store(
            *(table.where(col("db_id") == db_id) for table in vars(store).values())
        )
        if filtered_store.spaces.isEmpty():
            raise KeyError(f"unknown namespace {db_id!r}")
        return cls(filtered_store, db_id, dim)

    def change_graph(self, calls: Iterable[Mapping[str, Any]]) -> "Namespace":
        """Apply graph changes in order. Each call has an ``op`` and ``graph_changes`` columns.

        Pass ``props`` as a mapping. New relationships without a ``rel_id`` get a random one.
        """
        rows = [dict(call, props=_pairs(call.get("props"))) for call in calls]
        _fill_missing_ids(rows, "rel_id", "create_relationship")
        valid_calls = _valid_rows_or_raise(
            graph_changes.validate_graph_calls(self._log("graph_changes", rows))
        )
        graph = graph_changes.replay_changes(self.store.graph, valid_calls)
        nodes, edges = (
            spill(table.drop("created_seq")) for table in (graph.nodes, graph.edges)
        )
        return replace(self, store=replace(self.store, nodes=nodes, edges=edges))

    def change_vectors(self, items: Iterable[Mapping[str, Any]]) -> "Namespace":
        """Apply vector changes (``op``, ``vector_id``, ``embedding``, ``metadata``) in order.

        Pass ``metadata`` as a mapping. New vectors without an id get a random one.
        """
        rows = [dict(item, metadata=_json(item.get("metadata"))) for item in items]
        _fill_missing_ids(rows, "vector_id", "upsert", "insert")
        change_log = self._log("vector_changes", rows)
        valid_items = _valid_rows_or_raise(
            vector_changes.validate_items(change_log, dim=self.dim)
        )
        vectors = spill(
            vector_changes.replay_items(self.store.vectors, valid_items).drop(
                "fresh_seq"
            )
        )
        return replace(self, store=replace(self.store, vectors=vectors))

    def entity(self, entity_id: str) -> DataFrame:
        """Look up an entity by id, returning at most one row."""
        result = lookups.get_entities(
            self.store.nodes, self._ask_graph(entity_id=entity_id)
        )
        return _order_result(result.where("node_key IS NOT NULL"))

    def find_entities(
        self,
        name: str | None = None,
        entity_type: str | None = None,
        phrase: str | None = None,
        max_rows: int | None = None,
    ) -> DataFrame:
        """Find entities by name, type property and a phrase in their description."""
        request = self._ask_graph(
            name=name, entity_type=entity_type, phrase=phrase, max_rows=max_rows
        )
        return _order_result(lookups.find_entities(self.store.nodes, request), "slot")

    def types(self, name: str | None = None) -> DataFrame:
        """List types, optionally filtered by name."""
        all_types = _order_result(summaries.list_types(self.store.graph), "node_key")
        return all_types if name is None else all_types.where(col("name") == name)

    def relationship(self, rel_id: str) -> DataFrame:
        """Look up a relationship by id, returning at most one row."""
        result = lookups.get_relationships(
            self.store.edges, self._ask_graph(rel_id=rel_id)
        )
        return _order_result(result.where("edge_key IS NOT NULL"))

    def find_relationships(
        self,
        entity_id: str | None = None,
        other_id: str | None = None,
        relation: str | None = None,
    ) -> DataFrame:
        """Find the distinct relationships of one entity or between two, in either direction."""
        request = self._ask_graph(
            entity_id=entity_id, other_id=other_id, relation=relation
        )
        matches = lookups.find_relationships(self.store.graph, request)
        return _order_result(self.store.edges.join(matches, "edge_key", "left_semi"))

    def neighbors(
        self, entity_id: str, depth: int = 1, relation: str | None = None
    ) -> DataFrame:
        """Return the entities within ``depth`` hops."""
        request = self._ask_graph(entity_id=entity_id, depth=depth, relation=relation)
        return _order_result(traversal.neighbors(self.store.graph, request))

    def path(self, entity_id: str, other_id: str, depth: int = MAX_DEPTH) -> DataFrame:
        """Find a shortest path between two entities, returning at most one row."""
        request = self._ask_graph(entity_id=entity_id, other_id=other_id, depth=depth)
        paths = with_path_ids(
            shortest_paths(self.store.graph, request), self.store.nodes
        )
        return paths.where("hops IS NOT NULL").select(
            "hops", "node_keys", "edge_keys", "ids"
        )

    def traverse(
        self,
        entity_id: str,
        depth: int = 3,
        direction: str = "both",
        relations: Sequence[str] = (),
    ) -> DataFrame:
        """Return every trail that starts at the given entity and ends at an entity."""
        options = {"depth": depth, "direction": direction, "relations": list(relations)}
        request = self._ask_graph(entity_id=entity_id, **options)
        return _order_result(traversal.traverse(self.store.graph, request))

    def subgraph(
        self,
        entity_id: str,
        depth: int = 2,
        include_types: bool = True,
        as_paths: bool = False,
    ) -> DataFrame:
        """Return the subgraph around an entity, or all trails through it if ``as_paths`` is set."""
        request = self._ask_graph(
            entity_id=entity_id, depth=depth, include_types=include_types
        )
        extract = traversal.subgraph_paths if as_paths else traversal.extract_subgraphs
        return _order_result(extract(self.store.graph, request))

    def similarity(self, entity_id: str, other_id: str, depth: int = 2) -> float:
        """Compute the Jaccard similarity of two entities' neighborhoods."""
        request = self._ask_graph(entity_id=entity_id, other_id=other_id, depth=depth)
        return neighbor_overlap(self.store.graph, request).first().similarity

    def match(self, *pattern: patterns.Node | patterns.Edge) -> DataFrame:
        """Return the matches of a graph pattern."""
        return patterns.match(self.store.graph, *pattern)

    def sql(self, query: str, **parameters: Any) -> DataFrame:
        """Run Spark SQL over ``vertices``, ``edges`` and ``vectors``, with ``:name`` parameters."""
        _, vertices, edges, vectors = vars(self.store).values()
        return patterns.run_sql(
            query, parameters, vertices=vertices, edges=edges, vectors=vectors
        )

    def vector(self, vector_id: str, include_vector: bool = False) -> DataFrame:
        """Look up a vector by id, returning at most one row."""
        request = self._ask_vectors(source_id=vector_id, include_vector=include_vector)
        return _order_result(
            search.get_vectors(request, self.store.vectors).where("found").drop("found")
        )

    def nearest(
        self,
        query: Vector | str,
        k: int | None = None,
        metadata_filter: Mapping | None = None,
        include_vector: bool = False,
    ) -> DataFrame:
        """Find the nearest neighbors of a vector, or of a stored vector id (excluding itself)."""
        request = self._ask_vectors(
            query,
            k=k,
            metadata_filter=_json(metadata_filter),
            include_vector=include_vector,
        )
        if isinstance(query, str):
            queries = search.build_anchor_queries(request, self.store.vectors)
        else:
            queries = _valid_rows_or_raise(search.validate_queries(request, self.dim))
        return _order_result(search.search(queries, self.store.vectors), "rank")

    def hybrid(
        self,
        query: Vector | str,
        table: RelationalTable | None = None,
        where: Mapping[str, Any] | None = None,
        filter_first: bool = False,
        **settings: Any,
    ) -> DataFrame:
        """Run a hybrid search from a vector or stored id. ``settings`` are request columns."""
        tables = {"joined": table} if table else {}
        request = self._ask_vectors(
            query,
            join_table=next(iter(tables), None),
            conditions=_pairs(where),
            **settings,
        )
        graph = self.store.graph
        vectors = self.store.vectors
        hits = hybrid_search(
            request, graph, vectors, tables, filter_first=filter_first, dim=self.dim
        )
        return _order_result(_valid_rows_or_raise(hits), "rank")

    def stats(self) -> dict[str, Any]:
        """Return size statistics for the graph and the vector table."""
        graph_stats = summaries.graph_stats(self.store.spaces, self.store.graph)
        vector_stats = search.summarize_vectors(self.store.spaces, self.store.vectors)
        return graph_stats.join(vector_stats, "db_id").first().asDict()

    def labels(self) -> DataFrame:
        """Count vertices and edges by label."""
        return _order_result(
            summaries.count_labels(self.store.spaces, self.store.graph)
        )

    def _ask_graph(self, **arguments: Any) -> DataFrame:
        if not 1 <= arguments.get("depth", 1) <= MAX_DEPTH:
            raise ValueError(f"depth must be between 1 and {MAX_DEPTH}")
        return self._log("graph_requests", [arguments], "request_id")

    def _ask_vectors(
        self, query: Vector | str | None = None, **arguments: Any
    ) -> DataFrame:
        request_row = {
            "source_id" if isinstance(query, str) else "query_vector": query,
            **arguments,
        }
        return self._log("search_requests", [request_row], "request_id")

    def _log(
        self, table: str, rows: list[dict], index_column: str = "seq"
    ) -> DataFrame:
        indexed_rows = [
            row | {index_column: i, "db_id": self.db_id} for i, row in enumerate(rows)
        ]
        return from_rows(self.store.spaces.sparkSession, table, indexed_rows)


def _valid_rows_or_raise(result: Screened) -> DataFrame:
    if rejected_row := result.refused.first():
        location = f" at position {rejected_row.seq}" if "seq" in rejected_row else ""
        raise ValueError(f"{rejected_row.reason}{location}")
    return result.rows


def _fill_missing_ids(rows: list[dict], column: str, *ops: str) -> None:
    for row in rows:
        if row["op"] in ops and not row.get(column):
            row[column] = str(uuid.uuid4())


def _order_result(df: DataFrame, *sort_columns: str) -> DataFrame:
    df = df.drop("request_id", "db_id")
    return df.orderBy(*sort_columns) if sort_columns else df


def _json(value: Mapping | None) -> str | None:
    return None if value is None else json.dumps(dict(value))


def _pairs(values: Mapping[str, Any] | None) -> list[dict]:
    def to_string(value: Any) -> str | None:
        if value is None:
            return None
        return str(value).lower() if isinstance(value, bool) else str(value)

    return [
        {"key": key, "value": to_string(value)} for key, value in (values or {}).items()
    ]
