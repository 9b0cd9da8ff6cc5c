"""A persisted, bucketed graph layout for reading vertex neighbourhoods without a full scan.

Each edge is stored as a step from each endpoint, keyed by that vertex in the ``shelf`` column. A
hop shuffles only the frontier to the matching buckets, so edges are never reshuffled or copied,
and a small frontier reads only a few row groups. A hub's steps with the same label and direction
(a *run*) are salted across dedicated keys. This spreads them over many tasks and lets traversals
that exclude that label or direction skip them.

In addition to its own ``surroundings``, a saved graph supports ``neighbors``, ``shortest_paths``,
``neighbor_overlap`` and ``hybrid_search``. Hub degrees are also persisted, so large batches can
select landmarks without counting edges.
"""

import math
import uuid
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import element_at, expr, lit

from semgraph.model import ENTITY, ENTITY_KEY, Graph
from semgraph.operators.graph.landmarks import find_landmarks, get_hub_degrees
from semgraph.operators.graph.traversal import (
    find_reachable_from_seeds,
    build_trail_searches,
    walk_trails,
    resolve_depth,
)
from semgraph.operators.graph.walks import Adjacency, to_bidirectional_edges, lane
from semgraph.operators.keyed import join_facts
from semgraph.runtime import Measured, run_concurrently, measure
from semgraph.sources.shelves import Shelves
from semgraph.sources.tables import from_rows, filter_by_op
from semgraph.sources.versions import VersionedFolder

SUPPORTED_READS = ("neighbors", "traverse", "subgraph")
SHELF_STEPS = 2048
BUCKET_EDGES = 1 << 22

_RECORD_COLUMNS = ["entity_id", "name", "description", "entity_type"]
_SCHEMAS = {
    "steps": """shelf bigint, tail bigint, next bigint, edge_key bigint, label string, way boolean,
        next_is_type boolean""",
    "runs": "shelf bigint, label string, way boolean, parts bigint",
    "ids": "shelf string, node bigint",
    "vertices": f"shelf bigint, is_entity boolean, {', '.join(f'{c} string' for c in _RECORD_COLUMNS)}",
}
_ID_LOOKUP_KEY_EXPR = f"to_json(array({', '.join(ENTITY_KEY)})) AS shelf"
_RUN_KEY_EXPR = f"{lane('label', 'way')} AS run"


@dataclass(frozen=True)
class SavedGraph(Adjacency):
    """Persisted graph tables: steps, entity id index, vertices, hubs and any salted runs."""

    steps: Shelves
    ids: Shelves
    vertices: Shelves
    hubs: DataFrame
    runs: Shelves | None = None

    @classmethod
    def save(cls, folder: VersionedFolder, graph: Graph) -> "SavedGraph":
        """Write the graph as bucketed tables, replacing any existing graph in a single commit."""
        spark = folder.spark
        subdir = f"adjacency/{uuid.uuid4().hex}"
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        # Each hop runs one task per bucket. Use a multiple of the parallelism, since a partial
        # final wave of tasks takes as long as a full one.
        parallelism = spark.sparkContext.defaultParallelism
        num_buckets = parallelism * max(
            math.ceil(graph.edges.count() // BUCKET_EDGES / parallelism), 1
        )
        tables, num_buckets = _build_storage_tables(graph), min(
            num_buckets, max_buckets
        )
        paths = {name: f"{folder.path}/{subdir}/{name}" for name in tables}
        run_concurrently(
            spark,
            *(partial(Shelves.write, tables[n], paths[n], num_buckets) for n in tables),
        )
        layout = {
            "place": lit(subdir),
            "buckets": lit(num_buckets),
            "tables": lit([*tables]),
        }
        manifest = spark.range(1, numPartitions=1).withColumns(layout).drop("id")
        folder.commit({"adjacency": manifest, "hubs": get_hub_degrees(graph.edges)})
        return cls.open(folder)

    @classmethod
    def open(cls, folder: VersionedFolder) -> "SavedGraph":
        subdir, num_buckets, names = folder.read("adjacency").first()
        paths = {name: f"{folder.path}/{subdir}/{name}" for name in names}
        tables = {
            n: Shelves.open(folder.spark, paths[n], num_buckets, _SCHEMAS[n])
            for n in names
        }
        return cls(hubs=folder.read("hubs"), **tables)

    @classmethod
    def open_or_save(cls, folder: VersionedFolder, graph: Graph) -> "SavedGraph":
        return cls.open(folder) if folder.has("adjacency") else cls.save(folder, graph)

    @property
    def nodes(self) -> DataFrame:
        """All vertices, with ``node_key``, the record columns and an ``is_entity`` flag."""
        return self.vertices.rows.withColumnRenamed("shelf", "node_key")

    @property
    def entities(self) -> DataFrame:
        return self.nodes.where("is_entity")

    @property
    def undirected(self) -> "SavedSteps":
        return SavedSteps(self)

    def runs_at(self, probes: Measured) -> Measured:
        """Return the salted runs for each probe's ``shelf``, or all runs if the table is small."""
        if self._all_runs.is_small:
            return self._all_runs
        lookup_keys = Measured(probes.rows.select("shelf").distinct(), probes.size)
        return measure(self.runs.meet(lookup_keys))

    @cached_property
    def _all_runs(self) -> Measured:
        return measure(self.runs.rows)

    def starts(self, searches: Measured) -> DataFrame:
        return self.ids.meet(searches.project("*", _ID_LOOKUP_KEY_EXPR)).drop(
            "shelf", *ENTITY_KEY
        )

    def only_entities(self, rows: DataFrame, column: str) -> DataFrame:
        probes = measure(rows).project(f"{column} AS shelf", "struct(*) AS given")
        return (
            self.vertices.attach(probes, "given").where("is_entity").select("given.*")
        )

    def around(
        self, db_id: str, entity_id: str, op: str = "neighbors", **options: Any
    ) -> DataFrame:
        """Run ``surroundings`` for one request. ``options`` sets any ``graph_requests`` column."""
        if op not in SUPPORTED_READS:
            raise ValueError(f"op must be one of {', '.join(SUPPORTED_READS)}")
        request = {
            "request_id": 0,
            "db_id": db_id,
            "entity_id": entity_id,
            "op": op,
            **options,
        }
        requests = from_rows(self.ids.rows.sparkSession, "graph_requests", [request])
        return self.surroundings(requests).drop("request_id", "op")

    def surroundings(self, requests: DataFrame) -> DataFrame:
        """Return ``neighbors``, ``traverse`` or ``subgraph_paths`` results per request's ``op``.

        Each row has ``request_id``, ``op``, ``hops``, a trail's ``node_keys``, ``edge_keys`` and
        ``labels``, and the record of its last vertex. For ``neighbors`` requests, ``node_keys``
        contains only the neighbour.
        """
        trail_requests = reduce(
            DataFrame.union,
            (
                resolve_depth(filter_by_op(requests, op), op)
                for op in SUPPORTED_READS[1:]
            ),
        )
        for option in ("direction", "relations"):
            trail_requests = trail_requests.withColumn(
                option, expr(f"IF(op = 'traverse', {option}, NULL)")
            )
        neighbor_requests = resolve_depth(
            filter_by_op(requests, "neighbors"), "neighbors"
        )
        jobs = partial(self._trails, trail_requests), partial(
            self._neighbors, neighbor_requests
        )
        results = DataFrame.unionByName(
            *run_concurrently(requests.sparkSession, *jobs), True
        )
        results = measure(results.withColumn("shelf", element_at("node_keys", -1)))
        return (
            self.vertices.attach(results, spread_by="request_id, edge_keys")
            .where("is_entity OR op = 'subgraph'")
            .select(
                "request_id",
                "op",
                "hops",
                "node_keys",
                "edge_keys",
                "labels",
                *_RECORD_COLUMNS,
            )
        )

    def _neighbors(self, requests: DataFrame) -> DataFrame:
        lane_expr = lane("nullif(relation, '')") + " AS lane"
        searches = measure(
            requests.selectExpr("request_id AS search", *ENTITY_KEY, "depth", lane_expr)
        )
        landmarks = find_landmarks(self, searches.rows.where("depth > 1"))
        return find_reachable_from_seeds(
            self.starts(searches), self.undirected, landmarks
        ).selectExpr(
            "search AS request_id",
            "'neighbors' AS op",
            "hops",
            "array(node_key) AS node_keys",
            "CAST(array() AS array<bigint>) AS edge_keys",
        )

    def _trails(self, requests: DataFrame) -> DataFrame:
        include_all_expr = "op != 'subgraph' OR include_types IS NOT FALSE AS all_shown"
        searches = build_trail_searches(requests, "op", include_all_expr).drop("labels")
        searches = measure(searches, deepest="coalesce(max(depth), 1)")
        return walk_trails(
            self.starts(searches),
            SavedSteps(self, directed=True),
            searches.metrics["deepest"],
            shown="all_shown OR next_is_type IS NULL",
            with_labels=True,
        ).select("request_id", "op", "hops", "node_keys", "edge_keys", "labels")


@dataclass(frozen=True)
class SavedSteps:
    """The equivalent of ``walks.Steps``, backed by a saved graph instead of an edge table."""

    graph: SavedGraph
    directed: bool = False

    def prepare(self) -> None:
        """No-op: the steps were prepared at write time."""

    def follow(self, frontier: Measured) -> DataFrame:
        """Join each frontier row to the steps that leave its ``node`` and match its ``lane``."""
        direction_expr = "way" if self.directed else "NULL"
        lane_filter = (
            f"lane IN ({lane('NULL', direction_expr)}, {lane('label', direction_expr)})"
        )
        probes = frontier.project("*", "node AS shelf")
        if self.graph.runs:
            salted = probes.rows.join(
                self.graph.runs_at(probes).for_join, "shelf"
            ).where(lane_filter)
            salted = salted.selectExpr(
                "*", _RUN_KEY_EXPR, "explode(sequence(0L, parts - 1)) AS part"
            )
            bucket_key_expr = "xxhash64(node, run, part) AS shelf"
            salted = measure(salted.selectExpr(*frontier.rows.columns, bucket_key_expr))
            probes = probes if salted.is_empty else probes.union(salted)
        # Salted keys can collide, so also check the vertex. Use XOR because a second equality
        # would become a join key and make Spark shuffle the steps.
        return self.graph.steps.meet(probes, sparse=True).where(
            f"(tail ^ node) = 0 AND {lane_filter}"
        )


def _build_storage_tables(graph: Graph) -> dict[str, DataFrame]:
    """Build the tables defined in ``_SCHEMAS``. The direction (``way``) is null for self-loops."""
    steps = to_bidirectional_edges(graph.edges, "edge_key", "label")
    steps = steps.selectExpr("*", "IF(node = next, NULL, forward) AS way").selectExpr(
        "*", _RUN_KEY_EXPR
    )
    num_salts = expr(f"ceil(count(*) / {SHELF_STEPS}) AS parts")
    runs = measure(
        steps.groupBy("node", "run", "label", "way").agg(num_salts).where("parts > 1")
    )
    types = graph.types.selectExpr("node_key AS next", "true AS next_is_type")
    for lookup, join_keys in (
        (runs.project("node", "run", "parts"), ["node", "run"]),
        (types, ["next"]),
    ):
        steps = join_facts(steps, lookup, join_keys, spread_by="edge_key", how="left")
    bucket_key_expr = "nvl2(parts, xxhash64(node, run, pmod(xxhash64(edge_key), parts)), node) AS shelf"
    step_cols = ["node AS tail", "next", "edge_key", "label", "way", "next_is_type"]
    is_entity = f"label = '{ENTITY}' AS is_entity"
    tables = {
        "steps": steps.selectExpr(bucket_key_expr, *step_cols),
        "ids": graph.entities.dropna(subset=ENTITY_KEY).selectExpr(
            _ID_LOOKUP_KEY_EXPR, "node_key AS node"
        ),
        "vertices": graph.nodes.selectExpr(
            "node_key AS shelf", is_entity, *_RECORD_COLUMNS
        ),
    }
    if not runs.is_empty:
        tables["runs"] = runs.rows.selectExpr("node AS shelf", "label", "way", "parts")
    return tables
