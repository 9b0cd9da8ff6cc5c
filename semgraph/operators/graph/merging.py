"""Deduplicate a graph's entities and edges."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, struct

from semgraph.functions.pairs import sorted_pairs
from semgraph.model import ENTITY, ENTITY_KEY, Graph
from semgraph.operators.keyed import join_facts
from semgraph.runtime import measure, spill

_COALESCED_COLUMNS = ("name", "description", "entity_type")


class MergeResult(NamedTuple):
    """Deduplicated vertices and edges; ``copies`` counts the merged rows, including the survivor.

    ``redirects`` maps each ``removed_key`` to its ``surviving_key``, with ``kind`` set to 'node'
    or 'edge'.
    """

    nodes: DataFrame
    edges: DataFrame
    redirects: DataFrame


def merge_entities(graph: Graph) -> MergeResult:
    """Merge entities that share an ``entity_id`` within a namespace, then deduplicate the edges.

    The row with the smallest key is kept. A merged vertex takes the first non-null name,
    description and type in its group, in key order. Edges are duplicates if their endpoints, label,
    id and properties match under null-safe equality; other parallel edges and self-loops are
    preserved. The operation is idempotent.
    """
    singleton_key = expr(
        f"IF(label = '{ENTITY}' AND entity_id IS NOT NULL, NULL, node_key) AS alone"
    )
    nodes = _with_survivor_keys(graph.nodes, "node_key", *ENTITY_KEY, singleton_key)
    node_redirects = measure(
        nodes.where("node_key != survivor").select("node_key", "survivor")
    )
    edges = graph.edges
    for endpoint in ("src", "dst"):
        key_mapping = node_redirects.project(f"node_key AS {endpoint}", "survivor")
        joined = join_facts(
            edges, key_mapping, [endpoint], spread_by="edge_key", how="left"
        )
        edges = joined.withColumn(endpoint, coalesce("survivor", endpoint)).select(
            graph.edges.columns
        )
    props = sorted_pairs("props").alias("props")
    edges = _with_survivor_keys(
        edges, "edge_key", "src", "dst", "label", "rel_id", props
    )

    first_non_null_exprs = (
        expr(f"min_by({c}, nvl2({c}, node_key, NULL)) AS first_{c}")
        for c in _COALESCED_COLUMNS
    )
    merged_nodes = (
        nodes.where("node_key = survivor")
        .join(
            nodes.where("copies > 1").groupBy("survivor").agg(*first_non_null_exprs),
            "survivor",
            "left",
        )
        .withColumns(
            {
                column: coalesce(column, f"first_{column}")
                for column in _COALESCED_COLUMNS
            }
        )
    )
    redirects = node_redirects.rows.selectExpr("'node'", "*").union(
        edges.where("edge_key != survivor").selectExpr("'edge'", "edge_key", "survivor")
    )
    return MergeResult(
        merged_nodes.select(nodes.columns).drop("survivor"),
        edges.where("edge_key = survivor").drop("survivor"),
        redirects.toDF("kind", "removed_key", "surviving_key"),
    )


def _with_survivor_keys(
    df: DataFrame, key: str, *dedup_columns: Column | str
) -> DataFrame:
    """Add each duplicate group's minimum ``key`` as ``survivor`` and its row count as ``copies``.

    Groups are partially aggregated before the shuffle; only those with duplicates are joined back.
    """
    keyed = df.drop("copies").withColumn("identity", struct(*dedup_columns))
    groups = keyed.groupBy("identity").agg(
        F.min(key).alias("survivor"), expr("count(*) copies")
    )
    joined = join_facts(
        keyed, groups.where("copies > 1"), ["identity"], spread_by=key, how="left"
    )
    fill_exprs = {
        "survivor": coalesce("survivor", key),
        "copies": expr("nvl(copies, 1)"),
    }
    return spill(joined.withColumns(fill_exprs).drop("identity"))
