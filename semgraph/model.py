"""The data model: namespaces that each hold one property graph and one vector table."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

# Built-in labels in every namespace: entities, the type catalogue and the edges linking the two.
ENTITY = "Entity"
TYPE = "kg_type"
HAS_TYPE = "HAS_TYPE"

# Embedding size and the limits on search and traversal requests.
DIMENSION = 768
DEFAULT_K = 10
MAX_K = 200
MAX_DEPTH = 5

# Spark sorts much faster when the high-cardinality column comes first in a composite key.
VECTOR_KEY = ["vector_id", "db_id"]
ENTITY_KEY = ["entity_id", "db_id"]


def filter_entities(nodes: DataFrame) -> DataFrame:
    return nodes.where(f"label = '{ENTITY}'")


def filter_types(nodes: DataFrame) -> DataFrame:
    return nodes.where(f"label = '{TYPE}'")


@dataclass(frozen=True)
class Graph:
    """Vertices and directed edges of any number of namespaces.

    ``node_key`` and ``edge_key`` are unique across namespaces, and there are no dangling edges.
    ``entity_id`` is a caller-supplied id that several vertices may share.
    """

    nodes: DataFrame
    edges: DataFrame

    @cached_property
    def entities(self) -> DataFrame:
        return filter_entities(self.nodes)

    @cached_property
    def types(self) -> DataFrame:
        return filter_types(self.nodes)

    @cached_property
    def entity_edges(self) -> DataFrame:
        """Edges whose source and destination are both entities."""
        return self.only_entities(self.only_entities(self.edges, "dst"), "src")

    def only_entities(self, df: DataFrame, column: str) -> DataFrame:
        """Keep the rows whose ``column`` references an entity vertex.

        Uses an anti-join against the non-entity vertices, since there are far fewer of them.
        """
        non_entities = self.nodes.where(f"label != '{ENTITY}'").selectExpr(
            f"node_key AS {column}"
        )
        return df.join(non_entities, column, "left_anti")


@dataclass(frozen=True)
class Store:
    """The list of namespaces together with their graphs and vectors."""

    spaces: DataFrame
    nodes: DataFrame
    edges: DataFrame
    vectors: DataFrame

    @property
    def graph(self) -> Graph:
        return Graph(self.nodes, self.edges)


class Screened(NamedTuple):
    """A batch's validation result: the valid rows, and the rejected rows with their ``reason``."""

    rows: DataFrame
    refused: DataFrame

    @classmethod
    def by_reason(cls, df: DataFrame) -> "Screened":
        """Split ``df`` on its ``reason`` column, which is null for valid rows."""
        return cls(
            df.where("reason IS NULL").drop("reason"), df.where("reason IS NOT NULL")
        )
