"""Persisted stores in which each namespace can be read, replaced or dropped independently.

One directory per namespace would create millions of small files. Instead, each save
range-partitions and sorts its rows by namespace into evenly sized files: small namespaces share a
file, large ones span many, and Parquet statistics let reads skip unrelated data. The ``spaces``
table is the catalog that records the current version of each namespace.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from semgraph.model import Store
from semgraph.runtime import prepare_skew_join_side
from semgraph.sources.schemas import get_schema
from semgraph.sources.versions import REMOVED_COLUMN, Append, Merge, VersionedFolder

ROW_KEYS = {"nodes": "node_key", "edges": "edge_key", "vectors": "vector_id"}


class UnknownNamespace(KeyError):
    """Raised when a namespace is not in the store's catalog."""


class NamespaceFolder:
    """A store persisted in a versioned folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._folder = VersionedFolder(spark, path)

    def save(self, store: Store, dropping: DataFrame | None = None) -> None:
        """Add or replace the namespaces listed in ``store``, leaving all others unchanged.

        Namespaces in ``dropping`` are soft-deleted in the same commit.
        """
        version_expr = f"{self._folder.version + 1}L AS saved_in"
        catalog = store.spaces.selectExpr("*", version_expr)
        if dropping is not None:
            tombstones = dropping.selectExpr(
                "db_id", f"true AS {REMOVED_COLUMN}"
            ).distinct()
            catalog = catalog.join(tombstones, "db_id", "left_anti").unionByName(
                tombstones, True
            )
        tables = {"spaces": Merge(catalog, ["db_id"])}
        for name, key in ROW_KEYS.items():
            df = getattr(store, name).selectExpr("*", version_expr)
            tables[name] = Append(
                df.repartitionByRange("db_id", key).sortWithinPartitions("db_id", key)
            )
        self._folder.commit(tables)

    def drop(self, namespaces: DataFrame) -> None:
        """Soft-delete namespaces. Rows stay on disk until the store is saved to a new folder."""
        matched = self._folder.read("spaces").join(namespaces, "db_id", "left_semi")
        self._folder.commit(
            {
                "spaces": Merge(
                    matched.selectExpr("*", f"true AS {REMOVED_COLUMN}"), ["db_id"]
                )
            }
        )

    def load(self, db_id: str | None = None) -> Store:
        """Load all namespaces, or only ``db_id`` if given."""
        spaces = self._folder.read("spaces")
        tables = [
            self._folder.read(name, get_schema(f"kg_{name}").add("saved_in", "long"))
            for name in ROW_KEYS
        ]
        if db_id is None:
            current_versions = prepare_skew_join_side(
                spaces.selectExpr("db_id AS listed", "saved_in AS current_save")
            )
            is_current = expr("db_id = listed AND saved_in = current_save")
            tables = [
                df.join(current_versions, is_current, "left_semi") for df in tables
            ]
        else:
            in_namespace = col("db_id") == db_id
            spaces = spaces.where(in_namespace)
            entry = spaces.first()
            if entry is None:
                raise UnknownNamespace(db_id)
            tables = [
                df.where(in_namespace & (col("saved_in") == entry.saved_in))
                for df in tables
            ]
        return Store(*(df.drop("saved_in") for df in (spaces, *tables)))
