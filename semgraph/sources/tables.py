"""Read input tables from plain Parquet folders and from the output of earlier jobs."""

import os
from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from semgraph.model import Graph, Store
from semgraph.sources.files import exists
from semgraph.sources.namespaces import NamespaceFolder
from semgraph.sources.schemas import OPTIONAL_JSON_COLUMNS, get_schema
from semgraph.sources.versions import VersionedFolder

# Maps a store's input table names to the names that jobs commit them under.
OUTPUT_TABLE_NAMES = {
    "kg_spaces": "spaces",
    "kg_nodes": "nodes",
    "kg_edges": "edges",
    "kg_vectors": "vectors",
    "people": "people",
    "embedding_cache": "cache",
}


def from_rows(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a small DataFrame with the table's declared schema; omitted columns are null."""
    schema = to_arrow_schema(get_schema(table))
    if unknown_columns := {name for row in rows for name in row} - {*schema.names}:
        raise ValueError(f"{table} has no column {', '.join(sorted(unknown_columns))}")
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return a DataFrame with the table's schema that the optimizer recognizes as empty."""
    return spark.createDataFrame([], get_schema(table)).limit(0)


def filter_by_op(calls: DataFrame, *ops: str) -> DataFrame:
    """Filter calls to the given ``op`` values, or return all calls if none are given."""
    return calls.where(f"op IN ({', '.join(map(repr, ops))})") if ops else calls


class Tables:
    """A reader that loads each table from the first of the given folders that contains it.

    A table is either a Parquet file or directory named ``<table>.parquet`` or a job's committed
    output. Passing ``[out_dir, data_dir]`` therefore overlays a job's output on its input.
    """

    def __init__(self, spark: SparkSession, folders: str | Sequence[str]):
        self.spark = spark
        paths = [folders] if isinstance(folders, (str, os.PathLike)) else folders
        self._folders = [VersionedFolder(spark, path) for path in paths]

    def has(self, table: str) -> bool:
        return any(self._holds(folder, table) for folder in self._folders)

    def read_plain(self, table: str) -> DataFrame:
        """Read any ``<table>.parquet``, inferring the schema from its files."""
        return self.spark.read.parquet(f"{self._folder_of(table).path}/{table}.parquet")

    def read(self, table: str) -> DataFrame:
        """Read a table with the columns of its declared schema."""
        folder = self._folder_of(table)
        schema = get_schema(table)
        name = OUTPUT_TABLE_NAMES.get(table)
        if not folder.has(name):
            return self.spark.read.schema(schema).parquet(
                f"{folder.path}/{table}.parquet"
            )
        df = folder.read(name)
        if "saved_in" in df.columns:
            df = getattr(NamespaceFolder(self.spark, folder.path).load(), name)
        missing_columns = {*OPTIONAL_JSON_COLUMNS.get(table, ())} - {*df.columns}
        return df.withColumns(dict.fromkeys(missing_columns, lit("{}"))).select(
            schema.names
        )

    def _folder_of(self, table: str) -> VersionedFolder:
        *overlays, fallback = self._folders
        return next(
            (folder for folder in overlays if self._holds(folder, table)), fallback
        )

    def _holds(self, folder: VersionedFolder, table: str) -> bool:
        parquet_path = f"{folder.path}/{table}.parquet"
        return folder.has(OUTPUT_TABLE_NAMES.get(table)) or exists(
            self.spark, parquet_path
        )

    def deliveries(self, log: str, *ops: str) -> DataFrame:
        """Read a log without deduplicating, for operations that are unaffected by duplicates."""
        return filter_by_op(self.read(log), *ops)

    def calls(self, log: str, *ops: str) -> DataFrame:
        """Read a log deduplicated on its first column, which identifies and orders the calls."""
        df = self.deliveries(log, *ops)
        return df.dropDuplicates(df.columns[:1])

    @cached_property
    def spaces(self) -> DataFrame:
        return self.read("kg_spaces")

    @cached_property
    def nodes(self) -> DataFrame:
        return self.read("kg_nodes")

    @cached_property
    def edges(self) -> DataFrame:
        return self.read("kg_edges")

    @cached_property
    def vectors(self) -> DataFrame:
        return self.read("kg_vectors")

    @property
    def graph(self) -> Graph:
        return Graph(self.nodes, self.edges)

    @property
    def store(self) -> Store:
        return Store(self.spaces, self.nodes, self.edges, self.vectors)
