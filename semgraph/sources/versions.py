"""Versioned output folders with atomic commits across Parquet tables.

A commit writes its tables to new directories, then writes a small manifest that lists them. Readers
use the latest manifest, so partial writes from an interrupted run are never visible. Files are
never overwritten or deleted.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from semgraph.operators.keyed import first_row_per_key, split_by_keys
from semgraph.runtime import run_concurrently, new_scratch_path
from semgraph.sources.files import create_text_atomically, list_names, read_text

REMOVED_COLUMN = "removed"
MAX_PENDING_MERGES = 16


@dataclass(frozen=True)
class Append:
    """Rows to append to a table."""

    rows: DataFrame


@dataclass(frozen=True)
class Merge:
    """Rows to upsert, one per key. If the optional ``removed`` column is true, the key is deleted.

    The latest row per key wins. Only deltas are written until enough accumulate to trigger
    compaction.
    """

    rows: DataFrame
    keys: Sequence[str]


Change = DataFrame | Append | Merge


class VersionedFolder:
    """Versioned tables under ``path``, which defaults to a new folder in shared scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark, "output")
        manifests = list_names(spark, f"{self.path}/versions") if path else []
        self._manifest = {"version": 0, "batch_id": -1, "tables": {}}
        if manifests:
            self._manifest = json.loads(
                read_text(spark, f"{self.path}/versions/{manifests[-1]}")
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    @property
    def batch_id(self) -> int:
        """The ID of the last committed micro-batch, or -1 if there is none."""
        return self._manifest["batch_id"]

    def has(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def commit(self, tables: Mapping[str, Change], batch_id: int | None = None) -> None:
        """Commit the changes atomically as one version. A plain DataFrame replaces its table."""
        version = self.version + 1
        data_dir = f"data/{version:08d}-{uuid.uuid4().hex[:12]}"
        writes = [
            partial(self._write, name, change, data_dir)
            for name, change in tables.items()
        ]
        entries = dict(zip(tables, run_concurrently(self.spark, *writes)))
        manifest = {
            "version": version,
            "batch_id": self.batch_id if batch_id is None else batch_id,
            "tables": self._manifest["tables"] | entries,
        }
        create_text_atomically(
            self.spark,
            f"{self.path}/versions/{version:012d}.json",
            json.dumps(manifest),
        )
        self._manifest = manifest

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the current version of a table, using its stored schema unless one is given."""
        if not self.has(name):
            raise KeyError(f"no table {name!r} in {self.path}")
        return self._read(self._manifest["tables"][name], schema)

    def _write(self, name: str, change: Change, data_dir: str) -> dict:
        previous_entry = self._manifest["tables"].get(name, {"parts": []})
        if isinstance(change, DataFrame):
            df, existing_parts, entry = change, [], {}
        elif isinstance(change, Append):
            if "keys" in previous_entry:
                raise ValueError(
                    f"table {name!r} has pending merges and takes no appends"
                )
            df = change.rows
            existing_parts = previous_entry["parts"]
            entry = {}
        else:
            df = change.rows
            existing_parts = previous_entry["parts"]
            df = (
                df
                if REMOVED_COLUMN in df.columns
                else df.selectExpr("*", f"false AS {REMOVED_COLUMN}")
            )
            entry = {"keys": list(change.keys)}
        df.write.parquet(f"{self.path}/{data_dir}/{name}")
        entry |= {
            "schema": df.schema.jsonValue(),
            "parts": [*existing_parts, f"{data_dir}/{name}"],
        }
        if "keys" in entry and len(existing_parts) >= MAX_PENDING_MERGES:
            return self._write(name, self._read(entry), f"{data_dir}/compacted")
        return entry

    def _read(self, entry: dict, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema or StructType.fromJson(entry["schema"]))
        paths = [f"{self.path}/{part}" for part in entry["parts"]]
        if "keys" not in entry:
            return reader.parquet(*paths)
        df, *deltas = (
            reader.parquet(path).selectExpr("*", f"{i} AS _age")
            for i, path in enumerate(paths)
        )
        if deltas:
            keys = entry["keys"]
            changes_df = reduce(DataFrame.unionByName, deltas)
            latest_df = first_row_per_key(changes_df, keys, "_age DESC")
            df = latest_df.unionByName(split_by_keys(df, changes_df, keys)[0])
        return df.where(f"{REMOVED_COLUMN} IS NOT TRUE").drop("_age", REMOVED_COLUMN)


def publish(spark: SparkSession, path: str | None, **tables: Change) -> VersionedFolder:
    """Commit the tables as the next version of the folder at ``path``."""
    folder = VersionedFolder(spark, path)
    folder.commit(tables)
    return folder
