"""Utilities for materializing results that survive executor loss and for size-based planning."""

import json
import re
import tempfile
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

# Maximum measured sizes for broadcasting a table and for pushing its values down as scan filters.
BROADCAST_BYTES = 32 << 20
PUSHDOWN_BYTES = 16 << 10
# A scan of this few files may run as only one or two tasks, as Parquet splits only by row group.
FEW_FILES = 3
# Observed metrics that have not arrived this long after their job ends are considered lost.
OBSERVATION_SECONDS = 10


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    current_checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="semgraph-")
    if not current_checkpoint_dir:
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/semgraph-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spill(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` by writing them to Parquet and reading them back.

    Long loops use this instead of a checkpoint, which would inherit its plan's size estimate.
    Self-joins multiply these estimates until big-integer arithmetic dominates optimizer time.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with its size in bytes and the metrics observed while writing it."""

    rows: DataFrame
    size: int
    metrics: dict[str, Any] = field(default_factory=dict)
    subsets: dict[str, int] = field(default_factory=dict)

    @property
    def is_empty(self) -> bool:
        return self.size == 0

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_BYTES

    @property
    def for_join(self) -> DataFrame:
        """The rows, with a broadcast hint if their measured size is within the threshold."""
        return broadcast(self.rows) if self.is_small else self.rows

    def where(self, subset: str) -> "Measured":
        """Filter by ``subset``, which must be one of the predicates passed to ``measure``."""
        return Measured(self.rows.where(subset), self.subsets[subset])

    def project(self, *expressions: str) -> "Measured":
        """Select and optionally rename columns. The size remains an upper bound."""
        return Measured(self.rows.selectExpr(*expressions), self.size)

    def prune(self, table: DataFrame, *columns: str) -> DataFrame:
        """Prune a scan of many files before joining it with these rows on ``columns``.

        If the rows fit within ``PUSHDOWN_BYTES``, their join key values are pushed down as filters
        so that Parquet can skip row groups.
        """
        if self.size <= PUSHDOWN_BYTES and count_input_files(table) > FEW_FILES:
            for column in columns:
                table = table.where(
                    col(column).isin({row[column] for row in self._collected})
                )
        return table

    def within(self, other: "Measured", key: str) -> "Measured":
        """Semi-join with ``other`` on ``key``. The size remains an upper bound."""
        return Measured(self.rows.join(other.for_join, key, "left_semi"), self.size)

    def without(self, other: "Measured", key: str) -> "Measured":
        """Anti-join with ``other`` on ``key``. The size remains an upper bound."""
        if other.is_empty:
            return self
        return Measured(self.rows.join(other.for_join, key, "left_anti"), self.size)

    def union(self, other: "Measured") -> "Measured":
        subsets = {
            subset: size + other.subsets[subset]
            for subset, size in self.subsets.items()
        }
        return Measured(
            self.rows.unionByName(other.rows), self.size + other.size, subsets=subsets
        )

    @cached_property
    def _collected(self) -> list[Row]:
        return self.rows.collect()


def row_size_expr(rows: DataFrame) -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes."""
    return " + ".join(map(_column_size_expr, rows.schema))


def measure(rows: DataFrame, *subsets: str, **metrics: str) -> Measured:
    """Materialize ``rows`` and measure their size in the same pass.

    ``subsets`` are SQL predicates whose matching rows are also measured, and ``metrics`` are named
    SQL aggregates. The results arrive as a listener event, which a busy application may drop. In
    that case they are recomputed from the checkpoint in a second pass.
    """
    row_size = row_size_expr(rows)
    size_exprs = ", ".join(
        f"nvl(sum(IF({predicate}, {row_size}, 0)), 0)"
        for predicate in ("true", *subsets)
    )
    aggregates = {"_sizes": f"to_json(array({size_exprs}))", **metrics}
    observation = Observation()
    columns = [expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]
    checkpointed = materialize(rows.observe(observation, *columns))
    observed_metrics = (
        dict(observation.get)
        if _wait_for_observation(observation)
        else checkpointed.agg(*columns).first().asDict()
    )
    size, *subset_sizes = json.loads(observed_metrics.pop("_sizes"))
    return Measured(
        checkpointed, size, observed_metrics, dict(zip(subsets, subset_sizes))
    )


def prepare_skew_join_side(rows: DataFrame) -> DataFrame:
    """Materialize a computed DataFrame for a join whose other side may have skewed keys.

    It is broadcast if its measured size is small enough. Otherwise it enters the join as a plain
    shuffle, which AQE can split for skew; AQE cannot split a join fed directly by an aggregate.
    """
    return measure(rows).for_join


def count_input_files(rows: DataFrame) -> int:
    """Count the input files of ``rows`` without fetching each file name from the JVM."""
    return len(rows._jdf.inputFiles())


def repartition_small_scan(rows: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition a scan of very few files across all cores before expensive per-row work."""
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_partitions, *columns)
        if 0 < count_input_files(rows) <= FEW_FILES
        else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _wait_for_observation(observation: Observation) -> bool:
    """Return whether the metrics arrive before the timeout; ``Observation.get`` has no timeout."""
    future = observation._jo.future()
    deadline = time.monotonic() + OBSERVATION_SECONDS
    while time.monotonic() < deadline:
        if future.isCompleted():
            return True
        time.sleep(0.001)
    return False


def _column_size_expr(column: StructField) -> str:
    name = f"`{column.name}`"
    data_type = column.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({name}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"16L + 8L * coalesce(array_size({name}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StringType
    ):
        string_bytes = f"octet_length(concat_ws('', {name}))"
        return f"16L + 8L * coalesce(array_size({name}), 0) + 2L * {string_bytes}"
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return f"16L + 2L * coalesce(octet_length(to_json({name})), 0)"
    return "8L"
