"""Write-once tables bucketed by ``shelf``, so joins do not need to shuffle the table."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from semgraph.operators.keyed import join_facts
from semgraph.runtime import PUSHDOWN_BYTES, Measured, measure
from semgraph.sources.files import qualify_path

# Maximum measured probe size per bucket at which the distinct join keys fit a task's hash table.
HASH_JOIN_MAX_BYTES = 256 << 20
# Skew threshold: a key with more probes has its table row replicated to avoid overloading one task.
CROWD = 1 << 18


@dataclass(frozen=True)
class Shelves:
    """A bucketed Parquet table with one file per bucket, sorted by ``shelf``."""

    rows: DataFrame
    buckets: int

    @staticmethod
    def write(df: DataFrame, path: str, buckets: int) -> None:
        """Write the DataFrame to a new folder, bucketed and sorted by ``shelf``."""
        writer = (
            df.repartition(buckets, "shelf")
            .write.bucketBy(buckets, "shelf")
            .sortBy("shelf")
        )
        with _temp_table_name(df.sparkSession) as name:
            writer.saveAsTable(
                name, "parquet", path=qualify_path(df.sparkSession, path)
            )

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, buckets: int, schema: str
    ) -> "Shelves":
        """Open a bucketed table. ``buckets`` must match the count it was written with."""
        location = qualify_path(spark, path).replace("\\", r"\\").replace("'", r"\'")
        with _temp_table_name(spark) as name:
            spark.sql(f"""CREATE TABLE {name} ({schema}) USING parquet
                CLUSTERED BY (shelf) SORTED BY (shelf) INTO {buckets} BUCKETS
                LOCATION '{location}'""")
            return cls(spark.table(name), buckets)

    def meet(self, probes: Measured, sparse: bool = False) -> DataFrame:
        """Join on ``shelf`` without shuffling the table, pruning buckets for tiny probe sets.

        Probe sets too large to broadcast use a sort-merge join. Spark re-sorts the table for that
        join, so for ``sparse`` probes the table is first filtered to the matching keys.
        """
        table_df = probes.prune(self.rows, "shelf")
        if probes.is_small:
            return table_df.join(probes.for_join, "shelf")
        if (
            sparse
            and PUSHDOWN_BYTES < probes.size <= HASH_JOIN_MAX_BYTES * self.buckets
        ):
            probe_keys = self._dealt(probes.rows.select("shelf").distinct())
            table_df = table_df.join(
                probe_keys.hint("shuffle_hash"), "shelf", "left_semi"
            )
        return table_df.join(self._dealt(probes.rows).hint("merge"), "shelf")

    def attach(self, probes: Measured, spread_by: str) -> DataFrame:
        """Join a table with one row per ``shelf`` key to probes that may be skewed on that key.

        Probes with a skewed key are distributed across tasks by the SQL expression ``spread_by``.
        """
        if probes.is_small:
            return self.meet(probes)
        counts = probes.rows.groupBy("shelf").count()
        skewed_keys = measure(counts.where(f"count > {CROWD}").select("shelf"))
        unskewed_probes = self._dealt(probes.without(skewed_keys, "shelf").rows)
        joined_df = self.rows.join(unskewed_probes.hint("merge"), "shelf")
        if skewed_keys.is_empty:
            return joined_df
        skewed_df = join_facts(
            probes.rows, self.meet(skewed_keys), ["shelf"], spread_by=spread_by
        )
        return joined_df.unionByName(skewed_df)

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition to match the buckets. With more partitions, Spark would shuffle the table."""
        return df.repartition(self.buckets, "shelf")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name and drop the table on exit.

    Spark keeps bucketing metadata only in the catalog. Dropping an external table keeps its files.
    """
    name = f"semgraph_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
