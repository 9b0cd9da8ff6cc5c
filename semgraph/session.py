"""SparkSession builders with this library's recommended settings. Any other session also works."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # High-degree vertices and large namespaces are common, so splitting skewed partitions is worth
    # an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Observed sizes arrive as listener events, which a full queue would drop.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Graph traversals and iterative jobs submit many similar plans. These settings reduce the cost
    # of building and compiling each one.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("semgraph").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(
    cores: int | None = None,
    memory: str = "4g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a local-mode session tuned for the core count and for many short tasks."""
    cores = cores or os.cpu_count()
    local_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.buffer.pageSize": "2m",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
    }
    return build_session(f"local[{cores}]", {**local_settings, **(settings or {})})
