"""Version history of a vector table, so that many point-in-time reads can run as a single join."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from semgraph.functions.ids import canonical_id
from semgraph.model import VECTOR_KEY
from semgraph.operators.keyed import (
    with_running_aggregate,
    counter_bucket_exprs,
    split_by_keys,
)
from semgraph.runtime import materialize, measure

BEGINNING, END = -(2**63), 2**63 - 1


class TimeAxis(NamedTuple):
    """SQL expressions for the effective time of a change and for coarser time buckets."""

    moment: str
    slices: tuple[str, ...]


LOG_ORDER = TimeAxis("seq", counter_bucket_exprs("seq"))
SEND_TIME = TimeAxis("unix_micros(sent_at)", ("floor(unix_seconds(sent_at) / 60)",))


def build_version_history(
    vectors: DataFrame, changes: DataFrame, time_axis: TimeAxis = LOG_ORDER
) -> DataFrame:
    """Build every version of each vector from the stored rows and distinct writes and deletes.

    A read at ``as_of`` sees the rows with ``valid_from < as_of <= valid_to``. ``version_seq`` is
    the ``seq`` of the change that wrote the version, or null for a stored row.
    """
    columns = [*VECTOR_KEY, "embedding", "metadata"]
    timed_changes = changes.selectExpr("*", f"{time_axis.moment} AS moment")
    intervals = with_running_aggregate(
        timed_changes,
        "next_moment",
        "min",
        "moment",
        keys=VECTOR_KEY,
        order=["moment", "seq"],
        slices=time_axis.slices,
        backwards=True,
    )
    valid_to_expr = f"coalesce(next_moment, {END}) AS valid_to"
    new_versions = intervals.where(
        "op != 'delete' AND NOT moment <=> next_moment"
    ).selectExpr(*columns, "seq AS version_seq", "moment AS valid_from", valid_to_expr)
    first_changes = measure(
        timed_changes.groupBy(*VECTOR_KEY).agg(expr("min(moment) AS next_moment"))
    )
    if first_changes.is_small:
        stored_versions = vectors.join(first_changes.for_join, VECTOR_KEY, "left")
    else:
        unchanged, changed = split_by_keys(vectors, first_changes, VECTOR_KEY)
        stored_versions = changed.join(first_changes.rows, VECTOR_KEY).unionByName(
            unchanged, True
        )
    return materialize(new_versions).union(
        stored_versions.selectExpr(*columns, "NULL", str(BEGINNING), valid_to_expr)
    )


def get_visible_versions(
    reads: DataFrame, history: DataFrame, id_column: str
) -> DataFrame:
    """Return the version of ``id_column`` visible at each read's ``seq`` in log order, if any.

    An id may have many reads and many versions, so this as-of join merges them in order instead
    of pairing every read with every version.
    """
    lookups = reads.select(
        "db_id", canonical_id(id_column).alias("vector_id"), "seq"
    ).dropna()
    _, history = split_by_keys(history, lookups, VECTOR_KEY)
    version_starts = history.selectExpr(*VECTOR_KEY, "valid_from AS seq", "valid_from")
    events = lookups.unionByName(version_starts, allowMissingColumns=True)
    with_latest_version = with_running_aggregate(
        events,
        "since",
        "max",
        "valid_from",
        keys=VECTOR_KEY,
        order=["seq", "valid_from"],
    )
    return (
        with_latest_version.where("valid_from IS NULL")
        .selectExpr(*VECTOR_KEY, "seq", "since AS valid_from")
        .join(history, [*VECTOR_KEY, "valid_from"])
        .where("seq <= valid_to")
        .selectExpr("seq", "vector_id", "embedding", "metadata")
    )
