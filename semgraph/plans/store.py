"""Jobs that apply logged writes to an entire store and search the updated store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from semgraph.operators import hybrid
from semgraph.operators.graph.changes import replay_changes, validate_graph_calls
from semgraph.operators.graph.traversal import NEIGHBOR_COLUMNS
from semgraph.operators.namespaces import count_rows_by_namespace
from semgraph.operators.people import upsert_people
from semgraph.operators.vector.changes import replay_items
from semgraph.plans.hybrid import get_joinable_tables
from semgraph.plans.vector_writes import validate_vector_writes
from semgraph.runtime import run_concurrently
from semgraph.sources.tables import Tables
from semgraph.sources.versions import VersionedFolder, publish


def store_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all logged writes, commit them as one store and return its row counts per namespace.

    Rejected writes go to ``refused_calls``, ``refused_people`` and ``refused_items``. Other jobs
    read the updated store when ``out_dir`` is listed first among their input folders.
    """
    return count_rows_by_namespace(
        Tables(spark, _apply_logged_writes(Tables(spark, data_dir), out_dir).path).store
    )


def store_update_and_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the writes as in ``store_update``, then run the hybrid searches on the written store.

    Returns one row per hit and neighbor. A hit's ``ref`` is its id, or its item's ``seq`` if the id
    was generated, and is the tiebreaker for equal scores. Rejected requests go to ``refused``.
    """
    input_tables = Tables(spark, data_dir)
    folder = _apply_logged_writes(input_tables, out_dir)
    store = Tables(spark, folder.path)
    # No call can reference a generated id yet, so it is safe to prefix its seq as a tiebreaker.
    prefixed_id = expr("concat_ws(' ', fresh_seq, vector_id)")
    hits, rejected = hybrid.hybrid_search(
        input_tables.calls("search_requests", "hybrid").withColumn(
            "include_vector", lit(False)
        ),
        store.graph,
        folder.read("vectors").withColumn("vector_id", prefixed_id),
        get_joinable_tables(store),
        records=True,
    )
    folder.commit({"refused": rejected})
    return hits.selectExpr(
        "request_id",
        "rank",
        "int(neighbor_no) AS neighbor_no",
        "substring_index(vector_id, ' ', 1) AS ref",
        "score",
        "metadata",
        "people_row.region",
        "people_row.role",
        *(f"neighbor.{column}" for column in NEIGHBOR_COLUMNS),
    )


def _apply_logged_writes(tables: Tables, out_dir: str | None) -> VersionedFolder:
    def apply_graph_changes() -> dict[str, DataFrame]:
        calls, rejected_calls = validate_graph_calls(
            tables.calls("graph_changes"), tables.spaces
        )
        upserts = calls.where("op = 'upsert_person'")
        people, rejected_people = upsert_people(
            tables.read("people"), upserts, tables.spaces
        )
        graph = replay_changes(tables.graph, calls)
        updated = {"nodes": graph.nodes, "edges": graph.edges, "people": people}
        return updated | {
            "refused_calls": rejected_calls,
            "refused_people": rejected_people,
        }

    def apply_vector_changes() -> dict[str, DataFrame]:
        items, rejected_items = validate_vector_writes(tables)
        return {
            "vectors": replay_items(tables.vectors, items),
            "refused_items": rejected_items,
        }

    graph_tables, vector_tables = run_concurrently(
        tables.spark, apply_graph_changes, apply_vector_changes
    )
    return publish(
        tables.spark, out_dir, spaces=tables.spaces, **graph_tables, **vector_tables
    )
