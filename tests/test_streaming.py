import math

import pytest
from semgraph.sources.schemas import get_schema
from semgraph.sources.tables import from_rows
from semgraph.sources.versions import VersionedFolder
from semgraph.streaming.runner import run_available_now, replay_as_stream
from semgraph.streaming.vectors import load_upserts
from tests.brute_force import normalize_uuid, is_valid
from tests.models import WRITE_OPS, decode_embedding
from tests.tables import read_ordered_calls, read_table_rows, make_uuid


def find_invalid_items(folder, *ops):
    namespace_ids = {
        namespace.db_id for namespace in read_table_rows(folder, "kg_spaces")
    }
    for item in read_ordered_calls(folder, "vector_changes", *ops):
        can_insert = item.op in ("upsert", "insert")
        needs_vector = can_insert or item.op == "update" and item.embedding is not None
        is_id_valid = (
            normalize_uuid(item.vector_id) or can_insert and not item.vector_id
        )
        if (
            item.db_id not in namespace_ids
            or not is_id_valid
            or needs_vector
            and not is_valid(item.embedding)
        ):
            yield item.seq


def find_incomplete_calls(folder):
    namespace_ids = {
        namespace.db_id for namespace in read_table_rows(folder, "kg_spaces")
    }
    for call in read_ordered_calls(
        folder, "graph_changes", "create_entity", "create_relationship"
    ):
        required_values = (
            [call.name]
            if call.op == "create_entity"
            else [call.target_id, call.relation or None]
        )
        if call.db_id not in namespace_ids or None in (
            call.entity_id,
            *required_values,
        ):
            yield call.seq


def find_invalid_hybrid_requests(folder):
    embeddings = {
        (v.db_id, v.vector_id): v.embedding
        for v in read_table_rows(folder, "kg_vectors")
    }
    for r in read_ordered_calls(folder, "search_requests", "hybrid"):
        source_embedding = embeddings.get((r.db_id, normalize_uuid(r.source_id)))
        query = source_embedding if r.query_vector is None else r.query_vector
        columns = {condition["key"] for condition in r.conditions or []}
        is_join_valid = (
            not r.join_table
            or r.join_table == "people"
            and columns <= {"region", "role"}
        )
        if not (
            is_valid(query)
            and any(query)
            and is_join_valid
            and r.depth in (None, 1, 2, 3, 4, 5)
        ):
            yield r.request_id


def get_expected_quarantine(job_name, folder):
    """Return a streaming job's quarantine table, ID column and expected IDs, if it has one."""
    embed_calls = read_ordered_calls(folder, "embed_calls")
    invalid_response_ids = [
        c.text_id
        for c in embed_calls
        if decode_embedding(c)[0] not in ("ok", "no_reply")
    ]
    queries = {
        r.request_id: r.query_vector
        for r in read_ordered_calls(folder, "search_requests", "nearest")
    }
    invalid_query_ids = [
        id_ for id_, query in queries.items() if not (is_valid(query) and any(query))
    ]
    return {
        "stream_vector_upserts": (
            "quarantine",
            "seq",
            [*find_invalid_items(folder, "upsert")],
        ),
        "stream_vector_changes": (
            "quarantine",
            "seq",
            [*find_invalid_items(folder, *WRITE_OPS)],
        ),
        "stream_embedding_cache": ("quarantine", "text_id", invalid_response_ids),
        "stream_nearest_neighbors": ("refused", "request_id", invalid_query_ids),
        "stream_hybrid_search": (
            "refused",
            "request_id",
            [*find_invalid_hybrid_requests(folder)],
        ),
        "stream_graph_ingest": ("quarantine", "seq", [*find_incomplete_calls(folder)]),
    }.get(job_name)


def test_state_store_discards_stale_upserts_across_restarts(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    namespaces_df = from_rows(spark, "kg_spaces", [{"db_id": "d"}])

    def ingest_batch(*items):
        rows = [
            {
                "seq": seq,
                "db_id": "d",
                "op": "upsert",
                "vector_id": id_,
                "embedding": embedding,
            }
            for seq, id_, embedding in items
        ]
        from_rows(spark, "vector_changes", rows).repartition(2).write.parquet(
            input_dir, "append"
        )
        stream_df = spark.readStream.schema(get_schema("vector_changes")).parquet(
            input_dir
        )
        run_available_now(
            load_upserts(
                stream_df, namespaces_df, VersionedFolder(spark, output_dir), dim=2
            )
        )

    large_seq = 2**60 + 1
    invalid_item = (7, make_uuid(1), [math.nan, None])
    ingest_batch(
        *((seq, make_uuid(1), [seq, 0]) for seq in range(100, 600)),
        (large_seq, None, [1, 1]),
        invalid_item,
    )
    ingest_batch(
        (50, make_uuid(1).upper(), [50, 0]),
        (large_seq, None, [1, 1]),
        (5, make_uuid(2), [5, 0]),
        invalid_item,
    )
    ingest_batch(
        (599, make_uuid(1), [599, 0]),
        (4, make_uuid(2), [4, 0]),
        (6, make_uuid(2), [6, 0]),
    )

    folder = VersionedFolder(spark, output_dir)
    current_df = folder.read("vectors").select("seq", "embedding", "fresh_seq")
    expected = [
        (6, [6, 0], None),
        (599, [599, 0], None),
        (large_seq, [1, 1], large_seq),
    ]
    assert sorted(current_df.collect()) == expected
    all_written_rows = spark.read.parquet(f"{output_dir}/data/*/vectors").collect()
    assert sorted(row.seq for row in all_written_rows) == [5, 6, 599, large_seq]
    (quarantined_row,) = folder.read("quarantine").collect()
    assert (
        math.isnan(quarantined_row.embedding[0])
        and quarantined_row.embedding[1] is None
    )
    state_df = (
        spark.read.format("statestore")
        .load(f"{output_dir}/checkpoint")
        .select("value.groupState.*")
    )
    assert sorted(state_df.collect()) == [(6,), (7,), (599,), (large_seq,)]


def test_replay_includes_rows_with_null_arrival_time(spark):
    log_df = spark.range(9).selectExpr(
        "id", "timestamp_seconds(nullif(id, 4)) AS received_at"
    )
    folder = VersionedFolder(spark)
    replay_as_stream(log_df, folder)
    assert (
        sorted(spark.read.parquet(f"{folder.path}/inbox").collect()) == log_df.collect()
    )
