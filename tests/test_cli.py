import pytest

from semgraph.cli import main
from semgraph.sources.versions import VersionedFolder
from tests.tables import read_table_rows, make_uuid, vector, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("semgraph.cli.build_session", lambda master: spark)


def test_job_commits_tables_and_result(spark, awkward, tmp_path):
    main(["vector_delete", awkward, "--out", str(tmp_path)])
    folder = VersionedFolder(spark, tmp_path)
    deleted = folder.read("report").first().deleted
    assert folder.read("result").count() + deleted == len(
        read_table_rows(awkward, "kg_vectors")
    )


def test_options_are_passed_to_job(awkward, capsys):
    options = '{"query": "SELECT :word AS echo", "parameters": {"word": "hello"}}'
    main(["graph_sql_report", awkward, "--options", options])
    assert "hello" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["graph_stats", awkward, "--options", '{"nonsense": 1}'])


def test_search_returns_vectors_upserted_by_previous_command(spark, tmp_path):
    base_row = {"db_id": "d", "seq": 1, "request_id": 1}
    input_dir = write_tables(
        tmp_path / "in",
        kg_spaces=[base_row],
        kg_vectors=[base_row | {"vector_id": make_uuid(1), "embedding": vector(1, 0)}],
        vector_changes=[
            base_row
            | {"op": "upsert", "vector_id": make_uuid(2), "embedding": vector(0, 1)}
        ],
        search_requests=[base_row | {"op": "nearest", "query_vector": vector(0, 1)}],
    )
    store_dir = str(tmp_path / "store")
    results_dir = str(tmp_path / "answers")
    main(["vector_batch_upsert", input_dir, "--out", store_dir])
    main(["nearest_neighbors", store_dir, input_dir, "--out", results_dir])
    hits = sorted(VersionedFolder(spark, results_dir).read("result").collect())
    assert [(hit.vector_id, hit.score) for hit in hits] == [
        (make_uuid(2), 0.0),
        (make_uuid(1), 1.0),
    ]
