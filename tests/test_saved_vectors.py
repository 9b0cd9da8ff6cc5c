import json
import re
import shutil

import pytest

from semgraph import runtime
from semgraph.operators.vector import saved
from semgraph.operators.vector.saved import SavedVectors
from semgraph.sources.tables import empty_table, from_rows
from semgraph.sources.versions import VersionedFolder
from tests.tables import make_uuid
from tests.test_containment import (
    EDGE_CASE_JSON_TEXTS,
    COMMON_JSON_TEXTS,
    assert_matches,
    nested,
    generate_json_texts,
)
from tests.test_saved_graph import get_final_plan

VECTOR_COUNT = 300


@pytest.fixture(scope="module")
def notes_folder(spark, tmp_path_factory):
    """Save vectors of kind "note", half flagged even. A second namespace reuses the first ID."""
    path = tmp_path_factory.mktemp("notes") / "saved"
    rows = [
        {
            "db_id": db_id,
            "vector_id": make_uuid(n),
            "embedding": [n, 0],
            "metadata": json.dumps({"kind": "note", "even": n % 2 == 0, "n": n}),
        }
        for db_id, count in (("d", VECTOR_COUNT), ("other", 1))
        for n in range(count)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(saved, "SHELF_POSTINGS", 20)
        SavedVectors.save(
            VersionedFolder(spark, path), from_rows(spark, "kg_vectors", rows)
        )
    return path


@pytest.fixture(scope="module")
def notes(spark, notes_folder):
    return SavedVectors.open(VersionedFolder(spark, notes_folder))


def make_requests(spark, *requests):
    rows = [
        {"request_id": n, "db_id": "d"} | request for n, request in enumerate(requests)
    ]
    return from_rows(spark, "search_requests", rows)


def filters(spark, *texts):
    return make_requests(spark, *({"metadata_filter": text} for text in texts))


def ids(df):
    return sorted(row.vector_id for row in df.collect())


def corrupt_files(files):
    for file in files:
        file.write_text("corrupted on purpose, made up for the test")


def test_common_and_edge_case_json_follows_containment_rules(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(saved, "SHELF_POSTINGS", 3)
    nested_texts = [nested(6, "1"), nested(6, "1, 2"), nested(2, "")]
    texts = [
        *dict.fromkeys(
            [
                *COMMON_JSON_TEXTS,
                *EDGE_CASE_JSON_TEXTS,
                *nested_texts,
                *generate_json_texts(60),
            ]
        )
    ]
    rows = [
        {"db_id": "d", "vector_id": str(n), "embedding": [1], "metadata": text}
        for n, text in enumerate(texts)
    ]
    vectors = SavedVectors.save(
        VersionedFolder(spark), from_rows(spark, "kg_vectors", rows)
    )
    matches_df = vectors.matching(filters(spark, *texts, *texts))
    assert_matches(
        matches_df.selectExpr("metadata_filter", "int(vector_id) AS vector_id"), texts
    )


def test_frequent_term_postings_are_split_across_shards(notes):
    shard_sizes = notes.postings.rows.groupBy("shelf").count().collect()
    assert notes.terms.rows.agg({"parts": "max"}).first()[0] == VECTOR_COUNT // 20
    assert max(count for _, count in shard_sizes) < 40


def test_single_and_missing_term_filters_skip_metadata_scan(
    spark, notes_folder, tmp_path
):
    copy_dir = shutil.copytree(notes_folder, tmp_path / "copy")
    corrupt_files(record_files := [*copy_dir.glob("catalogue/*/records/*.parquet")])
    requests_df = filters(spark, '{"even": true}', '{"kind": "note", "n": -1}', None)
    matches_df = SavedVectors.open(VersionedFolder(spark, copy_dir)).matching(
        requests_df
    )
    assert record_files and ids(matches_df) == [
        make_uuid(n) for n in range(0, VECTOR_COUNT, 2)
    ]


def test_filter_reads_only_the_buckets_for_its_rarest_term(
    spark, notes, notes_folder, tmp_path
):
    record_df = notes.records.rows.where(f"contains(shelf, '{make_uuid(8)}')")
    required_file = record_df.selectExpr("input_file_name()").first()[0]
    copy_dir = shutil.copytree(notes_folder, tmp_path / "copy")
    corrupt_files(
        other_files := [
            f
            for f in copy_dir.glob("catalogue/*/records/*.parquet")
            if f.name not in required_file
        ]
    )
    requests_df = filters(spark, '{"kind": "note", "even": true, "n": 8.0}')
    matches_df = SavedVectors.open(VersionedFolder(spark, copy_dir)).matching(
        requests_df
    )
    assert len(other_files) > runtime.FEW_FILES and ids(matches_df) == [make_uuid(8)]


def test_large_filter_batch_avoids_saved_table_shuffles_and_python_udfs(
    spark, notes, capsys, nothing_is_small
):
    matches_df = notes.matching(
        filters(spark, '{"kind": "note", "even": false}', '{"even": true}')
    )
    plan = get_final_plan(matches_df, capsys)
    operators = " ".join(re.findall(r"- (?:\*\(\d+\) )?(\w+)", plan))
    bucketed_join_pattern = (
        r"SortMergeJoin(?: Sort| Project| Filter| ColumnarToRow)* FileScan"
    )
    assert (
        len(re.findall(bucketed_join_pattern, operators))
        == operators.count("FileScan")
        == 2
    )
    assert "Python" not in plan and "embedding" not in plan
    assert ids(matches_df) == [make_uuid(n) for n in range(VECTOR_COUNT)]


def test_id_lookups_are_namespace_scoped_and_case_insensitive(spark, notes):
    requests_df = make_requests(
        spark,
        {"op": "get", "source_id": make_uuid(3).upper(), "include_vector": True},
        {"op": "get", "source_id": make_uuid(3), "db_id": "other"},
        {"op": "get", "source_id": "no uuid"},
        {"op": "cosine", "source_id": make_uuid(3), "other_id": make_uuid(5)},
        {"op": "cosine", "source_id": make_uuid(3), "other_id": make_uuid(0)},
        {"op": "cosine", "source_id": make_uuid(3)},
        {"op": "by_id", "source_id": make_uuid(3)},
    )
    assert sorted(notes.look_up(requests_df).collect()) == [
        (0, "get", True, '{"kind": "note", "even": false, "n": 3}', [3, 0], None),
        (1, "get", False, None, None, None),
        (2, "get", False, None, None, None),
        (3, "cosine", True, None, None, 1),
        (4, "cosine", True, None, None, 0),
        (5, "cosine", False, None, None, None),
    ]


def test_saved_empty_table_returns_no_results(spark):
    vectors = SavedVectors.save(
        VersionedFolder(spark), empty_table(spark, "kg_vectors")
    )
    assert ids(vectors.matching(filters(spark, "{}", '{"a": 1, "b": 2}'))) == []
    assert (
        ids(
            vectors.named(
                make_requests(spark, {"source_id": make_uuid(1)}), "source_id"
            )
        )
        == []
    )
