from semgraph.model import VECTOR_KEY
from semgraph.operators.vector.search import build_anchor_queries
from semgraph.sources.versions import Merge, publish
from tests.usage import count_shuffled_records


def test_merge_on_read_shuffles_only_changed_rows(spark, many_keys, tmp_path):
    vectors_df, keys_df = many_keys
    folder = publish(spark, tmp_path, vectors=vectors_df)
    changes_df = keys_df.selectExpr("* EXCEPT (seq)", "seq < 20 AS removed")
    folder.commit({"vectors": Merge(changes_df, VECTOR_KEY)})
    merged_df = folder.read("vectors")
    assert count_shuffled_records(merged_df, "embedding") <= 100
    assert sorted(row.embedding[1] for row in merged_df.collect()) == [*range(20, 2000)]


def test_resolves_anchor_vectors_for_large_request_batch(many_keys):
    vectors_df, keys_df = many_keys
    requests_df = keys_df.selectExpr(
        "seq", "db_id", "upper(vector_id) AS source_id", "3 AS k"
    )
    queries = build_anchor_queries(requests_df, vectors_df).collect()
    assert {row.seq: row.query_vector for row in queries} == {
        n: [1, n] for n in range(50)
    }
