from semgraph.operators.vector.changes import delete_vectors
from semgraph.operators.vector.search import filter_requested_vectors
from tests.usage import count_shuffled_records


def test_large_batch_shuffles_only_referenced_vectors(many_keys):
    vectors_df, keys_df = many_keys
    result_dfs = *delete_vectors(vectors_df, keys_df), filter_requested_vectors(
        vectors_df, keys_df, "vector_id"
    )
    for df, expected in zip(result_dfs, (range(50, 2000), range(50), range(50))):
        assert count_shuffled_records(df, "embedding") <= 50
        assert sorted(row.embedding[1] for row in df.collect()) == [*expected]
