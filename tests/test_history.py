from semgraph.operators.vector.history import (
    END,
    build_version_history,
    get_visible_versions,
)
from tests.usage import count_shuffled_records


def test_shuffles_only_changed_or_requested_vectors(many_keys):
    vectors_df, keys_df = many_keys
    history_df = build_version_history(
        vectors_df, keys_df.selectExpr("*", "'delete' AS op")
    )
    assert count_shuffled_records(history_df, "embedding") <= 50
    assert (
        sorted(row.valid_to for row in history_df.collect())
        == [*range(50)] + [END] * 1950
    )
    visible_df = get_visible_versions(
        keys_df.selectExpr("db_id", "vector_id AS id", "seq"), history_df, "id"
    )
    assert count_shuffled_records(visible_df, "embedding") <= 150
    assert {row.seq: row.embedding for row in visible_df.collect()} == {
        n: [1, n] for n in range(50)
    }
