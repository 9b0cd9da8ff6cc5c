import numpy as np
import pyarrow as pa

from semgraph import runtime
from semgraph.functions.matrices import to_lists
from semgraph.operators.vector import clustering, index


def test_query_is_materialized_once_regardless_of_pages_probed(spark, monkeypatch):
    measurements = []

    def spy_measure(df, *subsets, **metrics):
        measurements.append(runtime.measure(df, *subsets, **metrics))
        return measurements[-1]

    monkeypatch.setattr(clustering, "PAGE_ROWS", 20)
    embeddings = to_lists(
        np.random.default_rng(0).normal(size=(400, 16)).astype(np.float32)
    )
    table = pa.table(
        {"db_id": ["a"] * 400, "vector_id": np.arange(400), "embedding": embeddings}
    )
    vectors_df = spark.createDataFrame(table)
    queries_df = vectors_df.toDF("db_id", "request_id", "query_vector").selectExpr(
        "*", "5 AS k"
    )
    vector_index = index.VectorIndex.build(vectors_df)
    monkeypatch.setattr(index, "measure", spy_measure)
    assert vector_index._visits(queries_df, ["request_id"]).rows.count() > 4 * 400
    assert [measurement.rows.count() for measurement in measurements] == [400]
