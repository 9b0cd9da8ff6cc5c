"""Last-write-wins deduplication backed by Spark's state store."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def keep_running_max_by_key(stream: DataFrame, key: str, rank: str) -> DataFrame:
    """Emit rows that set a new maximum ``rank`` for their ``key``, at most one per key per batch.

    ``key`` and ``rank`` are SQL expressions for a non-null string and integer, respectively. Stale
    and duplicate rows are dropped, so a sink only needs to keep the last row it received per key.

    State holds only the maximum rank per key, not the row. Rows are deduplicated within each Arrow
    batch before the shuffle to limit skew from hot keys. They are serialized to binary because
    pandas would conflate nulls with NaN.
    """
    arrow_schema = to_arrow_schema(stream.schema)

    def serialize_top_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(batch["_rank"].to_numpy())[::-1]
            keys = batch["_key"].dictionary_encode().indices.to_numpy()[order]
            top_rows = batch.take(order[np.unique(keys, return_index=True)[1]])
            rows = top_rows.select(arrow_schema.names).cast(arrow_schema)
            serialized = [
                rows.slice(i, 1).serialize().to_pybytes() for i in range(len(rows))
            ]
            yield top_rows.select(["_key", "_rank"]).append_column(
                "row", pa.array(serialized, pa.binary())
            )

    def update_state(
        _, chunks: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        max_rank, row = max(
            entry for chunk in chunks for entry in zip(chunk["_rank"], chunk["row"])
        )
        if not state.exists or max_rank > state.get[0]:
            state.update((int(max_rank),))
            yield pd.DataFrame({"row": [row]})

    def deserialize_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            buffers = map(pa.py_buffer, batch["row"].to_pylist())
            yield pa.concat_batches(
                [pa.ipc.read_record_batch(row, arrow_schema) for row in buffers]
            )

    return (
        stream.selectExpr("*", f"{key} AS _key", f"bigint({rank}) AS _rank")
        .mapInArrow(serialize_top_rows, "_key string, _rank bigint, row binary")
        .groupBy("_key")
        .applyInPandasWithState(
            update_state,
            "row binary",
            "rank bigint",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .mapInArrow(deserialize_rows, stream.schema)
    )
