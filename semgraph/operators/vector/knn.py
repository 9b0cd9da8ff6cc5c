"""Cosine top-k join, implemented as a blocked matrix multiplication.

Scores are double-precision cosine distances, rounded to six decimals before ranking. Ties are
broken by ascending ``vector_id``. Zero vectors have no direction and are never returned.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, StructField, StructType

from semgraph.functions.containment import match_matrix
from semgraph.functions.matrices import SCORE_SCALE, UnitRows, batch_slices
from semgraph.functions.variants import filter_mask, stored_terms
from semgraph.model import MAX_K
from semgraph.operators.blocks import BlockedInput, Tiling
from semgraph.operators.keyed import top_n_per_key

BLOCK_ROWS = 8192

HIT_COLUMNS = ["request_id", "rank", "vector_id", "score"]

# Optional query columns that filter candidates, mapped to the vector columns they require.
RESTRICTIONS = {
    "metadata_filter": ("metadata",),
    "exclude_id": (),
    "as_of": ("valid_from", "valid_to"),
    "cells": ("cell",),
}

# Takes query and vector indices within a tile and returns a mask of the pairs to exclude.
CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Candidates(NamedTuple):
    """Top-k hits per tile. ``final`` means no query spans multiple tiles, so no merge is needed."""

    rows: DataFrame
    final: bool


def nearest(
    queries: DataFrame,
    vectors: DataFrame,
    *,
    by: Sequence[str] = ("request_id",),
    keep: Sequence[str] = (),
    scope: Sequence[str] = ("db_id",),
) -> DataFrame:
    """Find the exact ``k`` nearest neighbors of each query among vectors in the same ``scope``.

    ``queries`` must have the key columns ``by``, a valid ``query_vector`` and a ``k`` of at most
    ``MAX_K``. These optional columns filter candidates before top-k selection:

    - ``metadata_filter``: only vectors whose ``metadata`` contains it;
    - ``exclude_id``: excludes the vector with this id;
    - ``as_of``: only versions with ``valid_from < as_of <= valid_to``;
    - ``cells``: only vectors whose ``cell`` is listed.

    Returns ``by``, ``k``, ``vector_id``, ``score``, ``rank`` and the ``keep`` columns of either
    input. An ``embedding`` listed in ``keep`` is null unless the query's ``include_vector`` is true.
    """
    hits, is_final = candidates(queries, vectors, by=by, keep=keep, scope=scope)
    return (
        hits
        if is_final
        else top_n_per_key(hits, by, "score, vector_id", MAX_K).where("rank <= k")
    )


def candidates(
    queries: DataFrame,
    vectors: DataFrame,
    *,
    by: Sequence[str],
    keep: Sequence[str] = (),
    scope: Sequence[str] = ("db_id",),
) -> Candidates:
    """Return the unmerged top ``k`` per tile, a superset of ``nearest``. ``k`` is not capped."""
    restrictions = [column for column in RESTRICTIONS if column in queries.columns]
    query_cols = _deduplicate(
        *by, "k", *(name for name in keep if name in queries.columns)
    )
    vector_cols = _deduplicate(
        "vector_id", *(name for name in keep if name not in queries.columns)
    )
    filter_cols = [
        column for restriction in restrictions for column in RESTRICTIONS[restriction]
    ]
    flag_cols = ["include_vector"] if "embedding" in vector_cols else []
    queries = queries.selectExpr(
        *_deduplicate(*scope, *query_cols, "query_vector", *restrictions, *flag_cols)
    )
    vectors = vectors.selectExpr(
        *_deduplicate(*scope, *vector_cols, "embedding", *filter_cols)
    )
    passthrough_cols = _deduplicate(*query_cols, *flag_cols)
    hit_fields = [
        StructField(name, queries.schema[name].dataType) for name in passthrough_cols
    ]
    hit_fields += StructType.fromDDL("score double, rank int")
    vector_fields = [vectors.schema[name] for name in vector_cols]

    def search_tile(query_block: pa.Table, stored: pa.Table) -> pa.Table:
        rows, columns, scores, ranks = _compute_tile_top_k(query_block, stored)
        hits = {name: query_block[name].take(rows) for name in passthrough_cols}
        hits |= {"score": scores, "rank": ranks}
        if flag_cols:
            return _group_hits_by_vector(
                pa.table(hits), columns, stored.select(vector_cols)
            )
        return pa.table(
            hits | {name: stored[name].take(columns) for name in vector_cols}
        )

    # Partition by version too: a single id can have an unbounded number of versions.
    vector_key = "vector_id, valid_from" if "as_of" in restrictions else "vector_id"
    left = BlockedInput(queries, ", ".join(by), BLOCK_ROWS)
    right = BlockedInput(vectors, vector_key, BLOCK_ROWS)
    if "metadata_filter" in restrictions:
        # Parse metadata in the JVM before replicating it to tiles, and only if a query needs it.
        left = replace(left, flags=filter_mask("metadata_filter"))
        terms_expr = f"IF(_flags = 0, NULL, {stored_terms('metadata', '_flags')})"
        right = replace(right, derived={"terms": terms_expr})
    tiling = Tiling(left, right, scope)
    if flag_cols:
        nested_schema = StructType(vector_fields).add(
            "hits", ArrayType(StructType(hit_fields))
        )
        hits = tiling.apply(search_tile, nested_schema).selectExpr(
            *vector_cols, "inline(hits)"
        )
        hits = hits.withColumn("embedding", expr("IF(include_vector, embedding, NULL)"))
    else:
        hits = tiling.apply(search_tile, StructType(hit_fields + vector_fields))
    hits = hits.select(*query_cols, *vector_cols, "score", "rank")
    return Candidates(
        hits, final=not tiling.splits_right and "cells" not in restrictions
    )


def _deduplicate(*names: str) -> list[str]:
    return list(dict.fromkeys(names))


def _group_hits_by_vector(
    hits: pa.Table, columns: np.ndarray, stored: pa.Table
) -> pa.Table:
    """Return one row per matched vector, with a list of ``hits`` for Spark to explode."""
    distinct, counts = np.unique(columns, return_counts=True)
    requested = columns[hits["include_vector"].fill_null(False).to_numpy()]
    embedding_indices = pa.array(distinct, mask=~np.isin(distinct, requested))
    sorted_hits = hits.take(np.argsort(columns, kind="stable"))
    fields = [column.combine_chunks() for column in sorted_hits.columns]
    entries = pa.StructArray.from_arrays(fields, sorted_hits.column_names)
    hit_lists = pa.ListArray.from_arrays(
        np.append(0, counts.cumsum()).astype(np.int32), entries
    )
    indices = {
        name: embedding_indices if name == "embedding" else distinct
        for name in stored.column_names
    }
    # Work in small batches: Arrow repeatedly doubles its buffer during take() on list columns.
    return pa.concat_tables(
        pa.table(
            {c: stored[c].take(indices[c][batch]) for c in indices}
            | {"hits": hit_lists[batch]}
        )
        for batch in batch_slices(max(len(distinct), 1))
    )


def _compute_tile_top_k(queries: pa.Table, vectors: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the query indices, vector indices, scores and ranks of a tile's top-k hits.

    Each hit is encoded as one integer sort key, ``score * len(vectors) + id_rank``, where
    ``id_rank`` is the vector's position in id order. This breaks ties by id and keeps selection
    linear regardless of duplicates. Each probed cell contributes up to ``k`` hits per query, so
    buffered hits are pruned periodically.
    """
    unit_vectors = UnitRows.of(vectors["embedding"])
    unit_queries = UnitRows.of(queries["query_vector"])
    id_order = pc.sort_indices(vectors["vector_id"]).to_numpy().astype(np.int64)
    id_ranks = np.argsort(id_order)
    limits = queries["k"].to_numpy()
    filters = list(_build_candidate_filters(queries, vectors))
    num_vectors = len(vectors)
    stride = (2 * int(SCORE_SCALE) + 1) * num_vectors
    buffered = [np.empty(0, np.int64)]
    num_pending = 0
    prune_threshold = limits.sum()
    for rows, columns in _iter_scoring_groups(
        queries, vectors, np.flatnonzero(unit_vectors.nonzero)
    ):
        block = unit_vectors.take(columns)
        for batch in batch_slices(len(rows), len(columns)):
            batch_rows = rows[batch]
            codes = block.dots(unit_queries[batch_rows] * -SCORE_SCALE)
            codes += SCORE_SCALE + 0.5
            np.floor(codes, out=codes)
            codes *= num_vectors
            codes += id_ranks[columns]
            for is_excluded in filters:
                np.putmask(codes, is_excluded(batch_rows, columns), np.inf)
            hit_rows, top_codes = _top_k_per_row(codes, limits[batch_rows])
            buffered.append(batch_rows[hit_rows] * stride + top_codes)
            num_pending += len(top_codes)
            if num_pending > prune_threshold:
                buffered = [_top_k_per_query(buffered, limits, stride)[0]]
                num_pending = 0
    top_codes, ranks = _top_k_per_query(buffered, limits, stride)
    rows, codes = np.divmod(top_codes, stride)
    scores, columns = np.divmod(codes, num_vectors)
    return rows, id_order[columns], scores / SCORE_SCALE, ranks


def _top_k_per_query(
    buffered: list[np.ndarray], limits: np.ndarray, stride: int
) -> tuple[np.ndarray, ...]:
    """Return the ``limits[i]`` smallest codes of each query ``i``, ascending, and their ranks.

    The codes of query ``i`` lie in ``[i * stride, (i + 1) * stride)``.
    """
    codes = np.concatenate(buffered)
    codes.sort()
    starts = np.searchsorted(codes, np.arange(len(limits) + 1) * stride)
    counts = np.clip(limits, 0, np.diff(starts))
    offsets = np.arange(counts.sum()) - (counts.cumsum() - counts).repeat(counts)
    return codes[starts[:-1].repeat(counts) + offsets], offsets + 1


def _top_k_per_row(
    codes: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and values of the ``limits[i]`` smallest finite entries per row ``i``."""
    max_k = min(limits.max(), codes.shape[1])
    codes.partition(max_k - 1, axis=1)
    top_codes = np.sort(codes[:, :max_k], axis=1)
    mask = np.isfinite(top_codes) & (np.arange(max_k) < limits[:, None])
    return np.nonzero(mask)[0], top_codes[mask].astype(np.int64)


def _iter_scoring_groups(
    queries: pa.Table, vectors: pa.Table, valid_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and vector indices to score, for the whole tile or for each probed cell."""
    if "cells" not in queries.column_names:
        if len(valid_indices):
            yield np.arange(len(queries)), valid_indices
        return
    cells = vectors["cell"].to_numpy()[valid_indices]
    probed_cells = pc.list_flatten(queries["cells"]).to_numpy()
    query_indices = pc.list_parent_indices(queries["cells"]).to_numpy()
    for cell in np.intersect1d(cells, probed_cells):
        yield query_indices[probed_cells == cell], valid_indices[cells == cell]


def _build_candidate_filters(
    queries: pa.Table, vectors: pa.Table
) -> Iterator[CandidateFilter]:
    def has_values(name: str) -> bool:
        return name in queries.column_names and queries[name].null_count < len(queries)

    if has_values("metadata_filter"):
        filters = pc.unique(queries["metadata_filter"])
        filter_indices = pc.index_in(queries["metadata_filter"], filters).to_numpy()
        documents = vectors["metadata"].to_pylist()
        terms = vectors["terms"].combine_chunks()
        match_bitmap = match_matrix(filters.to_pylist(), documents, terms, packed=True)
        bits = (128 >> np.arange(len(vectors)) % 8).astype(np.uint8)
        yield lambda rows, columns: (
            match_bitmap[np.ix_(filter_indices[rows], columns // 8)] & bits[columns]
        ) == 0
    if has_values("exclude_id"):
        ids = vectors["vector_id"].combine_chunks()
        id_indices = pc.index_in(ids, ids).to_numpy()
        excluded = pc.index_in(queries["exclude_id"], ids).fill_null(-1).to_numpy()
        yield lambda rows, columns: excluded[rows, None] == id_indices[columns]
    if has_values("as_of"):
        as_of = queries["as_of"].to_numpy()[:, None]
        starts = vectors["valid_from"].to_numpy()
        ends = vectors["valid_to"].to_numpy()
        yield lambda rows, cols: (as_of[rows] <= starts[cols]) | (
            as_of[rows] > ends[cols]
        )
