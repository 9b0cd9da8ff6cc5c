"""Jaccard similarity of the neighbourhoods of given entity pairs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit

from semgraph.model import MAX_DEPTH
from semgraph.operators.graph.landmarks import find_landmarks, surroundings
from semgraph.operators.graph.paths import shortest_paths
from semgraph.operators.graph.traversal import reach
from semgraph.operators.graph.walks import Searchable
from semgraph.operators.keyed import count_shared_members
from semgraph.runtime import (
    Measured,
    run_concurrently,
    prepare_skew_join_side,
    materialize,
)

_COUNT_COLUMNS = ["size_a", "size_b", "shared"]
_SIDE_ID_COLUMNS = {"a": "entity_id", "b": "other_id"}
# Number of landmarks that fit in one bitmask word, at one bit per possible radius.
_LANDMARKS_PER_WORD = 63 // MAX_DEPTH


def neighbor_overlap(graph: Searchable, pairs: DataFrame) -> DataFrame:
    """Compare the neighbours within ``depth`` of each pair's ``entity_id`` and ``other_id``.

    Adds ``size_a``, ``size_b``, ``shared`` and ``similarity``. Neighbours are deduplicated by id;
    those with a null id are counted individually. Pairs with an ``as_of`` each read their own
    graph snapshot, so they cannot share landmarks.
    """
    multi_hop_pairs = pairs.where("depth > 1")
    if (
        "as_of" in pairs.columns
        or (landmarks := find_landmarks(graph, multi_hop_pairs)).is_empty
    ):
        overlap_counts = _count_overlap_directly(graph, pairs)
    else:
        landmark_pairs = multi_hop_pairs.join(landmarks.for_join, "db_id", "left_semi")
        non_landmark_pairs = multi_hop_pairs.join(
            landmarks.for_join, "db_id", "left_anti"
        )
        overlap_counts = DataFrame.unionByName(
            *run_concurrently(
                pairs.sparkSession,
                partial(
                    _count_overlap_directly,
                    graph,
                    non_landmark_pairs.unionByName(pairs.where("depth = 1")),
                ),
                partial(_count_overlap_by_bitmask, graph, landmark_pairs, landmarks),
            )
        )
    similarity_expr = "shared / greatest(size_a + size_b - shared, 1) AS similarity"
    return overlap_counts.selectExpr(*pairs.columns, *_COUNT_COLUMNS, similarity_expr)


def _build_neighbor_requests(pairs: DataFrame) -> DataFrame:
    entity_ids = explode(array(*_SIDE_ID_COLUMNS.values()))
    return pairs.withColumns({"entity_id": entity_ids, "relation": lit("")})


def _get_member_entities(
    graph: Searchable, vertices: DataFrame, join_key: str
) -> DataFrame:
    """Filter the vertices to entities and add ``member``, their deduplication key."""
    member_expr = "nvl(concat('id:', entity_id), string(node_key)) AS member"
    return vertices.join(
        graph.entities.selectExpr(f"node_key AS {join_key}", member_expr), join_key
    )


def _count_overlap_directly(graph: Searchable, pairs: DataFrame) -> DataFrame:
    searches, reachable = reach(graph, _build_neighbor_requests(pairs))
    members = _get_member_entities(graph, reachable, "node_key").selectExpr(
        "search AS set_id", "member"
    )
    overlap_counts = _add_overlap_counts(
        pairs, searches.rows, materialize(members.distinct())
    )
    return overlap_counts.selectExpr(*pairs.columns, *_COUNT_COLUMNS)


def _add_overlap_counts(
    pairs: DataFrame, searches: DataFrame, members: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add each side's set id, set size and ``extra_columns``, plus the shared member count."""
    scope_columns = ["db_id", "depth", *({"as_of"} & {*pairs.columns})]
    set_sizes = searches.join(
        members.groupBy(expr("set_id AS search")).count(), "search", "left"
    )
    for side, id_column in _SIDE_ID_COLUMNS.items():
        source_columns = {
            "set": "search",
            "size": "count",
            **{name: name for name in extra_columns},
        }
        alias_exprs = [
            f"{source} AS {name}_{side}" for name, source in source_columns.items()
        ]
        side_sizes = set_sizes.selectExpr(
            *scope_columns, f"entity_id AS {id_column}", *alias_exprs
        )
        pairs = pairs.join(side_sizes, [id_column, *scope_columns], "left")
    pairs = materialize(pairs)
    set_columns = ["set_a", "size_a", "set_b", "size_b"]
    shared_counts = count_shared_members(
        pairs.select(set_columns).dropna().distinct(), members
    )
    return pairs.join(shared_counts, set_columns, "left").fillna(0, _COUNT_COLUMNS)


def _count_overlap_by_bitmask(
    graph: Searchable, pairs: DataFrame, landmarks: Measured
) -> DataFrame:
    """Count overlap without enumerating, per pair, the members reached through landmarks.

    Each bit represents a ball: the vertices within a given radius of a landmark. A member's
    ``mask`` encodes the balls that contain it and a search's ``signature`` those it enters, so the
    search reaches the member if their bitwise AND is non-zero. Members are counted in groups with
    the same mask. Only members outside a search's balls are enumerated.
    """
    searches, local_nodes, landmark_entries, balls = surroundings(
        graph, _build_neighbor_requests(pairs), landmarks
    )
    word_indices = range(-(-landmarks.metrics["slots"] // _LANDMARKS_PER_WORD))

    def build_bitmask_expr(radius_bits: str) -> str:
        shifted_bits = (
            f"shiftleft({radius_bits}, slot % {_LANDMARKS_PER_WORD} * {MAX_DEPTH})"
        )
        word_exprs = (
            f"bit_or(IF(slot DIV {_LANDMARKS_PER_WORD} = {word}, {shifted_bits}, 0L))"
            for word in word_indices
        )
        return f"array({', '.join(word_exprs)})"

    def build_mask_predicate(signature_column: str) -> str:
        return f"({' | '.join(f'(mask[{word}] & {signature_column}[{word}])' for word in word_indices)}) != 0"

    mask_expr = build_bitmask_expr(f"(2L << {MAX_DEPTH}) - (1L << hops)")
    masks = _get_member_entities(graph, balls, "node").groupBy("member", "db_id")
    masks = materialize(masks.agg(expr(f"{mask_expr} AS mask")))
    signature_expr = expr(f"{build_bitmask_expr('1L << radius')} AS signature")
    signatures = materialize(
        searches.rows.join(
            landmark_entries.groupBy("search").agg(signature_expr), "search", "left"
        )
    )
    residual_members = materialize(
        _get_member_entities(graph, local_nodes.select("search", "node"), "node")
        .join(signatures, "search")
        .join(masks, ["member", "db_id"], "left")
        .where(f"({build_mask_predicate('signature')}) IS NOT TRUE")
        .selectExpr("search AS set_id", "db_id", "mask", "member")
        .distinct()
    )
    residual_counts = materialize(
        _add_overlap_counts(
            pairs, signatures, residual_members.select("set_id", "member"), "signature"
        )
    )
    ball_members = masks.selectExpr("-1L AS set_id", "db_id", "mask", "member")
    mask_counts = prepare_skew_join_side(
        ball_members.union(residual_members).groupBy("set_id", "db_id", "mask").count()
    )
    pair_key = ["db_id", "depth", "set_a", "set_b", "signature_a", "signature_b"]
    keyed_counts = residual_counts.selectExpr(
        "*", f"struct({', '.join(pair_key)}) AS pair"
    )
    in_a = build_mask_predicate("signature_a")
    in_b = build_mask_predicate("signature_b")
    landmark_counts = (
        keyed_counts.select("pair", *pair_key)
        .distinct()
        .selectExpr(
            "*", "stack(3, 'a', set_a, 'b', set_b, 'all', -1L) AS (side, set_id)"
        )
        .join(mask_counts, ["set_id", "db_id"])
        .groupBy("pair")
        .agg(
            expr(f"sum(IF(side = 'all' AND {in_a}, count, 0)) AS more_size_a"),
            expr(f"sum(IF(side = 'all' AND {in_b}, count, 0)) AS more_size_b"),
            expr(
                f"""sum(IF((side = 'a' OR {in_a}) AND (side = 'b' OR {in_b}), count, 0))
                       AS more_shared"""
            ),
        )
    )
    total_exprs = [
        f"{column} + nvl(more_{column}, 0) AS {column}" for column in _COUNT_COLUMNS
    ]
    counts_with_starts = keyed_counts.join(landmark_counts, "pair", "left").selectExpr(
        *pairs.columns, *total_exprs
    )
    return _exclude_unreached_starts(graph, pairs, counts_with_starts)


def _exclude_unreached_starts(
    graph: Searchable, pairs: DataFrame, overlap_counts: DataFrame
) -> DataFrame:
    """Adjust the counts so a start id is its own neighbour only if a trail leads back to it."""
    endpoints = {
        "a": "entity_id, entity_id",
        "b": "other_id, other_id",
        "ab": "entity_id, other_id",
    }
    endpoints_expr = (
        f"stack(3, {', '.join(endpoints.values())}) AS (entity_id, other_id)"
    )
    trails = shortest_paths(
        graph, pairs.selectExpr("db_id", "depth", endpoints_expr).distinct()
    )
    for suffix, id_columns in endpoints.items():
        reachability = trails.selectExpr(
            "db_id",
            "depth",
            f"array({endpoints['ab']}) AS ids",
            f"hops IS NOT NULL AS linked_{suffix}",
        )
        overlap_counts = overlap_counts.withColumn("ids", expr(f"array({id_columns})"))
        overlap_counts = overlap_counts.join(reachability, ["db_id", "depth", "ids"])
    overcount_a, overcount_b = (
        f"int(size_{side} > 0 AND NOT linked_{side})" for side in _SIDE_ID_COLUMNS
    )
    overcount_shared = f"IF(entity_id = other_id, {overcount_a}, IF(linked_ab, {overcount_a} + {overcount_b}, 0))"
    return overlap_counts.selectExpr(
        *pairs.columns,
        f"size_a - {overcount_a} AS size_a",
        f"size_b - {overcount_b} AS size_b",
        f"shared - {overcount_shared} AS shared",
    )
