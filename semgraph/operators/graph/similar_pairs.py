"""Set-similarity self-join on entity neighbourhoods, without an all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from semgraph.model import Graph
from semgraph.operators.blocks import PART_ROWS, SaltedTable
from semgraph.operators.graph.walks import to_bidirectional_edges
from semgraph.operators.keyed import count_shared_members, with_running_aggregate
from semgraph.runtime import prepare_skew_join_side, materialize, measure


def find_similar_pairs(
    graph: Graph, threshold: float = 0.5, min_shared: int = 2
) -> DataFrame:
    """Find all entity pairs whose neighbour sets have exact Jaccard similarity >= ``threshold``.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection").
    With direct neighbours sorted by ascending frequency, two lists can only reach the threshold
    if their prefixes overlap. Hubs sort last and so generate no candidate pairs, but they count
    like any other neighbour during candidate verification.
    """
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    numerator = ratio.numerator
    denominator = ratio.denominator

    def build_overlap_filter(shared: str, size_a: str, size_b: str) -> str:
        jaccard = f"({shared}) * {numerator + denominator} >= {numerator} * ({size_a} + {size_b})"
        return f"{shared} >= {min_shared} AND {jaccard}"

    members = materialize(
        to_bidirectional_edges(graph.entity_edges)
        .selectExpr("node AS set_id", "next AS member")
        .distinct()
    )
    set_sizes = measure(members.groupBy("set_id").agg(expr("count(*) AS size")))
    members_with_counts = members.join(
        set_sizes.for_join.where(f"size >= {min_shared}"), "set_id"
    ).join(
        set_sizes.for_join.selectExpr("set_id AS member", "size AS popularity"),
        "member",
    )
    # Positional filter: the suffix length at the first shared neighbour bounds the overlap.
    ranked = with_running_aggregate(
        members_with_counts.selectExpr("*", "pmod(xxhash64(member), 1024) AS salt"),
        "earlier",
        "sum",
        "1",
        keys=["set_id"],
        order=["popularity", "salt", "member"],
        slices=[f"IF(size > {PART_ROWS}, popularity * 1024 + salt, 0)"],
    )
    prefixes = materialize(
        ranked.where("popularity > 1")
        .selectExpr("member", "set_id", "size", "size - earlier AS rest")
        .where(f"rest >= {min_shared} AND rest * {denominator} >= {numerator} * size")
    )
    index_prefixes = prefixes.where(build_overlap_filter("rest", "size", "size"))
    candidates = (
        SaltedTable(
            index_prefixes.toDF("member", "set_a", "size_a", "rest_a"),
            ["member"],
            "set_a",
        )
        .join(prefixes.toDF("member", "set_b", "size_b", "rest_b"))
        .where("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .where(build_overlap_filter("least(rest_a, rest_b)", "size_a", "size_b"))
    )
    pairs = prepare_skew_join_side(
        candidates.select("set_a", "size_a", "set_b", "size_b").distinct()
    )
    return (
        count_shared_members(pairs, members)
        .where(build_overlap_filter("shared", "size_a", "size_b"))
        .join(graph.nodes.selectExpr("node_key AS set_a", "db_id"), "set_a")
        .selectExpr(
            "least(set_a, set_b) AS a_key",
            "greatest(set_a, set_b) AS b_key",
            "db_id",
            "shared",
            "shared / (size_a + size_b - shared) AS similarity",
        )
    )
