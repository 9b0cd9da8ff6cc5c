"""Cycle matching using a multiway join (Ngo et al., 2012; Ammar et al., 2018).

Expanding a cycle from left to right through a hub enumerates every pair of the hub's neighbors,
even if few of them close the cycle. Instead, a trail between two known vertices is expanded
bidirectionally, always from the end with the lower degree. The last edge is joined on both
endpoints, so a hub is traversed using its neighbors' adjacency lists rather than its own.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, product

from pyspark.sql import DataFrame

from semgraph.operators.blocks import SaltedTable
from semgraph.operators.keyed import join_facts
from semgraph.runtime import Measured, measure, spill

EMPTY_KEY_ARRAY = "CAST(array() AS array<bigint>)"

_STEP_JOIN_KEY = ["_at", "leg"]
# Current vertex and leg number at each end of a partial trail; reversed legs are negative.
_TRAIL_END_EXPRS = {
    "ahead": ("element_at(head, -1)", "todo[0]"),
    "behind": ("tail[0]", "-element_at(todo, -1)"),
}


def find_connecting_trails(
    endpoints: DataFrame, legs: Sequence[DataFrame], lengths: Sequence[range]
) -> DataFrame:
    """Find trails from ``_from`` to ``_to`` that follow each leg for one of its ``lengths``.

    Each leg is a DataFrame of steps with ``_at``, ``_next`` and ``_edge``. Each output row has the
    trail's endpoints, its ``_nodes`` and ``_edges``, and the ``_offsets`` into those arrays where
    each leg starts and the last one ends.
    """
    stack_template = "stack(2, {0}, _at, _next, -{0}, _next, _at) AS (leg, _at, _next)"
    bidirectional_legs = (
        leg.selectExpr(stack_template.format(n), "_edge")
        for n, leg in enumerate(legs, 1)
    )
    steps = SaltedTable(
        reduce(DataFrame.union, bidirectional_legs), _STEP_JOIN_KEY, "_edge"
    )
    degrees = measure(steps.rows.groupBy(_STEP_JOIN_KEY).count())
    frontier = endpoints.selectExpr(
        "array(_from) AS head",
        "array(_to) AS tail",
        f"{EMPTY_KEY_ARRAY} AS head_edges",
        f"{EMPTY_KEY_ARRAY} AS tail_edges",
        f"inline(array({', '.join(map(_build_step_plan_sql, product(*lengths)))}))",
    )
    expanded = []
    for _ in range(sum(map(max, lengths)) - 1):
        expanded.append(frontier.where("size(todo) <= 1"))
        frontier = spill(
            _extend_trails(frontier.where("size(todo) > 1"), steps, degrees)
        )
    expanded = reduce(DataFrame.unionByName, expanded, frontier)
    closing_edge_exprs = (
        "element_at(head, -1) AS _at",
        "tail[0] AS _next",
        "get(todo, 0) AS leg",
    )
    completed = (
        expanded.selectExpr("*", *closing_edge_exprs)
        .join(steps.rows, [*_STEP_JOIN_KEY, "_next"])
        .where("NOT array_contains(head_edges || tail_edges, _edge)")
        .selectExpr(
            "head || tail", "head_edges || array(_edge) || tail_edges", "offsets"
        )
    )
    zero_length = expanded.where("size(todo) = 0 AND head = tail").select(
        "head", "head_edges", "offsets"
    )
    trails = completed.union(zero_length).toDF("_nodes", "_edges", "_offsets")
    return trails.selectExpr("_nodes[0] AS _from", "element_at(_nodes, -1) AS _to", "*")


def _build_step_plan_sql(counts: Sequence[int]) -> str:
    """Build a SQL struct of each step's leg (``todo``) and ``offsets`` from per-leg step counts."""
    step_legs = [leg for leg, count in enumerate(counts, 1) for _ in range(count)]
    step_legs, offsets = (
        ", ".join(map(str, numbers))
        for numbers in (step_legs, [0, *accumulate(counts)])
    )
    return f"named_struct('todo', CAST(array({step_legs}) AS array<int>), 'offsets', array({offsets}))"


def _extend_trails(
    trails: DataFrame, steps: SaltedTable, degrees: Measured
) -> DataFrame:
    """Extend each trail one step at its lower-degree end; drop it if either end has no steps."""
    for direction, (node_expr, leg_expr) in _TRAIL_END_EXPRS.items():
        keyed_trails = trails.selectExpr(
            "*", f"{node_expr} AS _at", f"{leg_expr} AS leg"
        )
        with_degree = join_facts(
            keyed_trails, degrees, _STEP_JOIN_KEY, spread_by="head, tail"
        )
        trails = with_degree.selectExpr(*trails.columns, f"count AS {direction}")
    join_key_exprs = [
        f"IF(ahead <= behind, {forward_expr}, {backward_expr}) AS {name}"
        for name, forward_expr, backward_expr in zip(
            _STEP_JOIN_KEY, *_TRAIL_END_EXPRS.values()
        )
    ]
    return (
        steps.join(trails.selectExpr("*", *join_key_exprs))
        .where("NOT array_contains(head_edges || tail_edges, _edge)")
        .selectExpr(
            "IF(leg > 0, head || array(_next), head) AS head",
            "IF(leg > 0, tail, array(_next) || tail) AS tail",
            "IF(leg > 0, head_edges || array(_edge), head_edges) AS head_edges",
            "IF(leg > 0, tail_edges, array(_edge) || tail_edges) AS tail_edges",
            "slice(todo, IF(leg > 0, 2, 1), size(todo) - 1) AS todo",
            "offsets",
        )
    )
