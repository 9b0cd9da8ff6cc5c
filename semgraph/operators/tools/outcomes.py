"""Determine which steps of a tool log succeed, fail or are skipped, before executing any of them.

Whether a step fails depends on its own arguments and on only one piece of shared state: whether
its namespace exists at that point in the log.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, replace, when

from semgraph.functions.ids import derived_id, is_uuid
from semgraph.functions.vectors import vector_validation_error
from semgraph.model import MAX_DEPTH
from semgraph.operators.hybrid import RelationalTable, get_request_error
from semgraph.operators.keyed import with_running_aggregate, counter_bucket_exprs
from semgraph.operators.tools.calls import flatten_calls
from semgraph.operators.tools.catalog import TOOLS
from semgraph.runtime import Measured, materialize, measure

STEP_KEY = ["call_id", "path"]


def resolve_step_outcomes(
    calls: DataFrame,
    namespaces: DataFrame,
    tables: Mapping[str, RelationalTable],
    dim: int,
) -> DataFrame:
    """Return each step with typed arguments, ``outcome``, ``error`` and sequence number ``seq``.

    Each item of a bulk call gets its own sequence number, so ``seq`` has gaps between steps.
    """
    steps = materialize(_parse_step_arguments(calls, tables, dim))
    step_metadata = steps.selectExpr(
        *STEP_KEY,
        "scope",
        "tool",
        "db_id",
        "needs_namespace",
        "problem",
        "flaw",
        "1 + coalesce(array_size(items), 0) + coalesce(array_size(ids), 0) AS width",
    )
    window_args = {
        "keys": [],
        "order": STEP_KEY,
        "slices": counter_bucket_exprs("call_id"),
    }
    step_metadata = materialize(
        with_running_aggregate(step_metadata, "seq", "sum", "width", **window_args)
    )
    outcomes = _compute_outcomes(
        step_metadata, _compute_namespace_lifetimes(step_metadata, namespaces).for_join
    )
    return materialize(
        steps.join(outcomes.select(*STEP_KEY, "seq", "outcome", "error"), STEP_KEY)
    )


def _parse_step_arguments(
    calls: DataFrame, tables: Mapping[str, RelationalTable], dim: int
) -> DataFrame:
    """Return steps with their arguments as columns and any type or value error in ``flaw``."""
    typed_steps = (
        flatten_calls(calls, math.inf, dim, strict=True)
        .selectExpr(
            "* EXCEPT (db_id, arguments, given)", "given.*", "string(path) AS place"
        )
        .withColumnsRenamed({"vector": "query_vector", "table": "join_table"})
        .withColumn("conditions", expr("map_entries(`where`)"))
    )
    takes_vector = col("tool").isin(
        [name for name in TOOLS if "vector" in TOOLS[name].keys]
    )
    vector_ids = """CASE WHEN tool = 'vector_batch_delete' THEN ids
        WHEN tool = 'cross_join_query' THEN array_compact(array(source_id))
        WHEN tool = 'vector_add' THEN array_remove(array(id), '')
        WHEN tool IN ('vector_get', 'vector_query_by_id') THEN array(id) END"""
    validation_error = coalesce(
        when(takes_vector & col("bad_vector"), "bad_vector"),
        expr("IF(size(mistyped) > 0, 'bad_argument', NULL)"),
        when(
            expr("query_vector IS NOT NULL"),
            vector_validation_error("query_vector", dim),
        ),
        expr(
            f"IF(exists({vector_ids}, one -> ({is_uuid('one')}) IS NOT TRUE), 'bad_id', NULL)"
        ),
        when(expr("tool = 'cross_join_query'"), get_request_error(tables)),
        expr(f"IF(depth NOT BETWEEN 1 AND {MAX_DEPTH}, 'bad_depth', NULL)"),
        expr(
            "IF(tool = 'graph_create_relationship' AND relation = '', 'bad_argument', NULL)"
        ),
    )
    generated_id = derived_id("call_id", "place")
    new_db_id = when(expr("tool = 'create_db'"), replace(generated_id, lit("-")))
    new_vector_id = when(expr("tool = 'vector_add' AND id = ''"), generated_id)
    columns = {
        "flaw": validation_error,
        "db_id": coalesce(new_db_id, "db_id"),
        "id": coalesce(new_vector_id, "id"),
    }
    return typed_steps.withColumns(columns).drop("mistyped", "operations", "where")


def _compute_namespace_lifetimes(steps: DataFrame, namespaces: DataFrame) -> Measured:
    """Compute the ``seq`` at which each namespace is created (``born``) and dropped (``died``).

    A drop makes later steps fail, which may abort their batch before another drop. Calls that
    create or drop namespaces are therefore re-evaluated to a fixed point. Steps depend only on
    earlier ones, so each iteration resolves at least one more step; in practice the second
    iteration confirms the first.
    """
    ddl_call_ids = steps.where("tool IN ('create_db', 'delete_db')").select("call_id")
    relevant_steps = materialize(steps.join(ddl_call_ids, "call_id", "left_semi"))
    existing = namespaces.selectExpr("db_id", "-1L AS born", "bigint(NULL) AS died")
    fingerprint = "bit_xor(xxhash64(db_id, born, died))"
    lifetimes = measure(existing, fingerprint=fingerprint)
    while True:
        events = (
            _compute_outcomes(relevant_steps, lifetimes.for_join)
            .where("outcome = 'ok' AND tool IN ('create_db', 'delete_db')")
            .selectExpr(
                "db_id",
                "IF(tool = 'create_db', seq, NULL) AS born",
                "IF(tool = 'delete_db', seq, NULL) AS died",
            )
        )
        intervals = existing.union(events).groupBy("db_id")
        intervals = intervals.agg(expr("min(born) AS born"), expr("min(died) AS died"))
        new_lifetimes = measure(intervals, fingerprint=fingerprint)
        if new_lifetimes.metrics == lifetimes.metrics:
            return new_lifetimes
        lifetimes = new_lifetimes


def _compute_outcomes(steps: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Add each step's ``outcome`` and ``error``, propagating failures through their scope.

    Steps are ordered by completion, so a batch follows its operations. A step's ``cause`` is the
    preceding failure whose scope extends furthest, with ties going to the earliest. If that scope
    covers the step, the failure is either nested in the step, a batch that then also fails, or
    precedes its start, in which case the step is skipped.
    """
    max_int = 2**31 - 1
    namespace_exists = "nvl(born < seq, false) AND nvl(seq <= died, true)"
    error_expr = f"coalesce(problem, IF(needs_namespace AND NOT ({namespace_exists}), 'unknown_namespace', flaw))"
    failure_scope = f"nvl2(fault, struct(concat(scope, array({max_int})) AS until, -seq AS early), NULL)"
    joined = steps.join(lifetimes, "db_id", "left").selectExpr(
        "*", f"{error_expr} AS fault", f"concat(path, array({max_int})) AS ends"
    )
    window_args = {"keys": ["call_id"], "order": ["ends"], "slices": ["ends[0] >> 12"]}
    outcome_expr = """CASE WHEN cause.until >= ends THEN IF(-cause.early > seq, 'error', 'skipped')
                      ELSE nvl2(fault, 'error', 'ok') END"""
    return (
        with_running_aggregate(joined, "cause", "max", failure_scope, **window_args)
        .withColumn("outcome", expr(outcome_expr))
        .selectExpr(
            "*", "IF(outcome = 'error', nvl(fault, 'operation_failed'), NULL) AS error"
        )
    )
