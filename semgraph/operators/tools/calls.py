"""Parse raw tool calls, flatten their batches and validate them against known namespaces."""

from collections.abc import Iterator
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from semgraph.functions.strict_json import all_numbers, parse
from semgraph.model import DIMENSION
from semgraph.operators.keyed import join_facts
from semgraph.operators.namespaces import with_namespace_exists
from semgraph.operators.tools.arguments import (
    build_argument_schema,
    as_string,
    parse_arguments,
)
from semgraph.operators.tools.catalog import TOOLS
from semgraph.runtime import materialize

UNKNOWN_TOOL = "<unknown>"
STEPS_AT_ONCE = 2000
VERDICT_COLUMNS = ["call_id", "tool", "verdict", "missing_key"]
STEP_SCHEMA = f"""call_id bigint, path array<int>, scope array<int>, tool string, problem string,
    missing_key string, needs_namespace boolean, db_id string, bad_vector boolean,
    arguments string, given struct<{build_argument_schema(*TOOLS)}>, mistyped array<string>"""


def flatten_calls(
    calls: DataFrame, max_depth: float, dim: int = DIMENSION, strict: bool = False
) -> DataFrame:
    """Return one step per call and batch operation, expanding batches up to ``max_depth`` levels.

    ``path`` holds a step's positions in its enclosing batches. ``scope`` is the path of the
    outermost batch that its failure would abort, or its own path if none. ``given`` holds the
    parsed values of the tool's declared arguments, keeping the last value of a duplicate key, and
    ``mistyped`` lists the keys with type mismatches. Only top-level calls keep raw ``arguments``.

    If ``strict``, a mistyped batch is not expanded, an operation's arguments must be an object or
    null, and table filter values must be strings or null.
    """
    schema = to_arrow_schema(StructType.fromDDL(STEP_SCHEMA))

    def flatten_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (call for batch in batches for call in batch.to_pylist())
        steps = (step for call in rows for step in _steps(call, max_depth, dim, strict))
        for chunk in batched(steps, STEPS_AT_ONCE):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return calls.select("call_id", "tool", "arguments").mapInArrow(
        flatten_partition, STEP_SCHEMA
    )


def with_verdict(steps: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Validate each step independently and add ``verdict``: its first error, or 'ok'."""
    verdict_expr = """CASE WHEN problem IS NOT NULL THEN problem
                      WHEN needs_namespace AND NOT listed THEN 'unknown_namespace'
                      WHEN bad_vector THEN 'bad_vector' ELSE 'ok' END"""
    return with_namespace_exists(steps, namespaces).withColumn(
        "verdict", expr(verdict_expr)
    )


def validate_calls(
    calls: DataFrame, namespaces: DataFrame, dim: int = DIMENSION
) -> DataFrame:
    """Return each distinct call with ``verdict`` and ``missing_key``; batches are not expanded."""
    validated = with_verdict(flatten_calls(calls, 0, dim), namespaces)
    return validated.select(*VERDICT_COLUMNS, "arguments", "given", "mistyped")


def parse_call_arguments(valid_calls: DataFrame) -> DataFrame:
    """Return calls with their arguments as a typed struct in a column named after the tool.

    A value that does not match its type is null in the struct. Its key is listed in ``mistyped``,
    and the original value remains in the raw ``arguments``.
    """
    structs = [
        when(col("tool") == name, struct(*(f"given.{key}" for key in tool.keys))).alias(
            name
        )
        for name, tool in TOOLS.items()
        if tool.keys
    ]
    return valid_calls.select("call_id", "tool", "arguments", "mistyped", *structs)


def compute_batch_outcomes(
    calls: DataFrame, namespaces: DataFrame, dim: int = DIMENSION
) -> DataFrame:
    """Classify each batch operation as 'run', 'error' or 'skipped' due to an earlier error."""
    operations = flatten_calls(calls.where("tool = 'batch'"), 1, dim).where(
        "size(path) = 1"
    )
    validated = materialize(
        with_verdict(operations, namespaces).selectExpr(
            "call_id",
            "path[0] AS position",
            "tool",
            "verdict",
            "size(scope) = 0 AS stops",
        )
    )
    fatal_errors = validated.where("stops AND verdict != 'ok'")
    cutoffs = fatal_errors.groupBy("call_id").agg(expr("min(position) AS last"))
    return join_facts(
        validated, cutoffs, ["call_id"], spread_by="position", how="left"
    ).selectExpr(
        "call_id",
        "position",
        "tool",
        "IF(position > last, 'skipped', IF(verdict = 'ok', 'run', 'error')) AS outcome",
    )


def _steps(call: dict, max_depth: float, dim: int, strict: bool) -> Iterator[dict]:
    call_args = {} if call["arguments"] is None else parse(call["arguments"])
    stack = [((), (), call["tool"], call_args)]
    while stack:
        path, scope, tool, arguments = stack.pop()
        operations, continue_flag = (
            _dict_or_empty(arguments).get(key) for key in TOOLS["batch"].keys
        )
        can_expand = isinstance(operations, list) and (
            isinstance(continue_flag, bool | None) or not strict
        )
        if tool == "batch" and len(path) < max_depth and can_expand:
            continue_on_error = continue_flag is True
            for position, operation in enumerate(operations, 1):
                name, op_args = (
                    _dict_or_empty(operation).get(key) for key in ("name", "arguments")
                )
                op_tool = (
                    as_string(name) if name and isinstance(name, str) else UNKNOWN_TOOL
                )
                op_path = (*path, position)
                op_args = (
                    op_args
                    if strict and op_args is not None
                    else _dict_or_empty(op_args)
                )
                stack.append(
                    (op_path, op_path if continue_on_error else scope, op_tool, op_args)
                )
            arguments = {"operations": [], "continue_on_error": continue_on_error}
        step = {"call_id": call["call_id"], "path": path, "scope": scope, "tool": tool}
        yield ({} if path else call) | step | _inspect_arguments(
            tool, arguments, dim, strict
        )


def _inspect_arguments(tool: str, arguments: Any, dim: int, strict: bool) -> dict:
    if tool not in TOOLS:
        return {"problem": "unknown_tool"}
    if not isinstance(arguments, dict):
        return {"problem": "bad_json"}
    for key in TOOLS[tool].required:
        if arguments.get(key) is None:
            return {"problem": "missing_argument", "missing_key": key}
    parsed, mistyped_keys = parse_arguments(TOOLS[tool].keys, arguments)
    filter_values = (
        _dict_or_empty(arguments.get("where")).values()
        if strict and parsed.get("table")
        else ()
    )
    if not all(isinstance(value, str | None) for value in filter_values):
        mistyped_keys.append("where")
    vector = arguments.get("vector")
    is_valid_vector = (
        isinstance(vector, list) and len(vector) == dim and all_numbers(vector)
    )
    return {
        "needs_namespace": "db_id" in TOOLS[tool].required,
        "db_id": parsed.get("db_id"),
        "bad_vector": vector is not None and not is_valid_vector,
        "given": parsed,
        "mistyped": mistyped_keys,
    }


def _dict_or_empty(value: Any) -> dict:
    return value if isinstance(value, dict) else {}
