"""Jobs that validate and execute logs of raw JSON tool calls."""

from pyspark.sql import DataFrame, SparkSession

from semgraph.operators.tools.calls import (
    VERDICT_COLUMNS,
    compute_batch_outcomes,
    parse_call_arguments,
    validate_calls,
)
from semgraph.operators.tools.execution import execute
from semgraph.plans.hybrid import get_joinable_tables
from semgraph.runtime import materialize
from semgraph.sources.tables import Tables
from semgraph.sources.versions import publish


def tool_call_validate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate calls before execution. Writes typed ``accepted`` calls and ``quarantine``."""
    tables = Tables(spark, data_dir)
    validated = materialize(validate_calls(tables.calls("tool_calls"), tables.spaces))
    accepted = parse_call_arguments(validated.where("verdict = 'ok'"))
    rejected = validated.where("verdict != 'ok'").select(*VERDICT_COLUMNS, "arguments")
    publish(spark, out_dir, accepted=accepted, quarantine=rejected)
    return validated.select(VERDICT_COLUMNS)


def tool_batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which operations in each batch would run, fail or be skipped."""
    tables = Tables(spark, data_dir)
    return compute_batch_outcomes(tables.calls("tool_calls"), tables.spaces)


def tool_call_execute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Execute all calls in order. Writes the updated store, ``results`` and ``neighbors``."""
    return _execute_tool_calls(Tables(spark, data_dir), "tool_calls", out_dir)


def session_call_execute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Execute the log of read-your-writes sessions in the same way as ``tool_call_execute``."""
    return _execute_tool_calls(Tables(spark, data_dir), "session_calls", out_dir)


def _execute_tool_calls(
    tables: Tables, log_name: str, out_dir: str | None
) -> DataFrame:
    store, results, neighbors = execute(
        tables.calls(log_name), tables.store, get_joinable_tables(tables)
    )
    folder = publish(
        tables.spark, out_dir, results=results, neighbors=neighbors, **vars(store)
    )
    return folder.read("results")
