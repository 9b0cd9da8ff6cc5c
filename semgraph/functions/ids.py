"""Identifiers: UUIDs, unquoted SQL identifiers and stable references to created rows."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Patterns for a case-insensitive UUID and for a table or column name that needs no quoting.
UUID_PATTERN = (
    "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
)
IDENTIFIER_PATTERN = "[A-Za-z_][A-Za-z0-9_]*"


def is_uuid(text: str) -> str:
    """Build a SQL predicate that checks whether the entire string is a UUID."""
    return rf"{text} RLIKE r'\A{UUID_PATTERN}\z'"


def canonical_id(column: str) -> Column:
    """Convert a UUID to its stored lowercase form; return null if it is not a valid UUID."""
    return expr(f"IF({is_uuid(column)}, translate({column}, 'ABCDEF', 'abcdef'), NULL)")


def derived_id(*columns: str) -> Column:
    """Generate a deterministic, name-based UUID that is stable across retries and reruns."""
    digest = f"md5(concat_ws('/', 'semgraph', {', '.join(columns)}))"
    groups_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return expr(f"regexp_replace({digest}, '{groups_pattern}', '$1-$2-3$3-8$4-$5')")


def origin_ref(key: str, created_seq: str = "created_seq") -> Column:
    """Return a row's origin: ``c`` plus the creating call's sequence number, or its stored key."""
    return expr(f"coalesce(concat('c', {created_seq}), string({key}))")
