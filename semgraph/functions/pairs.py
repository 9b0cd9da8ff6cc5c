"""Property lists, stored as arrays of (key, value) with distinct keys. Null is treated as empty."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, try_element_at

PAIRS_TYPE = "array<struct<key:string,value:string>>"


def sorted_pairs(column: str) -> Column:
    """Sort the pairs by key, returning an empty array for null."""
    return expr(f"sort_array(coalesce({column}, array()))")


def pair_value(column: str, key: str) -> Column:
    """Return the value for ``key``, or null if it is missing."""
    return try_element_at(expr(f"map_from_entries({column})"), lit(key))
