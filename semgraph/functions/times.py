"""Date expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def utc_day(column: str) -> Column:
    """Format a timestamp's UTC date as ``yyyy-MM-dd``."""
    return expr(
        f"string(date_from_unix_date(int(floor(unix_seconds({column}) / 86400))))"
    )
