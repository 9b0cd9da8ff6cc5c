"""Read and write vectors as text like ``[0.1, -2.0]``, the usual vector database exchange format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, nvl2

from semgraph.functions.replies import DECIMAL_PATTERN
from semgraph.functions.vectors import vector_validation_error
from semgraph.model import DIMENSION

TEXT_SCHEMA = """db_id string, vector_id string, embedding_text string, metadata string,
    payload string"""

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_NUMBER_PATTERN = rf"(?:{DECIMAL_PATTERN}|[+-]?(?i:nan|infinity|inf))"
# Search for one invalid element: matching a repeated group can overflow the stack on long input.
_INVALID_ELEMENT_PATTERN = (
    rf",(?!{_WHITESPACE_PATTERN}*+{_NUMBER_PATTERN}{_WHITESPACE_PATTERN}*+(?:,|\z))"
)


def parse_vector_text(df: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Parse ``embedding_text`` into ``status``, ``dim`` and, if the status is 'ok', ``embedding``.

    The other statuses are 'null_text', 'not_a_number', 'bad_dim' and 'non_finite'.
    """
    body = "btrim(embedding_text, '[]')"
    elements = (
        f"split(regexp_replace({body}, r'[{_WHITESPACE_PATTERN}&&[^ ]]', ''), ',')"
    )
    embedding = expr(f"""
        CASE WHEN {body} = '' THEN array()
             WHEN concat(',', {body}) NOT RLIKE r'{_INVALID_ELEMENT_PATTERN}'
             THEN try_cast({elements} AS array<float>) END""")
    status = coalesce(
        expr(f"""CASE WHEN embedding_text IS NULL THEN 'null_text'
                        WHEN embedding IS NULL THEN 'not_a_number'
                        WHEN size(embedding) != {dim} THEN 'bad_dim' END"""),
        nvl2(vector_validation_error("embedding", dim), lit("non_finite"), lit("ok")),
    )
    return (
        df.withColumn("embedding", embedding)
        .withColumns({"status": status, "dim": expr("array_size(embedding)")})
        .withColumn("embedding", expr("IF(status = 'ok', embedding, NULL)"))
    )


def write_vector_text(vectors: DataFrame, path: str) -> None:
    """Export vectors to a new folder as JSON Lines, which round-trips any string and nulls."""
    vectors.selectExpr(
        "db_id",
        "vector_id",
        "string(embedding) AS embedding_text",
        "metadata",
        "payload",
    ).write.json(path)


def read_vector_text(spark: SparkSession, path: str) -> DataFrame:
    """Read exported vectors and add a parsed ``embedding`` column. Fail on malformed records."""
    df = spark.read.schema(TEXT_SCHEMA).option("mode", "FAILFAST").json(path)
    return df.withColumn(
        "embedding",
        expr("CAST(split(btrim(embedding_text, '[]'), ',') AS array<float>)"),
    )
