"""Join a batch of metadata filters to the vectors that match them.

Everything runs in the JVM by default. A Python fallback is added to the plan only if there is JSON
that Spark cannot parse exactly, and it processes only those rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode_outer, expr

from semgraph.functions.containment import document_terms, filter_terms, json_contains
from semgraph.functions.variants import (
    filter_mask,
    filter_summary,
    json_contains_sql,
    stored_terms,
)
from semgraph.model import VECTOR_KEY
from semgraph.operators.keyed import first_row_per_key
from semgraph.runtime import (
    Measured,
    prepare_skew_join_side,
    measure,
    repartition_small_scan,
)

FILTER_KEY = ["db_id", "metadata_filter"]

_TERM_KEY = ["db_id", "term"]
# Real terms are never empty, so the empty string is a sentinel for JSON that Spark did not parse.
_IS_UNPARSED = "term = ''"


def find_matching_vectors(
    filters: DataFrame, vectors: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join each distinct ``metadata_filter`` to its namespace's vectors whose metadata contains it.

    A filter is never evaluated against its whole namespace. It is joined to the vectors that have
    its rarest term, and only multi-term filters then need a full containment check. Metadata is
    parsed only in namespaces that have a filter.
    """
    query_terms = extract_filter_terms(filters)
    postings = _build_postings(
        vectors.selectExpr(*VECTOR_KEY, *keep, "metadata"), query_terms
    )
    frequencies = postings.rows.groupBy(*_TERM_KEY).agg(expr("count(*) AS holders"))
    terms_with_counts = query_terms.rows.join(frequencies, _TERM_KEY, "left")
    rarest_terms = first_row_per_key(
        terms_with_counts, FILTER_KEY, "holders, term"
    ).withColumnRenamed("plain", "simple")
    candidates = postings.rows.join(prepare_skew_join_side(rarest_terms), _TERM_KEY)
    pairs = candidates.where("NOT decided").join(
        vectors.select(*VECTOR_KEY, "metadata"), VECTOR_KEY
    )
    needs_fallback = query_terms.metrics["odd"] or postings.metrics["odd"]
    verified = verify_filter_matches(
        pairs, query_terms.metrics["levels"], needs_fallback
    )
    columns = [*FILTER_KEY, "vector_id", *keep]
    return candidates.where("decided").select(columns).union(verified.select(columns))


def verify_filter_matches(
    pairs: DataFrame, levels: int, needs_fallback: bool
) -> DataFrame:
    """Keep pairs whose ``metadata`` contains their ``metadata_filter`` (at most ``levels`` deep).

    Pairs where Spark parsed both the metadata (``plain``) and the filter (``simple``) are checked
    in the JVM. The rest use the Python fallback.
    """
    contains_expr = json_contains_sql("metadata", "metadata_filter", levels)
    jvm_matches = pairs.where(f"plain AND simple AND {contains_expr}")
    if not needs_fallback:
        return jvm_matches
    fallback_pairs = pairs.where("NOT (plain AND simple)")
    return jvm_matches.union(
        fallback_pairs.where(json_contains("metadata", "metadata_filter"))
    )


def extract_metadata_terms(vectors: DataFrame) -> Measured:
    """Return one row per vector key and metadata ``term``, flagged ``plain`` if Spark parsed it."""
    term_expr = (
        f"explode_outer(coalesce({stored_terms('metadata')}, array(''))) AS term"
    )
    metadata_df = vectors.select(*VECTOR_KEY, "metadata")
    terms = measure(
        repartition_small_scan(metadata_df, "vector_id").selectExpr(
            *VECTOR_KEY, term_expr
        ),
        _IS_UNPARSED,
    )
    unparsed = terms.where(_IS_UNPARSED)
    if unparsed.is_empty:
        return _add_fallback_terms(terms)
    fallback_df = metadata_df.join(unparsed.for_join, VECTOR_KEY, "left_semi")
    fallback_df = fallback_df.select(
        *VECTOR_KEY, explode_outer(document_terms("metadata")).alias("term")
    )
    return _add_fallback_terms(terms, fallback_df)


def extract_filter_terms(filters: DataFrame) -> Measured:
    """Return one row per filter and ``term``, flagged ``decided`` if that term implies a match."""
    summaries = (
        filters.where("metadata_filter IS NOT NULL")
        .selectExpr(*FILTER_KEY)
        .distinct()
        .selectExpr(
            "*",
            f"{filter_summary('metadata_filter')} AS outline",
            f"{filter_mask('metadata_filter')} AS mask",
        )
    )
    terms = summaries.selectExpr(
        *FILTER_KEY,
        "outline.levels",
        "mask",
        "array_size(outline.terms) <=> 1 AS decided",
        "explode_outer(nvl(outline.terms, array(''))) AS term",
    )
    query_terms = measure(terms, _IS_UNPARSED, levels="nvl(max(levels), 1)")
    unparsed = query_terms.where(_IS_UNPARSED)
    if unparsed.is_empty:
        return _add_fallback_terms(query_terms)
    term_expr = explode_outer(filter_terms("metadata_filter"))
    return _add_fallback_terms(query_terms, unparsed.rows.withColumn("term", term_expr))


def _build_postings(vectors: DataFrame, query_terms: Measured) -> Measured:
    """Return one row per vector and queried ``term`` in its metadata, dropping the metadata."""
    passthrough_columns = [name for name in vectors.columns if name != "metadata"]
    masks = query_terms.rows.groupBy("db_id").agg(expr("bit_or(mask) AS mask"))
    term_keys = query_terms.for_join.selectExpr(
        "db_id", "explode(array(term, '')) AS term"
    )
    term_expr = f"explode_outer(coalesce({stored_terms('metadata', 'mask')}, array(''))) AS term"
    postings = measure(
        repartition_small_scan(vectors, "vector_id")
        .join(
            broadcast(masks) if query_terms.is_small else prepare_skew_join_side(masks),
            "db_id",
        )
        .selectExpr(*passthrough_columns, term_expr)
        .join(term_keys, _TERM_KEY, "left_semi"),
        _IS_UNPARSED,
    )
    unparsed = postings.where(_IS_UNPARSED)
    if unparsed.is_empty:
        return _add_fallback_terms(postings)
    fallback_df = vectors.join(unparsed.for_join, VECTOR_KEY, "left_semi")
    fallback_df = fallback_df.select(
        *passthrough_columns, explode_outer(document_terms("metadata")).alias("term")
    )
    return _add_fallback_terms(
        postings, fallback_df.join(term_keys, _TERM_KEY, "left_semi")
    )


def _add_fallback_terms(terms: Measured, odd: DataFrame | None = None) -> Measured:
    """Flag Spark-parsed terms as ``plain`` and append any Python fallback terms from ``odd``."""
    all_terms = Measured(
        terms.rows.where(f"NOT {_IS_UNPARSED}").selectExpr("*", "true plain"),
        terms.size,
    )
    if odd is not None:
        all_terms = all_terms.union(measure(odd.selectExpr("*", "false plain")))
    return Measured(
        all_terms.rows, all_terms.size, terms.metrics | {"odd": odd is not None}
    )
