"""Per-key ranking, joins and running aggregates that stay parallel under heavy key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from semgraph.operators import blocks
from semgraph.runtime import Measured, materialize, measure

KEY_BUCKETS = 1 << 16
JOIN_SALT_BUCKETS = 1 << 12
RANK_SALT_BUCKETS = 1 << 8
# The largest rank limit that Spark applies before the shuffle.
PARTIAL_LIMIT = 1000

_COMBINE_TEMPLATES = {
    "max": "greatest({}, {})",
    "min": "least({}, {})",
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
}


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, limit: int, rank: str = "rank"
) -> DataFrame:
    """Return the first ``limit`` rows per key by a SQL ordering, ranked from 1.

    Spark also applies a small limit before the shuffle, so each map task emits at most ``limit``
    rows per key. A larger limit is first applied within salt buckets, to the same effect.
    """

    def rank_and_limit(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = expr(
            f"row_number() OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order})"
        )
        return df.withColumn(rank, row_number).where(f"{rank} <= {limit}")

    if limit > PARTIAL_LIMIT:
        salted = rows.selectExpr(
            "*", f"pmod(xxhash64(*), {RANK_SALT_BUCKETS}) AS _lane"
        )
        rows = rank_and_limit(salted, *keys, "_lane").drop("_lane")
    return rank_and_limit(rows, *keys)


def first_row_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the first row per key by a SQL ordering."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def numbered(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Add 1-based row numbers per non-null key, without sorting a whole key in one task.

    Rows are range-partitioned by key and ``order``, and each partition is numbered independently.
    Only the first key of a partition can continue from an earlier one, so at most one offset per
    partition is broadcast.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    group_cols = [*keys, "_range"]
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = partitioned.groupBy(group_cols).count()
    offsets = counts.select(
        *group_cols, F.sum("count").over(preceding).alias("_offset")
    ).dropna()
    local_row_number = F.row_number().over(
        Window.partitionBy(group_cols).orderBy(*order)
    )
    return (
        partitioned.join(broadcast(offsets), group_cols, "left")
        .withColumn(name, local_row_number + zeroifnull("_offset"))
        .select(*rows.columns, name)
    )


def join_facts(
    rows: DataFrame,
    facts: DataFrame | Measured,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows with possibly skewed ``keys`` to ``facts``, a lookup table with one row per key.

    A small lookup table is broadcast. Otherwise each side is shuffled once, and only keys whose
    row counts mark them as hot are salted, by hashing the SQL expression ``spread_by``.
    """
    lookup = facts if isinstance(facts, Measured) else measure(facts)
    if lookup.is_small:
        return rows.join(lookup.for_join, [*keys], how)
    salt_count = expr(
        f"least(ceil(count(*) / {blocks.PART_ROWS}), {JOIN_SALT_BUCKETS}) AS _lanes"
    )
    key_hash = _key_hash(rows, keys)
    hot_keys = measure(
        rows.groupBy(key_hash.alias("_key")).agg(salt_count).where("_lanes > 1")
    )
    if hot_keys.is_empty:
        return rows.join(lookup.rows, [*keys], how)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_counts = df.withColumn("_key", key_hash).join(
            hot_keys.for_join, "_key", "left"
        )
        return with_counts.selectExpr(
            "* EXCEPT (_key, _lanes)", f"{salt_expr} AS _lane"
        )

    salted = add_salt(rows, f"pmod(xxhash64({spread_by}), nvl(_lanes, 1))")
    replicated = add_salt(lookup.rows, "explode(sequence(0L, nvl(_lanes, 1) - 1))")
    return salted.join(replicated, [*keys, "_lane"], how).drop("_lane")


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash ``keys`` cast to their types in ``rows``, so join sides with different types agree."""
    schema = rows.schema.toNullable()
    return xxhash64(*(col(key).try_cast(schema[key].dataType) for key in keys))


def salted_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Salt ``rows`` by the SQL expression ``spread_by`` and join ``facts`` replicated per salt."""
    salted = rows.withColumn(
        "_lane", expr(f"pmod(xxhash64({spread_by}), {JOIN_SALT_BUCKETS})")
    )
    replicated = salted.select(*keys, "_lane").distinct().join(facts, [*keys])
    return salted.join(replicated, [*keys, "_lane"], how).drop("_lane")


def split_by_keys(
    rows: DataFrame, lookup: DataFrame | Measured, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split wide ``rows`` into (unmatched, matched) by whether their ``keys`` are in ``lookup``.

    If the keys are too large to broadcast, their eight-byte hashes are broadcast when they fit.
    Only rows with a matching hash are then shuffled for an exact key comparison.
    """
    if not isinstance(lookup, Measured):
        lookup = measure(lookup.select(*keys).distinct())
    join_types = ("left_anti", "left_semi")
    if not lookup.is_small:
        key_hash = _key_hash(rows, keys)
        hashes = measure(lookup.rows.select(key_hash.alias("_key")))
        if hashes.is_small:
            hashed = rows.withColumn("_key", key_hash)
            misses, candidates = (
                hashed.join(hashes.for_join, "_key", how).drop("_key")
                for how in join_types
            )
            unmatched, matched = (
                candidates.join(lookup.rows, [*keys], how) for how in join_types
            )
            return unmatched.unionByName(misses), matched
    unmatched, matched = (
        rows.join(lookup.for_join, [*keys], how) for how in join_types
    )
    return unmatched, matched


def counter_bucket_exprs(counter: str) -> tuple[str, str]:
    """Build SQL for nested buckets of a 64-bit counter; fan-out is at most 2**22 at any density."""
    return f"{counter} >> 20", f"{counter} >> 42"


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    aggregate: str,
    value: str,
    *,
    keys: Sequence[str],
    order: Sequence[str] = ("seq",),
    slices: Sequence[str] = counter_bucket_exprs("seq"),
    backwards: bool = False,
) -> DataFrame:
    """Add the 'max', 'min' or 'sum' of ``value`` over the preceding rows of the same non-null key.

    ``backwards`` aggregates the following rows instead. A plain window would sort a whole key in
    one task, so each bucket of a key gets its own window and only its total feeds the next coarser
    level. ``slices`` are SQL bucket expressions, finest first, non-decreasing along ``order``.
    """
    direction = "DESC" if backwards else "ASC"

    def accumulate(
        df: DataFrame, value_expr: str, order_cols: Sequence[str], levels: list[str]
    ) -> DataFrame:
        partition_cols = [*keys, *levels]
        partition_clause = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        ordering = ", ".join(f"{column} {direction}" for column in order_cols)
        window_expr = f"""{aggregate}({value_expr}) OVER ({partition_clause} ORDER BY {ordering}
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        if not levels:
            return df.withColumn(name, expr(window_expr))
        totals = df.groupBy(*partition_cols).agg(
            expr(f"{aggregate}({value_expr}) AS _total")
        )
        running_totals = accumulate(totals, "_total", levels[:1], levels[1:])
        joined = df.join(
            running_totals.selectExpr(*partition_cols, f"{name} AS _carried"),
            partition_cols,
        )
        return joined.withColumn(
            name, expr(_COMBINE_TEMPLATES[aggregate].format("_carried", window_expr))
        )

    bucket_cols = {
        f"_slice_{level}": expr(expression) for level, expression in enumerate(slices)
    }
    return accumulate(rows.withColumns(bucket_cols), value, order, [*bucket_cols]).drop(
        "_carried", *bucket_cols
    )


def with_surrogate_keys(
    rows: DataFrame, key: str, natural_key: Sequence[str], existing: DataFrame
) -> DataFrame:
    """Assign each row a unique, deterministic surrogate ``key`` that is not in ``existing``.

    Rows are hashed into buckets by their unique ``natural_key`` and numbered within each bucket.
    The buckets' keys interleave, so no global sort or offsets are needed. Keys start after the
    largest existing one or, if that is close to overflow, in an unused range of size 2**52.
    """
    columns = ", ".join(natural_key)
    bucket = f"pmod(xxhash64({columns}), {KEY_BUCKETS})"
    row_number = f"row_number() OVER (PARTITION BY {bucket} ORDER BY {columns})"
    max_key = f"coalesce(max({key}), 0)"
    ranges = "sequence(1L, 2046L) || sequence(-2048L, -1L)"
    unused_start = f"array_except({ranges}, collect_set({key} >> 52))[0] << 52"
    base_key = existing.selectExpr(
        f"IF({max_key} >> 52 < 2047, {max_key} + 1, {unused_start})"
    ).scalar()
    return rows.withColumn(
        key, base_key + expr(f"({row_number} - 1L) * {KEY_BUCKETS} + {bucket}")
    )


def count_shared_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the intersection size for distinct pairs of sets, omitting disjoint pairs.

    ``pairs`` has ``set_a``, ``size_a``, ``set_b`` and ``size_b``; the result adds ``shared``.
    ``members`` has distinct rows of ``set_id`` and ``member``. Only the smaller set of a pair is
    expanded and looked up in the other, so a very large set adds no per-pair cost.
    """
    probes = pairs.join(
        members, expr("set_id = IF(size_a <= size_b, set_a, set_b)")
    ).withColumn("set_id", expr("IF(size_a <= size_b, set_b, set_a)"))
    intersection = probes.join(members, ["set_id", "member"], "left_semi")
    return intersection.groupBy(*pairs.columns).agg(expr("count(*) AS shared"))
