"""Tests for operators that keep work bounded under data skew, where one key holds most rows."""

from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import asc_nulls_last, desc, expr, row_number

from semgraph import runtime
from semgraph.operators import keyed
from semgraph.operators.blocks import BlockedInput, SaltedTable, Tiling, sum_vectors
from semgraph.operators.keyed import (
    join_facts,
    numbered,
    with_running_aggregate,
    top_n_per_key,
    with_surrogate_keys,
)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    return spark.range(-150, 150).selectExpr(
        "IF(id % 10 = 0, id % 3, 7) AS key", "id AS seq"
    )


def test_tiles_are_bounded_and_cover_each_pair_once(skewed):
    def get_tile_sizes(left, right):
        return pa.table({"lefts": [len(left)], "rights": [len(right)]})

    tiling = Tiling(
        BlockedInput(skewed, "seq", 30), BlockedInput(skewed, "seq", 50), ["key"]
    )
    tiles = tiling.apply(get_tile_sizes, "lefts long, rights long").collect()
    key_counts = skewed.groupBy("key").count().collect()
    assert sum(t.lefts * t.rights for t in tiles) == sum(
        row["count"] ** 2 for row in key_counts
    )
    assert tiling.splits_right and all(t.lefts < 60 and t.rights < 100 for t in tiles)


def test_salted_table_join_matches_unsalted_join(skewed, nothing_is_small, capsys):
    probe_df = skewed.where("seq BETWEEN 0 AND 20").toDF("key", "probe")
    joined_df = SaltedTable(skewed, ["key"], "seq").join(probe_df)
    assert "_part" in get_query_plan(joined_df, capsys)
    assert sorted(joined_df.collect()) == sorted(probe_df.join(skewed, "key").collect())


@pytest.mark.parametrize(
    "aggregate, backwards", [("sum", False), ("max", False), ("min", True)]
)
def test_running_aggregates_carry_across_slices(skewed, aggregate, backwards):
    df = skewed.selectExpr("*", "pmod(seq * 37, 1009) AS value")
    options = {
        "keys": ["key"],
        "slices": ["seq >> 3", "seq >> 6"],
        "backwards": backwards,
    }
    totals = (
        with_running_aggregate(df, "total", aggregate, "value", **options)
        .where("key = 7")
        .collect()
    )
    totals.sort(key=lambda row: row.seq, reverse=backwards)
    combine = {"sum": int.__add__, "max": max, "min": min}[aggregate]
    expected = [
        0 if aggregate == "sum" else None,
        *accumulate((r.value for r in totals), combine),
    ]
    assert [row.total for row in totals] == expected[:-1]


def test_top_n_applies_partial_limit_before_shuffle(skewed, capsys):
    assert "3, Partial" in get_query_plan(
        top_n_per_key(skewed, ["key"], "seq", 3), capsys
    )


def test_surrogate_keys_do_not_depend_on_partitioning(spark, skewed):
    first, second = (
        sorted(
            with_surrogate_keys(
                skewed.repartition(n), "id", ["seq"], spark.range(500)
            ).collect()
        )
        for n in (1, 5)
    )
    assert first == second and len({row.id for row in first if row.id >= 500}) == 300


def test_vector_sums_span_arrow_batches(spark):
    df = spark.range(0, 25_000, 1, 1).selectExpr(
        "nullif(least(id % 10, 2), 0) AS key", "array(1D, double(id)) AS vector"
    )
    expected_df = df.groupBy("key").agg(expr("array(sum(vector[0]), sum(vector[1]))"))
    for pre_aggregate in (False, True):
        sums = sum_vectors(df, "vector", pre_aggregate).collect()
        assert len(sums) == 3 and dict(sums) == dict(expected_df.collect())


def test_broadcasts_only_tables_below_size_threshold(
    spark, skewed, monkeypatch, capsys
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 5000)
    probe_df = skewed.hint("merge")
    for width, strategy in ((10, "BroadcastHashJoin"), (1000, "SortMergeJoin")):
        lookup_df = spark.range(10).selectExpr(
            "id AS key", f"repeat('x', {width}) AS text"
        )
        assert strategy in get_query_plan(
            probe_df.join(runtime.prepare_skew_join_side(lookup_df), "key"), capsys
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_fact_join_matches_unsalted_join(
    spark, skewed, nothing_is_small, capsys, how
):
    facts_df = spark.range(1, 9).selectExpr("id AS key", "id * 2 AS fact")
    joined_df = join_facts(skewed, facts_df, ["key"], spread_by="seq", how=how)
    assert "_lane" in get_query_plan(joined_df, capsys)
    assert sorted(joined_df.collect()) == sorted(
        skewed.join(facts_df, "key", how).collect()
    )


def test_large_top_n_is_limited_per_salt_bucket_first(spark, capsys):
    top_n_df = top_n_per_key(
        spark.range(5000).selectExpr("id % 2 AS key", "id"), ["key"], "id", 1500
    )
    assert "_lane" in get_query_plan(top_n_df, capsys)
    assert sorted(top_n_df.collect()) == sorted(
        (n % 2, n, n // 2 + 1) for n in range(3000)
    )


def test_hot_key_row_numbers_span_range_partitions(spark, skewed, monkeypatch, request):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(runtime.materialize(df))
        return materialized_dfs[-1]

    spark.conf.set(config_key, "false")
    request.addfinalizer(lambda: spark.conf.unset(config_key))
    monkeypatch.setattr(keyed, "materialize", spy_materialize)
    df = skewed.selectExpr("*", "nullif(string(seq % 7), '0') AS name")
    order = [asc_nulls_last("name"), desc("seq")]
    expected_df = df.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    assert {*numbered(df, ["key"], order, "n").collect()} == {*expected_df.collect()}
    assert (
        max(
            row["count"]
            for row in materialized_dfs[0].groupBy("_range").count().collect()
        )
        < 100
    )
    assert numbered(df.limit(0), ["key"], order, "n").collect() == []
