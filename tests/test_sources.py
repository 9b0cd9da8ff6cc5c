from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from semgraph.namespace import Namespace
from semgraph.plans import vector_writes
from semgraph.sources import versions
from semgraph.sources.namespaces import NamespaceFolder, UnknownNamespace
from semgraph.sources.tables import Tables
from semgraph.sources.versions import Append, Merge, VersionedFolder, publish
from tests.awkward import BUSY, DOOMED, QUIET, UNLISTED
from tests.tables import read_table_rows, write_tables


def collect_sorted(df):
    return sorted(df.collect(), key=repr)


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    publish(spark, tmp_path, a=spark.range(2), b=spark.range(3))
    with pytest.raises(PySparkException):
        publish(
            spark,
            tmp_path,
            a=spark.range(9),
            b=spark.range(1).where("raise_error('x') IS NULL"),
        )
    folder = publish(spark, tmp_path, b=Append(spark.range(1)))
    assert (folder.version, folder.read("a").count(), folder.read("b").count()) == (
        2,
        2,
        4,
    )


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = VersionedFolder(spark, tmp_path)
    second_writer = VersionedFolder(spark, tmp_path)
    first_writer.commit({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.commit({"a": spark.range(2)})


def test_merge_results_are_consistent_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MAX_PENDING_MERGES", 3)
    folder, expected = VersionedFolder(spark, tmp_path), {}
    for change in (
        {1: "a", 2: "b"},
        {2: None, 3: "c"},
        {2: "d"},
        {1: None},
        {3: "e", 2: None},
    ):
        df = spark.createDataFrame(change.items(), "key int, value string")
        folder.commit(
            {"table": Merge(df.selectExpr("*", "value IS NULL AS removed"), ["key"])}
        )
        expected = {key: value for key, value in (expected | change).items() if value}
        assert collect_sorted(folder.read("table")) == sorted(expected.items())
    assert (
        len({name.rpartition("/")[0] for name in folder.read("table").inputFiles()})
        == 2
    )


def test_namespaces_are_loaded_replaced_and_dropped_independently(
    spark, awkward, tmp_path
):
    store, folder = Tables(spark, awkward).store, NamespaceFolder(spark, tmp_path)
    folder.save(store)
    quiet_store = Namespace.of(store, QUIET).store
    folder.save(
        replace(
            quiet_store,
            edges=quiet_store.edges.limit(0),
            vectors=quiet_store.vectors.drop("metadata"),
        )
    )
    for _ in range(2):
        folder.drop(store.spaces.where(col("db_id") == DOOMED))

    folder = NamespaceFolder(spark, tmp_path)
    for name, table in vars(Namespace.of(store, BUSY).store).items():
        assert collect_sorted(getattr(folder.load(BUSY), name)) == collect_sorted(table)
    assert {row.db_id for row in folder.load().edges.collect()} == {BUSY}
    assert {row.metadata for row in folder.load(QUIET).vectors.collect()} == {"{}"}
    for db_id in (DOOMED, UNLISTED):
        with pytest.raises(UnknownNamespace):
            folder.load(db_id)


def test_text_export_is_lossless(spark, awkward, tmp_path):
    vectors = list(map(vars, read_table_rows(awkward, "kg_vectors")))
    floats = (
        np.random.default_rng(0)
        .integers(0, 2**32, 2000, dtype=np.uint32)
        .view(np.float32)
    )
    extremes = np.array([-0.0, 1e-45, np.finfo(np.float32).max], np.float32)
    vectors[0]["embedding"] = [
        *extremes.tolist(),
        *floats[np.isfinite(floats)][:765].tolist(),
    ]
    vectors[1]["payload"] = ""
    folder = write_tables(tmp_path / "in", kg_vectors=vectors)
    rows = [
        row.asDict()
        for row in vector_writes.vector_text_export(spark, folder).collect()
    ]
    for row in rows:
        components = (
            row.pop("embedding_text").removeprefix("[").removesuffix("]").split(", ")
        )
        assert np.array(components, np.float32).tolist() == row["embedding"]
    assert len(rows) == len(vectors) and all(row in rows for row in vectors)
