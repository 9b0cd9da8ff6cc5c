import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from semgraph.llm import exact_dedup
from semgraph.llm.exact_dedup import Snapshot, deduplicate, split_into_batches
from semgraph.llm.fuse_filter import FuseFilter
from tests.llm.rows import sort_null_safe, make_edge_case_rows, table


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        normalised = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[normalised].append((-len(text or ""), doc_id is None, doc_id))
    for normalised, members in groups.items():
        ids = [doc_id for *_, doc_id in sorted(members)]
        digest = hashlib.sha256(normalised.encode()).hexdigest()
        yield from (
            (id_, ids[0], len(ids), not rank, digest) for rank, id_ in enumerate(ids)
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = (
        "".join(rng.choices("aé😀A \n\u00a0", k=rng.randrange(5))) for _ in range(300)
    )
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize("size", [0, 1, 2, 10, 1000, 100_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    members, non_members = np.random.default_rng(size).integers(
        -(2**63), 2**63, (2, 100_000)
    )
    serialised = FuseFilter.build(np.tile(members[:size], 2)).to_bytes()
    assert FuseFilter.from_bytes(serialised).may_contain(members[:size]).all()
    assert FuseFilter.from_bytes(serialised).may_contain(
        non_members
    ).mean() == pytest.approx(1 / 256, 0.2)
    assert len(serialised) <= 1.2 * size + 300


def test_duplicate_groups_are_independent_of_batching_and_bucketing(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "BUCKET_ROWS", 20)
    actual = deduplicate(split_into_batches(table(spark, rows), 3)).collect()
    assert sort_null_safe(row[:5] for row in actual) == sort_null_safe(
        reference_exact_dedup(rows)
    )


def test_hash_collisions_are_resolved_by_byte_comparison(
    spark, rows, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(exact_dedup, "digest_of", lambda body: xxhash64(body) % 3)
    snapshot = Snapshot.freeze(
        table(spark, [(n, f"earlier text {n}") for n in range(30)])
    )
    actual = deduplicate(split_into_batches(table(spark, rows)), [snapshot]).collect()
    assert sort_null_safe(row[:5] for row in actual) == sort_null_safe(
        reference_exact_dedup(rows)
    )


def test_deduplicates_new_batch_against_saved_snapshot(spark, tmp_path):
    Snapshot.freeze(
        table(spark, [(1, "old text"), (2, "older")]), str(tmp_path / "first")
    )
    snapshots = [Snapshot.load(spark, str(tmp_path / "first"))]
    batch_df = table(spark, [(3, " old  text"), (4, "new"), (5, "n e w"), (6, "Older")])
    actual = sorted(deduplicate([batch_df], snapshots).collect())
    assert [row.doc_id for row in actual if row.kept] == [5, 6]
    assert [row.seen_before for row in actual] == [True, False, False, False]
    assert snapshots[0].screen(spark.range(5000).toDF("digest")).count() < 50


def test_empty_input_returns_no_rows(spark):
    assert deduplicate(split_into_batches(table(spark, []))).collect() == []
