"""Near-duplicate detection under probability Jaccard similarity, using ProbMinHash LSH.

Identical texts are collapsed into one node. Nodes whose signatures match in a band share a bucket.
Duplicate classes are the connected components of the pairs that share a bucket and pass exact
verification. The full set of candidate pairs is never materialised:

1. Each node is assigned to one bounded *home* tile, with its leader (the best connected member of
   its buckets) and other nodes of that leader. This resolves a group of near duplicates of any size
   in linear time.
2. A bucket that still has several classes from several home tiles is split into bounded tiles,
   skipping those within its largest class. Signature comparison filters out most members of a tile.
3. Boilerplate fills buckets with texts that are not duplicates. Before such a bucket is tiled, each
   member's shingle overlap with other classes is used to prune most pairs, with no false negatives.

Each text is fetched once per tile and verified there. Only links that merge classes are emitted.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    mode,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from semgraph.llm import arrays
from semgraph.llm.corpus import map_chunks, select_texts_with_hash
from semgraph.llm.shingles import WeightedShingles
from semgraph.llm.words import ngram_hashes
from semgraph.operators.graph.components import find_link_components
from semgraph.operators.keyed import join_facts, salted_join
from semgraph.runtime import Measured, prepare_skew_join_side, measure, spill

# Target text size for one side of a tile, and the fixed overhead added for each member.
BLOCK_BYTES = 2 << 20
MEMBER_BYTES = 2 << 10
# A pair is pruned if its signature match rate is this many standard errors below the threshold.
SIGNATURE_MARGIN = 5

_IS_OVERSIZED = "minor_blocks > 1"
_TILE_KEY = ["bucket", "left_block", "right_block"]
_ASSIGNMENT_SCHEMA = """bucket bigint, left_block bigint, right_block bigint, is_left boolean,
    node bigint, class bigint, home bigint"""


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    bands: int = 25,
    rows: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``text_hash`` per document.

    Shingles are ``width`` lower-cased words, weighted by 1 + ln(count). Texts are linked at a
    probability Jaccard similarity of ``threshold`` or more. With the default ``bands`` of ``rows``
    registers, banding misses 1 in 20,000 pairs at similarity 0.8, and 1 in 5 billion at 0.9.

    ``class_id`` is the smallest id in a class, with nulls last. Exactly one row with that id is
    marked ``kept``, even if the row is duplicated. A text with fewer than ``width`` words is one
    shingle, so it only matches the same words. Null, empty and blank texts form one class.
    """
    if not 0 < threshold <= 1 or min(width, bands, rows) < 1:
        raise ValueError(
            "threshold must lie in (0, 1]; width, bands and rows must be positive"
        )
    texts = select_texts_with_hash(docs).withColumn("digest", unhex(sha2("text", 256)))
    hashed = map_chunks(
        texts,
        _make_signature_fn(width, bands, rows),
        "buckets array<bigint>, signature binary",
    )
    hashed = spill(hashed.withColumn("row", monotonically_increasing_id()))
    node_ids = hashed.groupBy("digest").agg(expr("min(row) AS node"))
    doc_index = hashed.select("doc_id", "text_hash", "digest", "row")
    doc_index = spill(join_facts(doc_index, node_ids, ["digest"], spread_by="row"))

    exact_duplicates = prepare_skew_join_side(
        doc_index.where("row != node").select("row")
    )
    nodes = hashed.join(exact_duplicates, "row", "left_anti").withColumnRenamed(
        "row", "node"
    )
    members = _shared_buckets(nodes)
    candidates = nodes.join(
        prepare_skew_join_side(members.select("node").distinct()), "node", "left_semi"
    )
    node_texts = _fetch_node_texts(texts, candidates)

    def verify_tiles(seats: DataFrame) -> DataFrame:
        def find_links(tile: pa.Table) -> pa.Table:
            return _spanning_links(tile, width, threshold)

        seats = measure(seats)
        text_lookup = node_texts.select("node", "text")
        if seats.is_small:
            tiles = text_lookup.join(seats.for_join, "node")
        else:
            tiles = salted_join(
                seats.rows, text_lookup, ["node"], spread_by="left_block, right_block"
            )
        return spill(
            tiles.groupBy(*_TILE_KEY).applyInArrow(find_links, "src bigint, dst bigint")
        )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return _filter_by_signature(tile, threshold).drop_columns("signature")

    leader_assignments = _assign_leaders(members, node_texts.select("node", "weight"))
    links = verify_tiles(_build_leader_tiles(leader_assignments))
    assigned_nodes = candidates.select("node", "signature").join(
        leader_assignments.drop("leader", "block"), "node"
    )
    node_classes = spill(_with_class(assigned_nodes, links))
    assignments = members.drop("size").join(
        prepare_skew_join_side(node_classes.drop("signature")), "node"
    )
    assignments = assignments.withColumn("party", col("class"))
    unresolved = _unresolved_buckets(assignments)
    if not unresolved.where(_IS_OVERSIZED).is_empty:
        assignments = _prune_oversized_buckets(
            assignments, unresolved.where(_IS_OVERSIZED), node_texts, width, threshold
        )
        unresolved = _unresolved_buckets(assignments)
    pending_tiles = _open_tiles(assignments, unresolved, node_classes).groupBy(
        *_TILE_KEY
    )
    links = links.union(
        verify_tiles(pending_tiles.applyInArrow(filter_candidates, _ASSIGNMENT_SCHEMA))
    )
    return _select_representatives(_with_class(doc_index, links))


def _make_signature_fn(
    width: int, bands: int, rows: int
) -> Callable[[pa.Array], list[pa.Array]]:
    """Build a function that gives each text a bucket per band and a signature byte per register."""

    def compute_signatures(texts: pa.Array) -> list[pa.Array]:
        registers = WeightedShingles.of(texts, width).signatures(bands * rows).ravel()
        band_ids = np.tile(np.arange(bands, dtype=np.uint64), len(texts))
        buckets = (ngram_hashes(registers, rows)[::rows] + band_ids).view(np.int64)
        offsets = np.arange(len(texts) + 1)
        signatures = arrays.as_binary(
            registers.astype(np.uint8), offsets * bands * rows
        )
        return [arrays.as_lists(buckets, offsets * bands), signatures]

    return compute_signatures


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return (``bucket``, ``node``, ``size``) for buckets with more than one node."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket").agg(expr("count(*) AS size")).where("size > 1")
    )
    return spill(join_facts(entries, bucket_sizes, ["bucket"], spread_by="node"))


def _fetch_node_texts(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Fetch each node's ``text`` and ``weight`` from one source row, not from every duplicate."""
    join_key = struct("doc_id", "digest").alias("source")
    matched = texts.select(join_key, "text").join(
        prepare_skew_join_side(nodes.select(join_key, "node")), "source"
    )
    node_texts = matched.select("node", "text").distinct()
    return spill(node_texts.withColumn("weight", octet_length("text") + MEMBER_BYTES))


def _assign_leaders(members: DataFrame, weights: DataFrame) -> DataFrame:
    """Assign each node the most common ``leader`` of its buckets and a ``block`` under that leader.

    A bucket's leader is the member with the largest total size across all its buckets. In a group
    of edited copies, that is the original.
    """
    connectivity = members.groupBy("node").agg(expr("sum(size) AS company"))
    leaders = (
        members.join(connectivity, "node")
        .groupBy("bucket")
        .agg(expr("max(struct(company, node)).node AS leader"))
    )
    node_leaders = spill(
        join_facts(members, leaders, ["bucket"], spread_by="node")
        .groupBy("node")
        .agg(mode("leader", deterministic=True).alias("leader"))
        .join(weights, "node")
    )
    block_counts = node_leaders.groupBy("leader").agg(
        expr(f"ceil(sum(weight) / {BLOCK_BYTES}) blocks")
    )
    return (
        join_facts(node_leaders, block_counts, ["leader"], spread_by="node")
        .selectExpr("node", "weight", "leader", "pmod(xxhash64(node), blocks) AS block")
        .withColumn("home", xxhash64("leader", "block"))
    )


def _build_leader_tiles(leader_assignments: DataFrame) -> DataFrame:
    """Build one tile per block, containing the block's nodes and their leader."""
    assignments = leader_assignments.selectExpr(
        "leader AS bucket",
        "block AS left_block",
        "block AS right_block",
        "explode(array(leader, node)) AS node",
    )
    return assignments.distinct().selectExpr(
        "*", "true AS is_left", "node AS class", "node AS home"
    )


def _unresolved_buckets(seats: DataFrame) -> Measured:
    """Return buckets with pairs left to compare. Pairs within one ``party`` need no comparison."""
    unresolved = (
        seats.groupBy("bucket", "party")
        .agg(
            expr("sum(weight) AS weight"), expr("min(home) low"), expr("max(home) high")
        )
        .groupBy("bucket")
        .agg(
            expr("max_by(party, struct(weight, party)) AS largest"),
            expr(f"ceil((sum(weight) - max(weight)) / {BLOCK_BYTES}) AS minor_blocks"),
            expr(f"ceil(max(weight) / {BLOCK_BYTES}) AS major_blocks"),
            expr("min(low) = max(high) AS have_met"),
        )
        .where("minor_blocks > 0 AND NOT have_met")
    )
    return measure(unresolved, _IS_OVERSIZED)


def _prune_oversized_buckets(
    seats: DataFrame,
    oversized: Measured,
    node_texts: DataFrame,
    width: int,
    threshold: float,
) -> DataFrame:
    """Prune oversized buckets using the fraction of each text's weight shared with other classes.

    Texts with overlap fractions a and b have a similarity of at most 1 / (1/a + 1/b - 1), so a text
    whose overlap is below the threshold t has no remaining match. Two texts whose overlaps are
    below 2t / (1 + t) cannot match each other, so all such texts are put in one ``party``.
    """

    def compute_shingle_shares(texts: pa.Array) -> list[pa.Array]:
        shingles = WeightedShingles.of(texts, width)
        text_ids = arrays.run_indices(np.diff(shingles.offsets))
        shares = shingles.weights / np.bincount(text_ids, shingles.weights)[text_ids]
        hashes = shingles.hashes.view(np.int64)
        structs = pa.StructArray.from_arrays([hashes, shares], ["shingle", "share"])
        return [arrays.as_lists(structs, shingles.offsets)]

    flags = oversized.project("bucket", "true AS crowded")
    flagged = join_facts(seats, flags, ["bucket"], spread_by="node", how="left")
    flagged_nodes = prepare_skew_join_side(
        flagged.where("crowded").select("node", "class").distinct()
    )
    node_shingles = map_chunks(
        node_texts.select("node", "text").join(flagged_nodes, "node"),
        compute_shingle_shares,
        "shingles array<struct<shingle: bigint, share: double>>",
    ).selectExpr("node", "class", "inline(shingles)")
    shingle_flags = node_shingles.groupBy("shingle").agg(
        expr("min(class) < max(class) AS is_common")
    )
    overlaps = join_facts(
        node_shingles, shingle_flags.where("is_common"), ["shingle"], spread_by="node"
    )
    overlaps = overlaps.groupBy("node").agg(expr("sum(share) + 1e-9 AS share"))
    party_expr = expr(
        f"IF(crowded AND share < {2 * threshold / (1 + threshold)}, -1, party)"
    )
    candidates = flagged.join(prepare_skew_join_side(overlaps), "node", "left")
    candidates = candidates.where(f"crowded IS NULL OR share >= {threshold}")
    return spill(candidates.withColumn("party", party_expr).select(seats.columns))


def _open_tiles(seats: DataFrame, mixed: Measured, classed: DataFrame) -> DataFrame:
    """Assign members of unresolved buckets to tiles so that every pending pair shares a tile.

    The blocks of a bucket's largest ``party`` are numbered last and only appear on the right side.
    """
    block_expr = """IF(party = largest, minor_blocks + pmod(xxhash64(node), major_blocks),
                  pmod(xxhash64(node), minor_blocks))"""
    other_block_expr = (
        "explode(sequence(0L, minor_blocks + IF(party = largest, 0, major_blocks) - 1))"
    )
    return (
        join_facts(seats, mixed, ["bucket"], spread_by="node")
        .join(classed.select("node", "signature"), "node")
        .selectExpr("*", f"{block_expr} AS block", f"{other_block_expr} AS facing")
        .selectExpr(
            "bucket",
            "least(block, facing) AS left_block",
            "greatest(block, facing) AS right_block",
            "block <= facing AS is_left",
            "node",
            "class",
            "home",
            "signature",
        )
    )


def _pending_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and a mask of the pairs still to compare."""
    is_left, classes, home_ids = (
        tile[name].to_numpy() for name in ("is_left", "class", "home")
    )
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    if tile["left_block"][0] == tile["right_block"][0]:
        return (
            left,
            left,
            (classes[:, None] < classes) & (home_ids[:, None] != home_ids),
        )
    different_home = home_ids[left, None] != home_ids[right]
    return left, right, (classes[left, None] != classes[right]) & different_home


def _filter_by_signature(tile: pa.Table, threshold: float) -> pa.Table:
    """Keep tile members whose signature is close to one from another class on the opposite side."""
    left, right, is_pending = _pending_pairs(tile)
    signatures = arrays.from_binary(tile["signature"].combine_chunks())[0].reshape(
        len(tile), -1
    )
    size = signatures.shape[1]
    min_matches = size * threshold - SIGNATURE_MARGIN * math.sqrt(
        size * threshold * (1 - threshold)
    )
    for chunk in arrays.slices(np.full(len(left), size * len(right)), BLOCK_BYTES):
        match_counts = (signatures[left[chunk], None] == signatures[right]).sum(
            axis=2, dtype=np.uint16
        )
        is_pending[chunk] &= match_counts >= min_matches
    return tile.take(
        np.union1d(left[is_pending.any(axis=1)], right[is_pending.any(axis=0)])
    )


def _spanning_links(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    """Return a spanning forest of the links in a tile that pass exact verification."""
    left, right, is_pending = _pending_pairs(tile)
    shingles = WeightedShingles.of(tile["text"].combine_chunks(), width)
    if is_pending.sum() > len(tile):
        is_pending &= shingles.similarity_ceilings(left, right) >= threshold - 1e-9
    nodes = tile["node"].to_numpy()
    classes = tile["class"].to_numpy().copy()
    links = []
    for i, row_mask in zip(left, is_pending):
        for j in right[row_mask & (classes[right] != classes[i])]:
            if classes[i] != classes[j] and shingles.similarity(i, j) >= threshold:
                classes[classes == classes[j]] = classes[i]
                links.append((nodes[i], nodes[j]))
    return pa.table(
        dict(zip(["src", "dst"], np.array(links, np.int64).reshape(-1, 2).T))
    )


def _with_class(rows: DataFrame, links: DataFrame) -> DataFrame:
    joined = join_facts(
        rows, find_link_components(links), ["node"], spread_by="*", how="left"
    )
    return joined.withColumn("class", coalesce("leader", "node")).drop("leader")


def _select_representatives(rows: DataFrame) -> DataFrame:
    classes = rows.groupBy("class").agg(
        expr("min(struct(doc_id IS NULL, doc_id, text_hash, row)) AS best"),
        expr("count(*) AS size"),
    )
    duplicate_classes = classes.where("size > 1")
    return join_facts(
        rows, duplicate_classes, ["class"], spread_by="row", how="left"
    ).selectExpr(
        "doc_id",
        "IF(best IS NULL, doc_id, best.doc_id) AS class_id",
        "coalesce(size, 1) AS class_size",
        "best IS NULL OR best.row = row AS kept",
        "text_hash",
    )
