"""Near-duplicate detection with SimHash (Charikar, 2002) and sharded BK-trees.

Each distinct fingerprint is a graph node. Fingerprints are split into ``radius + 1`` bit blocks,
so two nodes within the Hamming radius match on at least one block and share the *bucket* keyed by
that block and its value. Oversized buckets are split recursively on their remaining bits. This
terminates because a bucket with ``f`` free bits holds at most ``2 ** f`` nodes. No link is missed,
regardless of data skew.

A BK-tree is built for each bucket with multiple nodes, in shards on the executors. If the shards
are small enough, they are broadcast and searched map-side. Otherwise the nodes are shuffled to
their shards. Each task emits only the spanning links of its connected components.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, pmod

from semgraph.llm import arrays
from semgraph.llm.bk_tree import Forest
from semgraph.llm.corpus import map_chunks, select_texts_with_hash
from semgraph.llm.words import WHITE_SPACE, Words
from semgraph.llm.xxh64 import hash_slices
from semgraph.operators.graph.components import find_link_components, local_roots
from semgraph.operators.keyed import join_facts
from semgraph.runtime import measure, spill

HASH_SEED = 42
MAX_RADIUS = 8
# Maximum nodes per tree, target nodes per shard, and probes per vectorised search.
TREE_NODES = 1 << 11
SHARD_NODES = 1 << 17
PROBE_BATCH_SIZE = 1 << 11
SHINGLE_BATCH_SIZE = 1 << 17

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_WHITESPACE_TO_SPACE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
_FOREST_SCHEMA = (
    "shard bigint, names array<bigint>, fingerprints array<bigint>, edges array<bigint>"
)
_LINKS_SCHEMA = "src bigint, dst bigint"


def simhash_components(docs: DataFrame, radius: int = 2, width: int = 3) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``fingerprint``, ``component_id``, ``component_size``, ``kept`` and
    ``text_hash`` (used by ``corpus.filter_kept_docs``) for each document. The fingerprint is a
    signed 64-bit integer computed from the ``width``-word shingles of the full text after ASCII
    lowercasing. Documents are linked if their fingerprints differ in at most ``radius`` bits. Each
    component is identified by its smallest id (nulls last), and that document is marked ``kept``.

    Null, empty and blank texts have fingerprint 0, which is linked like any other. Tied bit votes
    resolve to 0. Duplicate rows are all counted and get the same result.
    """
    return fingerprint_components(fingerprint_table(docs, width), radius)


def fingerprint_table(docs: DataFrame, width: int = 3) -> DataFrame:
    """Return each document's ``doc_id``, ``text_hash`` and ``fingerprint`` for clustering."""
    if width < 1:
        raise ValueError("width must be positive")
    texts = select_texts_with_hash(docs)
    return map_chunks(
        texts, lambda chunk: [fingerprints(chunk, width)], "fingerprint bigint"
    )


def fingerprint_components(table: DataFrame, radius: int = 2) -> DataFrame:
    """Compute the ``simhash_components`` result from the output of ``fingerprint_table``.

    A previous result is also valid input, so a new batch can be added, or the corpus reclustered
    at another radius, without rereading the texts. Null fingerprints are treated as 0, and extra
    columns are ignored.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must lie between 0 and {MAX_RADIUS}")
    docs = spill(
        table.selectExpr("doc_id", "text_hash", "nvl(fingerprint, 0L) AS fingerprint")
    )
    nodes = spill(
        docs.groupBy("fingerprint").agg(
            expr("min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash)) AS first"),
            expr("count(*) AS size"),
        )
    )
    roots = find_link_components(spanning_links(nodes.select("fingerprint"), radius))
    duplicates = spill(
        nodes.join(roots.toDF("fingerprint", "leader"), "fingerprint", "left")
        .where("size > 1 OR leader IS NOT NULL")
        .withColumn("leader", coalesce("leader", "fingerprint"))
    )
    totals = duplicates.groupBy("leader").agg(
        expr("min(first) first"), expr("sum(size) size")
    )
    membership = duplicates.select("fingerprint", "leader")
    components = join_facts(
        membership, totals, ["leader"], spread_by="fingerprint"
    ).selectExpr(
        "fingerprint",
        "first.doc_id AS first_id",
        "first.text_hash AS first_hash",
        "size",
    )
    labelled_docs = join_facts(
        docs, components, ["fingerprint"], spread_by="doc_id", how="left"
    )
    return labelled_docs.selectExpr(
        "doc_id",
        "fingerprint",
        "nvl2(size, first_id, doc_id) AS component_id",
        "nvl(size, 1) AS component_size",
        "size IS NULL OR (doc_id <=> first_id AND text_hash = first_hash) AS kept",
        "text_hash",
    )


def fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are joined by a single space, and repeated shingles count each time. A text with fewer
    than ``width`` words forms a single shingle.
    """
    words = Words.split(pc.ascii_lower(texts))
    data = _join_with_spaces(words)
    starts = arrays.lengths_to_offsets(words.ends - words.starts + 1)
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    word_indices = arrays.concat_ranges(words.offsets[:-1], counts)
    text_indices = arrays.run_indices(counts)
    votes = np.zeros((len(texts), 8, 8))
    for offset in range(0, len(word_indices), SHINGLE_BATCH_SIZE):
        word_idx, text_idx = (
            column[offset : offset + SHINGLE_BATCH_SIZE]
            for column in (word_indices, text_indices)
        )
        hashes = hash_slices(
            data, starts[word_idx], starts[word_idx + widths[text_idx]] - 1, HASH_SEED
        )
        hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
        bin_offsets = text_idx * 256
        for byte_idx, values in enumerate(hash_bytes.T):
            histogram = np.bincount(bin_offsets + values, minlength=len(texts) * 256)
            votes[:, byte_idx] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
    is_set = 2 * votes.reshape(-1, 64) > counts[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def spanning_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Return (``src``, ``dst``) links between distinct ``fingerprint`` values.

    The links give the same connected components as linking every pair within ``radius``.
    """
    sc = nodes.sparkSession.sparkContext
    members = measure(_assign_buckets(nodes, radius), count="count(*)")
    n_shards = max(members.metrics["count"] // SHARD_NODES, sc.defaultParallelism)
    probes = members.rows.withColumn("shard", pmod("bucket", lit(n_shards)))
    trees = measure(probes.groupBy("shard").applyInArrow(_build_forest, _FOREST_SCHEMA))
    if not trees.is_small:

        def search_cogroup(shard_probes: pa.Table, shard_forest: pa.Table) -> pa.Table:
            return _search_shard(shard_probes, shard_forest, radius)

        forests = trees.rows.selectExpr("shard AS home", *Forest._fields).groupBy(
            "home"
        )
        return (
            probes.groupBy("shard")
            .cogroup(forests)
            .applyInArrow(search_cogroup, _LINKS_SCHEMA)
        )
    forests_bc = sc.broadcast(trees.rows.toArrow())

    def search_broadcast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["shard"].unique():
                shard_forest = forests_bc.value.slice(
                    pc.index(forests_bc.value["shard"], shard).as_py(), 1
                )
                shard_probes = batch.filter(pc.equal(batch["shard"], shard))
                yield from _search_shard(
                    shard_probes, shard_forest, radius
                ).to_batches()

    return probes.mapInArrow(search_broadcast, _LINKS_SCHEMA)


def _join_with_spaces(words: Words) -> bytes:
    """Concatenate the words, with a single space after each."""
    data = np.frombuffer(words.data.translate(_WHITESPACE_TO_SPACE), np.uint8)
    keep_mask = data != ord(" ")
    keep_mask[words.ends] = True
    return data[keep_mask].tobytes()


def _assign_buckets(nodes: DataFrame, radius: int) -> DataFrame:
    """Assign nodes to buckets of bounded size so that any two within ``radius`` share a bucket.

    Returns (``bucket``, ``fingerprint``) rows. Members of a bucket match on the bits of the
    ``fixed`` mask. The remaining bits are assigned to blocks round-robin, and each ``narrower``
    mask adds one block to ``fixed``.
    """
    free_bits_sql = "filter(sequence(0, 63), bit -> getbit(fixed, bit) = 0)"
    child_masks_sql = f"""transform(sequence(0, {radius}), block -> aggregate(
        filter({free_bits_sql}, (bit, turn) -> turn % {radius + 1} = block),
        fixed, (mask, bit) -> mask | shiftleft(1L, bit))) AS narrower"""
    max_size = max(TREE_NODES, 2**radius)
    bucket_key = ["bucket", "fixed"]
    within_limit = f"count <= {max_size}"
    over_limit = f"count > {max_size}"
    initial_masks = nodes.sparkSession.sql(
        f"SELECT {child_masks_sql} FROM VALUES (0L) AS whole(fixed)"
    ).first()
    pending = nodes.withColumn(
        "narrower", lit(initial_masks.narrower).cast("array<bigint>")
    )
    assignments = []
    while True:
        entries = pending.selectExpr("fingerprint", "explode(narrower) AS fixed")
        entries = entries.selectExpr(
            "*", "xxhash64(fixed, fingerprint & fixed) AS bucket"
        )
        bucket_sizes = measure(
            entries.groupBy(*bucket_key).count().where("count > 1"),
            within_limit,
            over_limit,
        )
        assigned = join_facts(
            entries,
            bucket_sizes.where(within_limit),
            bucket_key,
            spread_by="fingerprint",
        )
        assignments.append(assigned.select("bucket", "fingerprint"))
        if bucket_sizes.where(over_limit).is_empty:
            return reduce(DataFrame.union, assignments)
        oversized = bucket_sizes.where(over_limit).rows.selectExpr(
            *bucket_key, child_masks_sql
        )
        pending = spill(
            join_facts(entries, oversized, bucket_key, spread_by="fingerprint").drop(
                *bucket_key
            )
        )


def _build_forest(members: pa.Table) -> pa.Table:
    forest = Forest.grow(
        members["bucket"].to_numpy(), members["fingerprint"].to_numpy()
    )
    columns = {
        name: arrays.as_lists(values, [0, len(values)])
        for name, values in forest._asdict().items()
    }
    return pa.table({"shard": members["shard"][:1], **columns})


def _search_shard(
    probes: pa.Table | pa.RecordBatch, shard: pa.Table, radius: int
) -> pa.Table:
    """Search a shard in batches sorted by bucket, reducing matches to spanning links per batch."""
    forest = Forest(*(arrays.from_lists(shard[name])[0] for name in Forest._fields))
    probes = probes.sort_by("bucket")
    buckets = probes["bucket"].to_numpy()
    values = probes["fingerprint"].to_numpy()
    links = [pa.table({"src": values[:0], "dst": values[:0]})]
    for offset in range(0, len(probes), PROBE_BATCH_SIZE):
        batch_slice = slice(offset, offset + PROBE_BATCH_SIZE)
        src, dst = forest.search(buckets[batch_slice], values[batch_slice], radius)
        links.append(
            _reduce_to_spanning_links(
                pa.table({"src": src[src < dst], "dst": dst[src < dst]})
            )
        )
    return _reduce_to_spanning_links(pa.concat_tables(links))


def _reduce_to_spanning_links(links: pa.Table) -> pa.Table:
    root_links = local_roots(links).rename_columns(["src", "dst"])
    return root_links.filter(pc.not_equal(root_links["src"], root_links["dst"]))
