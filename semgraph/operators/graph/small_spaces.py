"""Reachability and shortest trails for namespaces whose edges fit in a single task.

Most namespaces are small, and one join per hop would shuffle their searches repeatedly. Instead,
their edges are replicated to each block of searches in one shuffle, and all hops run in that task.
Tie-breaking matches ``walks``, so the size threshold affects only performance, not results.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from semgraph.model import MAX_DEPTH, Graph
from semgraph.operators.graph.walks import allowed_edges, starts
from semgraph.runtime import Measured, measure

MAX_EDGES = 1 << 15
BLOCK_SEARCHES = 128
# Search batches are sized so that a single hop expands at most this many steps.
STEPS_AT_ONCE = 1 << 20

_EDGE_COLUMNS = ["edge_key", "src", "dst", "label"]
_UNREACHED = MAX_DEPTH + 1


def split_namespaces_by_size(
    graph: Graph, searches: Measured
) -> tuple[Measured, Measured]:
    """Split the searched namespaces into small and large, each with its number of ``blocks``."""
    edges = searches.prune(graph.edges, "db_id").selectExpr("db_id", "true AS is_edge")
    sizes = (
        edges.union(searches.rows.selectExpr("db_id", "false"))
        .groupBy("db_id")
        .agg(
            expr(f"count_if(is_edge) <= {MAX_EDGES} AS fits"),
            expr(f"ceil(count_if(NOT is_edge) / {BLOCK_SEARCHES}) AS blocks"),
        )
    )
    spaces = measure(sizes.where("blocks > 0"), "fits", "NOT fits")
    return spaces.where("fits"), spaces.where("NOT fits")


def find_reachable_in_blocks(
    graph: Graph, searches: Measured, spaces: Measured, label: str
) -> DataFrame:
    """Return each reachable ``node_key`` and its minimum ``hops`` per ``search`` in small ``spaces``.

    ``label`` is a SQL expression for the edge label to follow up to ``depth``; null allows any.
    """
    edges = allowed_edges(graph.edges, searches, f"array({label})")
    seeds = starts(graph, searches.project("*", "db_id AS space", f"{label} AS wanted"))
    return _run_kernel_in_blocks(
        edges,
        seeds,
        spaces,
        _reachability_kernel,
        "search bigint, node_key bigint, hops int",
    )


def find_paths_in_blocks(graph: Graph, pairs: Measured, spaces: Measured) -> DataFrame:
    """Find a shortest trail from ``entity_id`` to ``other_id`` per ``search`` in small ``spaces``.

    Returns ``hops``, ``node_keys`` and ``edge_keys``. Pairs over ``depth`` edges apart are omitted.
    """
    common_exprs = [
        "search",
        "db_id",
        "db_id AS space",
        "depth",
        "string(NULL) AS wanted",
    ]
    common_exprs.append("entity_id = other_id AS closed")
    sources = pairs.project(*common_exprs, "entity_id", "true AS is_source")
    targets = pairs.project(
        *common_exprs, "other_id AS entity_id", "false AS is_source"
    )
    edges = allowed_edges(graph.edges, pairs, None)
    seeds = starts(graph, sources.union(targets))
    schema_ddl = (
        "search bigint, hops int, node_keys array<bigint>, edge_keys array<bigint>"
    )
    return _run_kernel_in_blocks(
        edges, seeds, spaces, _shortest_path_kernel, schema_ddl
    )


def _run_kernel_in_blocks(
    edges: DataFrame,
    seeds: DataFrame,
    spaces: Measured,
    kernel: Callable[["_Searches"], list],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``kernel`` to each namespace's searches in batches; its output follows ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_block(edges: pa.Table, seeds: pa.Table) -> pa.Table:
        if not (len(edges) and len(seeds)):
            return arrow_schema.empty_table()
        csr = _CsrGraph(edges, seeds)
        batch_size = max(STEPS_AT_ONCE // max(len(csr.next), len(csr.keys)), 1)
        batch_ids = (
            np.unique(seeds["search"].to_numpy(), return_inverse=True)[1] // batch_size
        )
        batches = (
            _Searches(csr, seeds.filter(batch_ids == batch_id))
            for batch_id in np.unique(batch_ids)
        )
        return pa.concat_tables(
            pa.table(kernel(batch), schema=arrow_schema) for batch in batches
        )

    replicated_edges = (
        edges.dropna(subset=["src", "dst"])
        .join(spaces.for_join, "db_id")
        .selectExpr(
            "db_id", "explode(sequence(0L, blocks - 1)) AS block", *_EDGE_COLUMNS
        )
    )
    bucketed_seeds = seeds.join(spaces.for_join, expr("space = db_id")).selectExpr(
        *seeds.columns, "pmod(xxhash64(search), blocks) AS block"
    )
    cogrouped = replicated_edges.groupBy("db_id", "block").cogroup(
        bucketed_seeds.groupBy("space", "block")
    )
    return cogrouped.applyInArrow(process_block, schema)


class _CsrGraph:
    """A namespace's undirected CSR adjacency. ``offsets[v:v + 2]`` bounds the steps from ``keys[v]``."""

    def __init__(self, edges: pa.Table, seeds: pa.Table):
        endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
        self.keys = np.union1d(endpoints, seeds["node"].to_numpy())
        src_indices = np.searchsorted(self.keys, endpoints)
        order = np.argsort(src_indices)
        steps = edges.take(order % len(edges))
        self.offsets = np.searchsorted(
            src_indices[order], np.arange(len(self.keys) + 1)
        )
        self.next = np.roll(src_indices, len(edges))[order]
        self.edge = steps["edge_key"].to_numpy()
        self._wanted = pc.unique(seeds["wanted"].drop_null())
        self.label = self.numbered(steps["label"])

    def numbered(self, labels: pa.ChunkedArray) -> np.ndarray:
        """Dictionary-encode the labels, using -1 for nulls and labels that no search filters on."""
        return pc.index_in(labels, self._wanted).fill_null(-1).to_numpy()


class _Searches:
    """A vectorized batch of searches. Search ``s`` at vertex ``v`` is *state* ``s * size + v``."""

    def __init__(self, csr: _CsrGraph, seeds: pa.Table):
        self.space = csr
        self.seeds = seeds
        self.size = len(csr.keys)
        self.ids, first_indices = np.unique(
            seeds["search"].to_numpy(), return_index=True
        )
        self.rows = seeds.take(first_indices)
        self.depth, self.label = self.rows["depth"].to_numpy(), csr.numbered(
            self.rows["wanted"]
        )
        search_idx = np.searchsorted(self.ids, seeds["search"].to_numpy())
        self.starts = search_idx * self.size + np.searchsorted(
            csr.keys, seeds["node"].to_numpy()
        )

    def steps(self, states: np.ndarray) -> np.ndarray:
        """Return the allowed steps from ``states`` as rows: source state, target state, edge key."""
        csr, (search_idx, node_idx) = self.space, np.divmod(states, self.size)
        degrees = csr.offsets[node_idx + 1] - csr.offsets[node_idx]
        state_idx = np.arange(len(states)).repeat(degrees)
        step_idx = (
            np.arange(len(state_idx))
            + (csr.offsets[node_idx + 1] - degrees.cumsum())[state_idx]
        )
        label = self.label[search_idx[state_idx]]
        is_allowed = (label < 0) | (label == csr.label[step_idx])
        state_idx = state_idx[is_allowed]
        step_idx = step_idx[is_allowed]
        next_states = search_idx[state_idx] * self.size + csr.next[step_idx]
        return np.array([states[state_idx], next_states, csr.edge[step_idx]])

    def node_keys(self, states: np.ndarray) -> np.ndarray:
        return self.space.keys[states % self.size]


class _BfsTrees:
    """Breadth-first search trees that store each state's ``hops``, ``parent`` and root ``seed``.

    ``via`` is the smallest edge key that reaches a state; ``branch`` is the first edge on its path.
    """

    def __init__(self, searches: _Searches, frontier: np.ndarray, radius: np.ndarray):
        self.hops = np.full(len(radius) * searches.size, _UNREACHED)
        self.seed, self.parent, self.branch, self.via = np.zeros(
            (4, len(self.hops)), np.int64
        )
        self.hops[frontier], self.seed[frontier], self.parent[frontier] = (
            0,
            frontier,
            frontier,
        )
        for hop in range(radius.max()):
            steps = searches.steps(frontier[radius[frontier // searches.size] > hop])
            new_steps = steps[:, self.hops[steps[1]] == _UNREACHED]
            new_steps = new_steps[:, np.argsort(new_steps[2])]
            parents, frontier, edge = new_steps[
                :, np.unique(new_steps[1], return_index=True)[1]
            ]
            self.hops[frontier], self.parent[frontier], self.via[frontier] = (
                hop + 1,
                parents,
                edge,
            )
            self.seed[frontier], self.branch[frontier] = self.seed[
                parents
            ], self.left_by(parents, edge)

    def left_by(self, states: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Return the first edge of the path to each state, once extended by the given edge."""
        return np.where(self.hops[states] > 0, self.branch[states], edges)


def _find_middle_edges(
    searches: _Searches, forward: _BfsTrees, backward: _BfsTrees, closed: np.ndarray
) -> np.ndarray:
    """Return the middle edges of trails within the depth as rows: source, target, edge key, length.

    For a ``closed`` search both trees are identical, and the edge must join two distinct branches.
    """
    depth = searches.depth.repeat(searches.size)
    src, dst, edge = searches.steps(np.flatnonzero(2 * forward.hops < depth))
    length = forward.hops[src] + 1 + backward.hops[dst]
    is_middle = (length <= depth[src]) & (backward.hops[dst] == length // 2)
    same_branch = (length > 1) & (
        forward.left_by(src, edge) == backward.left_by(dst, edge)
    )
    is_trail = ~(closed[src // searches.size] & same_branch)
    return np.array([src, dst, edge, length])[:, is_middle & is_trail]


def _reachability_kernel(searches: _Searches) -> list:
    """Return search ids, node keys and hops. A seed is included only if a trail leads back to it."""
    trees = _BfsTrees(searches, searches.starts, searches.depth)
    *endpoints, _, length = _find_middle_edges(
        searches, trees, trees, np.ones(len(searches.ids), bool)
    )
    hops = np.where(trees.hops > 0, trees.hops, _UNREACHED)
    for endpoint in endpoints:
        np.minimum.at(hops, trees.seed[endpoint], length)
    reached = np.flatnonzero(hops < _UNREACHED)
    return [
        searches.ids[reached // searches.size],
        searches.node_keys(reached),
        hops[reached],
    ]


def _shortest_path_kernel(searches: _Searches) -> list:
    """Return search ids, hops, node keys and edge keys of shortest trails; smallest keys break ties."""
    is_source = searches.seeds["is_source"].to_numpy()
    depth = searches.depth
    forward = _BfsTrees(searches, searches.starts[is_source], (depth - 1) // 2)
    backward = _BfsTrees(searches, searches.starts[~is_source], depth // 2)
    middle_edges = _find_middle_edges(
        searches, forward, backward, searches.rows["closed"].to_numpy()
    )
    search_idx = middle_edges[0] // searches.size
    min_length = np.full(len(depth), _UNREACHED)
    np.minimum.at(min_length, search_idx, middle_edges[-1])
    src, dst, edge, length = middle_edges[:, middle_edges[-1] == min_length[search_idx]]
    search_idx = src // searches.size
    trail_idx = np.arange(len(src))

    # Backtrack both halves to their seeds. A seed's own ``via`` is written past the trail's end.
    nodes, edges = np.zeros((2, MAX_DEPTH + 1, len(trail_idx)), np.int64)
    edges[forward.hops[src], trail_idx] = edge
    for _ in range(MAX_DEPTH // 2 + 1):
        src_pos = forward.hops[src]
        dst_pos = length - backward.hops[dst]
        nodes[src_pos, trail_idx], edges[src_pos - 1, trail_idx] = (
            searches.node_keys(src),
            forward.via[src],
        )
        nodes[dst_pos, trail_idx], edges[dst_pos, trail_idx] = (
            searches.node_keys(dst),
            backward.via[dst],
        )
        src = forward.parent[src]
        dst = backward.parent[dst]
    order = np.lexsort((*nodes[::-1], *edges[::-1], search_idx))
    best_idx = order[np.unique(search_idx[order], return_index=True)[1]]
    hops = length[best_idx]
    key_lists = _build_prefix_lists(nodes.T[best_idx], hops + 1), _build_prefix_lists(
        edges.T[best_idx], hops
    )
    return [searches.ids[search_idx[best_idx]], hops, *key_lists]


def _build_prefix_lists(rows: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    values = rows[np.arange(rows.shape[1]) < lengths[:, None]]
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )
