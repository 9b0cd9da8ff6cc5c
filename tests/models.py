"""Reference implementations that compute expected job output in plain Python, without Spark or SQL."""

import hashlib
import json
import re
from collections import Counter, defaultdict
from functools import cached_property
from itertools import combinations, product
from types import SimpleNamespace

import numpy as np

from semgraph.operators.tools.catalog import TOOLS
from tests.brute_force import GraphModel, normalize_uuid, is_valid, rank_by_distance
from tests.tables import read_ordered_calls, read_table_rows

WRITE_OPS = ("upsert", "insert", "update", "delete")
NUMBER_PATTERN = r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)"


def limit(request) -> int:
    return 10 if request.k is None else min(max(request.k, 1), 200)


def get_request_depth(request, default: int) -> int:
    """Return the request's depth, or 0 if it is out of range."""
    depth = default if request.depth is None else request.depth
    return depth if 1 <= depth <= 5 else 0


def joined(keys) -> str:
    return ",".join(map(str, keys))


def to_float32_list(values) -> list[float]:
    with np.errstate(over="ignore"):
        return np.array([float(str(value)) for value in values], np.float32).tolist()


def cosine(a, b) -> float | None:
    if a is None or b is None:
        return None
    norm_product = np.linalg.norm(a.embedding) * np.linalg.norm(b.embedding)
    return (
        round(float(np.dot(a.embedding, b.embedding) / norm_product), 6)
        if norm_product
        else 0.0
    )


def try_parse_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return NotImplemented


def first_or_none(value):
    return value[0] if isinstance(value, list) and value else None


def decode_embedding(call) -> tuple:
    if call.status != 200:
        return "no_reply" if call.status is None else "http_error", None, None
    if (body := try_parse_json(call.response)) is NotImplemented:
        return "bad_json", None, None
    layout = values = None
    if isinstance(body, dict):
        entry = first_or_none(body.get("data"))
        candidates = {
            "embeddings": first_or_none(body.get("embeddings")),
            "embedding": body.get("embedding"),
            "data": entry.get("embedding") if isinstance(entry, dict) else None,
        }
        layout, values = next(
            (item for item in candidates.items() if item[0] in body), (None, None)
        )
    elif isinstance(body, list):
        layout, values = (
            ("nested", body[0])
            if isinstance(first_or_none(body), list)
            else ("flat", body)
        )
    if not isinstance(values, list) or len(values) != 768:
        return "bad_dim" if isinstance(values, list) else "bad_layout", layout, None
    is_numeric = all(
        re.fullmatch(NUMBER_PATTERN, str(value).strip().lower(), re.ASCII)
        for value in values
    )
    valid = is_numeric and is_valid(to_float32_list(values))
    return (
        ("ok", layout, to_float32_list(values))
        if valid
        else ("bad_element", layout, None)
    )


class ReferenceModel:
    """In-memory model of a folder's tables. Each public method yields the same-named job's expected rows."""

    def __init__(self, folder):
        self._folder = folder
        self._graph = GraphModel.load(folder)
        self._steps = {}
        self._spaces = {
            namespace.db_id for namespace in read_table_rows(folder, "kg_spaces")
        }
        self._vectors = {
            (v.db_id, v.vector_id): v for v in read_table_rows(folder, "kg_vectors")
        }
        self._people = {
            (p.db_id, p.person_id): p for p in read_table_rows(folder, "people")
        }
        for row in (*self._vectors.values(), *self._people.values()):
            row.seq = row.embedding_seq = row.metadata_seq = None

    def vector_batch_upsert(self, op="upsert"):
        self._write(self._calls("vector_changes", op))
        for v in self._vectors.values():
            yield v.db_id, v.vector_id, v.embedding, v.metadata, v.payload, v.seq

    def vector_batch_insert(self):
        return self.vector_batch_upsert("insert")

    def vector_update(self):
        self._write(self._calls("vector_changes", "update"))
        for key, v in self._vectors.items():
            yield *key, v.embedding, v.metadata, v.payload, v.embedding_seq, v.metadata_seq

    def vector_log_replay(self):
        self._write(self._calls("vector_changes", *WRITE_OPS))
        return (
            (*key, v.embedding, v.metadata, v.payload)
            for key, v in self._vectors.items()
        )

    def vector_text_import(self):
        for change in self._calls("vector_changes", "import"):
            inner = (change.embedding_text or "").strip("[]")
            tokens = (
                [token.strip().lower() for token in inner.split(",")] if inner else []
            )
            if change.embedding_text is None:
                result = "null_text", None, None
            elif not all(
                re.fullmatch(NUMBER_PATTERN, token, re.ASCII) for token in tokens
            ):
                result = "not_a_number", None, None
            elif not is_valid(to_float32_list(tokens)):
                result = (
                    "non_finite" if len(tokens) == 768 else "bad_dim",
                    len(tokens),
                    None,
                )
            else:
                result = "ok", 768, to_float32_list(tokens)
            yield change.seq, change.db_id, change.vector_id, *result

    def vector_pair_cosine(self):
        for r in self._calls("search_requests", "cosine"):
            vectors = (
                self._vectors.get((r.db_id, normalize_uuid(id_)))
                for id_ in (r.source_id, r.other_id)
            )
            yield r.request_id, cosine(*vectors)

    def nearest_as_of(self):
        changes = [
            c for c in self._calls("vector_changes", "upsert", "delete") if c.vector_id
        ]
        changes.sort(key=lambda change: change.sent_at)
        for r in sorted(
            self._calls("search_requests", "nearest"), key=lambda r: r.sent_at
        ):
            self._write(change for change in changes if change.sent_at < r.sent_at)
            changes = [change for change in changes if change.sent_at >= r.sent_at]
            for rank, score, hit in self._hits(r.db_id, r.query_vector, limit(r)):
                yield r.request_id, rank, hit.vector_id, score, hit.seq

    def relationship_cosine(self):
        for e in self._graph.entity_edges():
            ids = (self._graph.nodes[endpoint].entity_id for endpoint in (e.src, e.dst))
            vectors = (self._vectors.get((e.db_id, id_)) for id_ in ids)
            yield e.edge_key, e.db_id, e.label, cosine(*vectors)

    def hit_overlap_rerank(self):
        def get_neighbor_ids(db_id, id_):
            keys = (
                key
                for node_key in self._graph.entities(db_id, id_)
                for key in self._adjacent[node_key]
            )
            ids = {key: self._graph.nodes[key].entity_id for key in keys}
            return {key if id_ is None else id_ for key, id_ in ids.items()}

        for r in self._calls("search_requests", "by_id"):
            if source := self._vectors.get((r.db_id, normalize_uuid(r.source_id))):
                rows, source_neighbors = [], get_neighbor_ids(r.db_id, source.vector_id)
                for rank, score, hit in self._hits(
                    r.db_id, source.embedding, limit(r), source
                ):
                    hit_neighbors = get_neighbor_ids(r.db_id, hit.vector_id)
                    overlap = len(source_neighbors & hit_neighbors) / max(
                        len(source_neighbors | hit_neighbors), 1
                    )
                    rows.append((r.request_id, hit.vector_id, score, rank, overlap))
                rows.sort(key=lambda row: -row[-1])
                yield from ((*row, rank) for rank, row in enumerate(rows, 1))

    def store_consistency_audit(self):
        entity_counts = Counter(
            (n.db_id, n.entity_id) for n in self._entities if n.entity_id is not None
        )
        for key in {*entity_counts, *self._vectors, *self._people}:
            has_vector = key in self._vectors
            lowercase_key = (key[0], key[1].lower())
            findings = {
                "duplicate_entity": entity_counts[key] > 1,
                "entity_without_vector": entity_counts[key] and not has_vector,
                "case_mismatch": entity_counts[key]
                and not has_vector
                and lowercase_key in self._vectors,
                "vector_without_entity": has_vector and not entity_counts[key],
                "person_without_vector": key in self._people and not has_vector,
            }
            yield from (
                (*key, name, entity_counts[key])
                for name, applies in findings.items()
                if applies
            )

    def store_update_and_search(self):
        self._write(self._calls("vector_changes", *WRITE_OPS))
        people = {
            row[:2]: dict(zip(["region", "role"], row[2:]))
            for row in self.people_upsert()
        }
        for call in self._calls("graph_changes"):
            self._graph.apply(call, self._spaces)
        for r in self._calls("search_requests", "hybrid"):
            source = self._vectors.get((r.db_id, normalize_uuid(r.source_id)))
            query = (
                source and source.embedding
                if r.query_vector is None
                else r.query_vector
            )
            filters = {c["key"]: c["value"] for c in r.conditions or []}
            if r.join_table not in (None, "", "people") or r.depth not in (
                None,
                1,
                2,
                3,
                4,
                5,
            ):
                continue
            for rank, score, hit in self._hits(r.db_id, query, limit(r)):
                person = (
                    people.get((r.db_id, hit.vector_id), {}) if r.join_table else {}
                )
                matches = (
                    person
                    and None not in filters.values()
                    and filters.items() <= person.items()
                )
                if r.join_table and not matches:
                    continue
                depth = 0 if r.include_neighbors is False else r.depth or 1
                neighbors = self._around(r.db_id, hit.vector_id, depth, r.relation)
                records = [(n.entity_id, n.name, n.description) for n in neighbors]
                records.sort(
                    key=lambda record: [(value is None, value) for value in record]
                )
                hit_fields = (
                    hit.vector_id,
                    score,
                    hit.metadata,
                    person.get("region"),
                    person.get("role"),
                )
                for position, record in [*enumerate(records, 1)] or [(0, [None] * 3)]:
                    yield r.request_id, rank, position, *hit_fields, *record

    def build_and_query(self):
        self._graph, self._vectors = GraphModel([], []), {}
        create_ops = (
            "create_type",
            "create_entity",
            "assign_type",
            "create_relationship",
        )
        for call in self._calls("graph_changes", *create_ops):
            self._graph.apply(call, self._spaces)
        self._write(
            change
            for change in self._calls("vector_changes", "upsert")
            if change.vector_id
        )
        for n in self._entities:
            source = self._vectors.get((n.db_id, n.entity_id))
            hits = self._hits(n.db_id, source and source.embedding, 2, source)
            nearest = [hit.vector_id for *_, hit in hits]
            types_and_degree = sorted(self._types[n.node_key]), len(
                self._adjacent[n.node_key]
            )
            yield int(
                n.node_key[1:]
            ), n.db_id, n.entity_id, n.name, *types_and_degree, nearest

    def embedding_reply_decode(self):
        return (
            (call.text_id, *decode_embedding(call))
            for call in self._calls("embed_calls")
        )

    def embedding_service_health(self):
        counts_by_day = defaultdict(Counter)
        for call in self._calls("embed_calls"):
            if call.status is not None:
                counts_by_day[str(call.sent_at.date())][decode_embedding(call)[0]] += 1
        for day, counts in counts_by_day.items():
            unusable = counts.total() - counts["http_error"] - counts["ok"]
            yield day, counts.total(), counts["http_error"], unusable, counts[
                "ok"
            ] / counts.total()

    def embedding_cache_report(self):
        cached = {
            entry.content_hash
            for entry in read_table_rows(self._folder, "embedding_cache")
        }
        by_namespace = defaultdict(list)
        for call, digest, _ in self._embedded():
            by_namespace[call.db_id].append(digest)
        for db_id, digests in by_namespace.items():
            text_digests = [digest for digest in digests if digest]
            misses = [digest for digest in text_digests if digest not in cached]
            counts = (
                len(digests),
                digests.count(None),
                len(text_digests) - len(misses),
                len(misses),
            )
            yield db_id, *counts, len(set(text_digests)), len(set(misses))

    def text_search(self):
        for call, _, query in self._embedded():
            for rank, score, hit in self._hits(
                call.db_id, query, 10 * (call.op == "search")
            ):
                yield call.text_id, rank, hit.vector_id, score, hit.metadata

    def text_vector_store(self):
        rows = {
            key: (v.embedding, v.metadata, None) for key, v in self._vectors.items()
        }
        for call, _, embedding in self._embedded():
            key = call.db_id, normalize_uuid(call.vector_id)
            if (
                call.op == "store"
                and call.db_id in self._spaces
                and key[1]
                and embedding
            ):
                rows[key] = (
                    embedding,
                    rows[key][1] if key in rows else "{}",
                    call.text_id,
                )
        return (key + row for key, row in rows.items())

    def people_upsert(self):
        rows = {key: (p.region, p.role, None) for key, p in self._people.items()}
        for call in self._calls("graph_changes", "upsert_person"):
            props = {pair["key"]: pair["value"] for pair in call.props or []}
            if call.db_id in self._spaces and (id_ := normalize_uuid(call.entity_id)):
                rows[call.db_id, id_] = props.get("region"), props.get("role"), call.seq
        return (key + row for key, row in rows.items())

    def type_get(self):
        for r in self._calls("graph_requests", "get_type"):
            keys = self._graph.find(r.db_id, "kg_type", "name", r.name)
            yield r.request_id, r.name, min(keys, default=None)

    def type_delete(self):
        for call in self._calls("graph_changes", "delete_type"):
            self._graph.apply(call, self._spaces)
        yield from (
            ("node", k, n.db_id, n.label, None, None)
            for k, n in self._graph.nodes.items()
        )
        yield from (
            ("edge", e.edge_key, e.db_id, e.label, e.src, e.dst)
            for e in self._graph.edges
        )

    def type_relation_summary(self):
        groups = defaultdict(list)
        for e in self._graph.entity_edges():
            for a, b in product(
                *(self._types[endpoint] or ["(untyped)"] for endpoint in (e.src, e.dst))
            ):
                groups[e.db_id, a, e.label, b].append((e.src, e.dst))
        for key, edges in groups.items():
            yield *key, len(edges), *(len(set(endpoints)) for endpoints in zip(*edges))

    def vertex_degrees(self):
        out_degrees, in_degrees = map(
            Counter, zip(*((e.src, e.dst) for e in self._graph.edges))
        )
        for key, n in self._graph.nodes.items():
            yield key, n.db_id, n.label, out_degrees[key], in_degrees[key], len(
                self._adjacent[key]
            )

    def pattern_triangle_match(self):
        edges = self._graph.entity_edges()
        employers = self._targets("WORKS_FOR")
        pairs = Counter(
            tuple(sorted((e.src, e.dst))) for e in edges if e.label == "WORKS_WITH"
        )
        for (a, b), edge_count in pairs.items():
            for employer in map(
                self._graph.nodes.get,
                employers[a] & employers[b] - {a, b} if a != b else [],
            ):
                yield a, b, employer.node_key, employer.db_id, employer.name, edge_count

    def connected_components(self):
        for n in self._entities:
            members = {n.node_key, *self._distances(n.node_key, self._adjacent)}
            yield n.node_key, n.db_id, min(members), len(members)

    def reporting_closure(self):
        managers = self._targets("REPORTS_TO")
        for n in self._entities:
            for key, hops in self._distances(n.node_key, managers).items():
                yield n.node_key, key, n.db_id, hops

    def similar_entity_pairs(self):
        for a, b in combinations(sorted(n.node_key for n in self._entities), 2):
            if len(shared := self._adjacent[a] & self._adjacent[b]) >= 2:
                similarity = len(shared) / len(self._adjacent[a] | self._adjacent[b])
                if similarity >= 0.5:
                    yield a, b, self._graph.nodes[a].db_id, len(shared), similarity

    def tool_batch_outcomes(self):
        def as_dict(value):
            return value if isinstance(value, dict) else {}

        for call in self._calls("tool_calls"):
            batch = as_dict(call.tool == "batch" and try_parse_json(call.arguments))
            stopped = False
            operations = (
                batch["operations"] if isinstance(batch.get("operations"), list) else []
            )
            for position, operation in enumerate(map(as_dict, operations), 1):
                name = operation.get("name")
                args = as_dict(operation.get("arguments"))
                name = isinstance(name, str) and name or "<unknown>"
                vector = args.get("vector")
                is_numeric = isinstance(vector, list) and {*map(type, vector)} <= {
                    int,
                    float,
                }
                valid = (
                    name in TOOLS
                    and None not in map(args.get, TOOLS[name].required)
                    and (
                        "db_id" not in TOOLS[name].required
                        or args["db_id"] in [*self._spaces]
                    )
                    and (vector is None or is_numeric and len(vector) == 768)
                )
                outcome = "skipped" if stopped else "run" if valid else "error"
                stopped |= not valid and batch.get("continue_on_error") is not True
                yield call.call_id, position, name, outcome

    def graph_traverse(self):
        for r in self._calls("graph_requests", "traverse"):
            for nodes, edges in self._trails(r, 3, r.direction, r.relations):
                if (end_node := self._graph.nodes[nodes[-1]]).label == "Entity":
                    yield r.request_id, joined(nodes), joined(edges), len(
                        edges
                    ), end_node.entity_id

    def subgraph_paths(self):
        for r in self._calls("graph_requests", "subgraph"):
            for nodes, edges in self._trails(r, 2):
                visible_nodes = [key for key in nodes if self._is_shown(r, key)]
                yield r.request_id, joined(visible_nodes), joined(edges), len(edges)

    def subgraph_extract(self):
        adjacency = self._graph.steps()
        for r in self._calls("graph_requests", "subgraph"):
            nodes = dict.fromkeys(self._graph.entities(r.db_id, r.entity_id), 0)
            edges = {}
            for hops in range(1, get_request_depth(r, 2) + 1):
                for edge, neighbor in [
                    step for node in nodes for step in adjacency[node].items()
                ]:
                    nodes.setdefault(neighbor, hops)
                    edges.setdefault(edge, hops)
            for key, hops in nodes.items() if get_request_depth(r, 2) else ():
                if self._is_shown(r, key):
                    yield r.request_id, "node", key, self._graph.nodes[key].label, hops
            for edge in map(self._edges.get, edges):
                if self._is_shown(r, edge.src) and self._is_shown(r, edge.dst):
                    yield r.request_id, "edge", edge.edge_key, edge.label, edges[
                        edge.edge_key
                    ]

    def entity_merge(self):
        node_groups = defaultdict(list)
        edge_groups = defaultdict(list)
        canonical_keys = {}
        for key, n in sorted(self._graph.nodes.items()):
            is_mergeable = n.label == "Entity" and n.entity_id is not None
            group = node_groups[(n.db_id, n.entity_id) if is_mergeable else key]
            group.append(n)
            canonical_keys[key] = group[0].node_key
        for group in node_groups.values():
            fields = zip(*((n.name, n.description, n.entity_type) for n in group))
            coalesced = [
                next((v for v in values if v is not None), None) for values in fields
            ]
            key_fields = (
                group[0].node_key,
                group[0].db_id,
                group[0].label,
                group[0].entity_id,
            )
            yield "node", *key_fields, *coalesced, None, None, None, len(group)
        for e in self._graph.edges:
            edge_fields = canonical_keys[e.src], canonical_keys[e.dst], e.rel_id
            edge_groups[
                e.db_id, e.label, edge_fields, frozenset(e.props.items())
            ].append(e.edge_key)
        for (db_id, label, edge_fields, _), keys in edge_groups.items():
            yield "edge", min(
                keys
            ), db_id, label, None, None, None, None, *edge_fields, len(keys)

    def entity_get(self):
        for r in self._calls("graph_requests", "get_entity"):
            matches = map(
                self._graph.nodes.get, self._graph.entities(r.db_id, r.entity_id)
            )
            records = [
                (n.node_key, n.name, n.description, n.entity_type) for n in matches
            ]
            yield r.request_id, *min(records, default=[None] * 4)

    def entity_update(self):
        self._change_graph("update_entity")
        for n in self._graph.nodes.values():
            yield n.node_key, n.db_id, n.label, n.entity_id, n.name, n.description, n.entity_type

    def type_assign(self):
        self._change_graph("assign_type")
        for e in self._graph.edges:
            if e.label == "HAS_TYPE":
                yield str(e.edge_key).split()[0], e.src, e.dst, e.db_id

    def type_list(self):
        type_edges = {
            (e.src, e.dst) for e in self._graph.edges if e.label == "HAS_TYPE"
        }
        member_counts = Counter(
            dst for src, dst in type_edges if self._graph.nodes[src].label == "Entity"
        )
        for n in self._graph.nodes.values():
            if n.label == "kg_type":
                yield n.node_key, n.db_id, n.name, member_counts[n.node_key]

    def relationship_get(self):
        records_by_id = defaultdict(list)
        for e in self._graph.edges:
            record = e.edge_key, e.src, e.dst, e.label, sorted(e.props.items())
            records_by_id[e.db_id, e.rel_id] += [record] * (e.rel_id is not None)
        for r in self._calls("graph_requests", "get_relationship"):
            yield r.request_id, *min(
                records_by_id[r.db_id, r.rel_id], default=[None] * 5
            )

    def relationship_find(self):
        edges = self._graph.entity_edges()
        nodes = self._graph.nodes
        for r, e in product(self._calls("graph_requests", "find_relationships"), edges):
            for a, b in {(e.src, e.dst), (e.dst, e.src)} if e.db_id == r.db_id else ():
                filters = r.entity_id, r.other_id, r.relation
                values = nodes[a].entity_id, nodes[b].entity_id, e.label
                if all(
                    not expected or expected == actual
                    for expected, actual in zip(filters, values)
                ):
                    yield r.request_id, e.edge_key, a, b, a == e.src, e.label, e.rel_id

    def relationship_update(self):
        self._change_graph("update_relationship")
        for e in self._graph.edges:
            yield e.edge_key, e.db_id, e.src, e.dst, e.label, e.rel_id, sorted(
                e.props.items()
            )

    def pattern_chain_match(self):
        author_edges = defaultdict(list)
        edges = self._graph.entity_edges()
        for e in edges:
            author_edges[e.dst] += [e] * (e.label == "WROTE")
        for citation in (e for e in edges if e.label == "CITES"):
            for first, last in product(
                author_edges[citation.src], author_edges[citation.dst]
            ):
                if (
                    first is not last
                    and self._graph.nodes[first.src].entity_type == "Staffer"
                ):
                    keys = first.edge_key, citation.edge_key, last.edge_key
                    yield *keys, citation.db_id, first.src, citation.src, citation.dst, last.src

    def graph_query_adhoc(self):
        nodes = self._graph.nodes
        employers = self._targets("WORKS_FOR")
        teams = defaultdict(list)
        for member in (
            n.node_key for n in self._entities if n.entity_type == "Staffer"
        ):
            for keys, edges in self._onward([member], [], 3, "out", ["REPORTS_TO"]):
                teams[keys[-1]].append((member, len(edges)))
        for key, reports in teams.items():
            team_stats = len({member for member, _ in reports}), max(
                hops for _, hops in reports
            )
            for employer in employers[key]:
                yield nodes[key].db_id, key, nodes[key].name, employer, nodes[
                    employer
                ].name, *team_stats

    def graph_schema(self):
        counts = Counter(
            (n.db_id, "vertex", n.label) for n in self._graph.nodes.values()
        )
        counts.update((e.db_id, "edge", e.label) for e in self._graph.edges)
        builtin_labels = [
            ("vertex", "Entity"),
            ("vertex", "kg_type"),
            ("edge", "HAS_TYPE"),
        ]
        counts.update(
            {
                (db_id, *label): 0
                for db_id, label in product(self._spaces, builtin_labels)
            }
        )
        return [(*label, count) for label, count in counts.items()]

    def namespace_drop(self):
        tables = self._graph.nodes.values(), self._graph.edges, self._vectors.values()
        row_counts = [Counter(row.db_id for row in table) for table in tables]
        for namespace in read_table_rows(self._folder, "kg_spaces"):
            counts = [c[namespace.db_id] for c in row_counts]
            dropped = namespace.drop_asked_at is not None
            yield namespace.db_id, dropped, *(
                [*counts, 0, 0, 0] if dropped else [0, 0, 0, *counts]
            )

    def vector_validate(self):
        for change in self._calls("vector_changes", "upsert", "insert"):
            values = change.embedding or []
            findings = {
                "unknown_namespace": change.db_id not in self._spaces,
                "null_vector": change.embedding is None,
                "bad_dim": len(values) != 768,
                "null_element": None in values,
                "non_finite": not is_valid(values),
                "bad_id": change.vector_id and not normalize_uuid(change.vector_id),
            }
            verdict = next(
                (name for name, applies in findings.items() if applies), "ok"
            )
            dim = None if change.embedding is None else len(values)
            yield change.seq, verdict, dim, normalize_uuid(change.vector_id)

    def vector_batch_counts(self):
        valid_seqs = {
            seq for seq, verdict, *_ in self.vector_validate() if verdict == "ok"
        }
        counts_by_call = defaultdict(Counter)
        for change in self._calls("vector_changes", "upsert", "insert", "delete"):
            size_before = len(self._vectors)
            self._write([change])
            kind = (
                change.op
                if change.seq in valid_seqs or change.op == "delete"
                else "error"
            )
            counts_by_call[change.call_id].update(
                ["item", kind, len(self._vectors) - size_before]
            )
        for call_id, counts in counts_by_call.items():
            yield call_id, *(
                counts[kind] for kind in ("item", "insert", "upsert", "error", 1, -1)
            )

    def hybrid_filter_first(self):
        for r in self._calls("search_requests", "hybrid"):
            source = self._vectors.get((r.db_id, normalize_uuid(r.source_id)))
            query = (
                source and source.embedding
                if r.query_vector is None
                else r.query_vector
            )
            is_supported_join = r.join_table in (None, "", "people")
            if not (
                is_valid(query)
                and any(query)
                and is_supported_join
                and get_request_depth(r, 1)
            ):
                continue
            filters = {c["key"]: c["value"] for c in r.conditions or []}
            candidates = {}
            for key in (key for key in self._vectors if key[0] == r.db_id):
                person = self._people.get(key) if r.join_table else None
                row = {"region": person.region, "role": person.role} if person else {}
                matches = (
                    row
                    and None not in filters.values()
                    and filters.items() <= row.items()
                )
                if matches or not r.join_table:
                    candidates[key] = row.get("region"), row.get("role")
            hits = rank_by_distance(query, map(self._vectors.get, candidates))[
                : limit(r)
            ]
            for rank, (score, id_) in enumerate(hits, 1):
                neighbors = self._around(
                    r.db_id, id_, get_request_depth(r, 1), r.relation
                )
                keys = (
                    None
                    if r.include_neighbors is False
                    else sorted(n.node_key for n in neighbors)
                )
                yield r.request_id, rank, id_, score, *candidates[r.db_id, id_], keys

    def nearest_self_join(self):
        rows = sorted(
            (r.vec_id, r.embedding) for r in read_table_rows(self._folder, "embeddings")
        )
        rows = [
            (id_, np.array(values, float))
            for id_, values in rows
            if len(values or []) == 64
        ]
        ids, vectors = zip(
            *((id_, v) for id_, v in rows if np.isfinite(v).all() and v.any())
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        for i, scores in enumerate(
            np.abs((1 - unit_vectors @ unit_vectors.T).round(6))
        ):
            neighbors = [j for j in np.argsort(scores, kind="stable") if j != i]
            for rank, j in enumerate(neighbors[:10], 1):
                yield ids[i], rank, ids[j], scores[j]

    def _change_graph(self, op):
        for call in self._calls("graph_changes", op):
            self._graph.apply(call, self._spaces)

    def _is_shown(self, request, key):
        return (
            request.include_types is not False
            or self._graph.nodes[key].label != "kg_type"
        )

    def _trails(self, request, default_depth, *edge_filters):
        for start in self._graph.entities(request.db_id, request.entity_id):
            yield from self._onward(
                [start], [], get_request_depth(request, default_depth), *edge_filters
            )

    def _onward(self, nodes, edges, depth, direction=None, relations=None):
        """Yield the vertex and edge keys of every trail (no repeated edges) that extends the given one."""
        if None not in self._steps:
            self._steps[None] = self._graph.steps()
        for key, neighbor in (
            self._steps[None][nodes[-1]].items() if len(edges) < depth else ()
        ):
            edge = self._edges[key]
            matches_direction = neighbor == {"out": edge.dst, "in": edge.src}.get(
                direction, neighbor
            )
            if (
                key not in edges
                and matches_direction
                and (not relations or edge.label in relations)
            ):
                trail = [*nodes, neighbor], [*edges, key]
                yield trail
                yield from self._onward(*trail, depth, direction, relations)

    def _calls(self, log_table, *ops):
        return read_ordered_calls(self._folder, log_table, *ops)

    def _write(self, changes):
        for change in changes:
            can_insert = change.op in ("upsert", "insert")
            id_ = (
                str(change.seq)
                if can_insert and not change.vector_id
                else normalize_uuid(change.vector_id)
            )
            row = self._vectors.get((change.db_id, id_))
            if change.op == "delete":
                self._vectors.pop((change.db_id, id_), None)
            elif change.op == "update":
                if row and (change.embedding is None or is_valid(change.embedding)):
                    for name in ("embedding", "metadata"):
                        if (value := getattr(change, name)) is not None:
                            vars(row).update({name: value, f"{name}_seq": change.seq})
            elif id_ and change.db_id in self._spaces and is_valid(change.embedding):
                if change.op == "upsert" or not row:
                    payload = row.payload if row else "{}"
                    overrides = {
                        "vector_id": id_,
                        "metadata": change.metadata or "{}",
                        "payload": payload,
                    }
                    self._vectors[change.db_id, id_] = SimpleNamespace(
                        **vars(change) | overrides
                    )

    def _hits(self, db_id, query, k, exclude=None):
        if k and is_valid(query) and any(query):
            candidates = [
                v
                for v in self._vectors.values()
                if v.db_id == db_id and v is not exclude
            ]
            for rank, (score, id_) in enumerate(
                rank_by_distance(query, candidates)[:k], 1
            ):
                yield rank, score, self._vectors[db_id, id_]

    def _around(self, db_id, entity_id, depth, relation):
        """Return entities reachable by a trail, searching once per first edge without reusing that edge."""
        if relation not in self._steps:
            self._steps[relation] = self._graph.steps(
                lambda e: relation in (None, "", e.label)
            )
        adjacency, neighbor_keys = self._steps[relation], set()
        for start in self._graph.entities(db_id, entity_id) if depth else []:
            for first_edge, neighbor in adjacency[start].items():
                reached = {neighbor}
                for _ in range(depth - 1):
                    reached |= {
                        dst
                        for src in reached
                        for e, dst in adjacency[src].items()
                        if e != first_edge
                    }
                neighbor_keys |= reached
        return [
            node
            for node in map(self._graph.nodes.get, neighbor_keys)
            if node.label == "Entity"
        ]

    def _embedded(self):
        cache = {
            e.content_hash: e.embedding
            for e in read_table_rows(self._folder, "embedding_cache")
        }
        for call in self._calls("embed_calls"):
            digest = None
            if call.content is not None:
                digest = hashlib.sha256(call.content.encode()).hexdigest()
                cache[digest] = cache.get(digest) or decode_embedding(call)[2]
            yield call, digest, cache.get(digest)

    def _targets(self, label):
        targets = defaultdict(set)
        for edge in self._graph.entity_edges():
            if edge.label == label:
                targets[edge.src].add(edge.dst)
        return targets

    def _distances(self, start, adjacency):
        distances, frontier, hops = {}, {start}, 0
        while (
            frontier := {neighbor for node in frontier for neighbor in adjacency[node]}
            - distances.keys()
        ):
            hops += 1
            distances |= dict.fromkeys(frontier, hops)
        return distances

    @cached_property
    def _edges(self):
        return {edge.edge_key: edge for edge in self._graph.edges}

    @cached_property
    def _entities(self):
        return [node for node in self._graph.nodes.values() if node.label == "Entity"]

    @cached_property
    def _adjacent(self):
        entity_keys = {node.node_key for node in self._entities}
        adjacency = self._graph.steps()
        return {
            key: entity_keys & {*adjacency[key].values()} for key in self._graph.nodes
        }

    @cached_property
    def _types(self):
        types = defaultdict(set)
        for edge in self._graph.edges:
            target = self._graph.nodes[edge.dst]
            if (edge.label, target.label) == (
                "HAS_TYPE",
                "kg_type",
            ) and target.name is not None:
                types[edge.src].add(target.name)
        return types
