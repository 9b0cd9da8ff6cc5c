"""Small random tables with low-cardinality IDs, making key collisions and edge cases frequent.

All calls, service responses and malformed strings are synthetic test data.
"""

import hashlib
import json
import math
import random
from datetime import UTC, datetime, timedelta

from semgraph.operators.graph.changes import REQUIRED_ARGUMENTS
from semgraph.operators.tools.catalog import TOOLS
from tests.tables import make_uuid, vector

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
BUSY, QUIET, DOOMED, EMPTY, UNLISTED = (letter * 32 for letter in "abcde")
UUIDS = [make_uuid(i) for i in range(14)]
EDGE_CASE_IDS = [
    UUIDS[0].upper(),
    UUIDS[1].upper(),
    f"{UUIDS[2]}\n",
    "staffer/1",
    "",
    None,
]
NAMES = [
    "Staffer",
    "Staffer",
    "Firm",
    "Report",
    "staffer",
    "Staffer ",
    "名前",
    "",
    None,
]
LABELS = ["WORKS_WITH", "WORKS_FOR", "REPORTS_TO", "WROTE", "CITES", "HAS_TYPE"] * 3 + [
    "a'b`=",
    "*",
]
REL_IDS = [f"r{i}" for i in range(25)] + ["R1", "", None, None]
TEXTS = ["the other one", "100% a_b", "größe 😀", "The", " ", "", None]
METADATA = [
    None,
    "{}",
    '{"tier": 1, "tags": ["a", "b"], "owner": null}',
    '{"tier": 1.0, "tags": "a", "ui.color": "r\\u00e9d"}',
    '{"tier": "1", "tags": [], "ui": {"color": "réd"}}',
    '{"tier": true, "tier": 1e0}',
    '{"tier": [1], "spans": [{"n": 0, "ok": false}, {"n": 1, "ok": true}]}',
    '{"tier": true, "spans": [{"n": 0, "ok": true}], "note": "a, \\"b\\"\\n"}',
]
FILTERS = [
    *[None] * 6,
    " { } ",
    '{"tier": 1}',
    '{"tier": "1"}',
    '{"tier": true}',
    '{"tier": 2, "tier": [1.00]}',
    '{"tags": []}',
    '{"tags": ["b", "a", "a"]}',
    '{"owner": null}',
    '{"ui.color": "réd"}',
    '{"ui": {}}',
    '{"spans": [{"n": 0, "ok": true}]}',
]
INVALID_VECTORS = [
    None,
    [],
    [1.0],
    vector(None, 1),
    vector(math.nan),
    vector(-math.inf, None),
]
VECTOR_TEXTS = [
    None,
    "",
    "[]",
    "[ ]",
    "[1, 2,]",
    "[1, 0x1p3]",
    "[1f]",
    *(
        f"[[{first}{', 0' * 767}]"
        for first in ("\t-.5 ", "1.E+2", "-NaN", "iNf", "1e39", "1 2", "+3")
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    return _EdgeCaseGenerator(seed).tables()


def _generate_motif_edges(nodes: list[dict]) -> list[dict]:
    """Generate triangles and citation chains with parallel edges and self-loops."""
    a, b, c = [
        node for node in nodes if (node["db_id"], node["label"]) == (QUIET, "Entity")
    ][:3]
    a["entity_type"] = "Staffer"
    endpoints_by_label = {
        "WORKS_WITH": [(a, b), (b, a), (a, c), (a, a)],
        "WORKS_FOR": [(a, c), (a, c), (b, c), (c, c)],
        "WROTE": [(a, b), (a, b), (c, c)],
        "CITES": [(b, b), (b, c)],
    }
    edges = (
        {"db_id": QUIET, "label": label, "src": src["node_key"], "dst": dst["node_key"]}
        for label, pairs in endpoints_by_label.items()
        for src, dst in pairs
    )
    return [{"edge_key": key, **edge} for key, edge in enumerate(edges, 1000)]


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        node_counts = {BUSY: 26, QUIET: 14, DOOMED: 5}
        node_db_ids = [
            db_id for db_id, count in node_counts.items() for _ in range(count)
        ]
        nodes = [self.node(7 * i - 20, db_id) for i, db_id in enumerate(node_db_ids)]
        record_keys = [(db_id, id_) for db_id in node_counts for id_ in UUIDS]
        cached_hash = hashlib.sha256(TEXTS[0].encode()).hexdigest()
        return {
            "kg_spaces": [
                {
                    "db_id": db_id,
                    "created_at": START_TIME,
                    "drop_asked_at": START_TIME if db_id == DOOMED else None,
                }
                for db_id in (*node_counts, EMPTY)
            ],
            "kg_nodes": nodes,
            "kg_edges": [self.edge(3 * i - 9, nodes) for i in range(130)]
            + _generate_motif_edges(nodes),
            "kg_vectors": [
                self.stored_vector(*key) for key in record_keys if self.random() < 0.8
            ],
            "people": [self.person(*key) for key in record_keys if self.random() < 0.8],
            "embedding_cache": [
                {"content_hash": cached_hash, "embedding": vector(1, 2)}
            ],
            "documents": [{"doc_id": i, "text": self.choice(TEXTS)} for i in range(20)],
            "embeddings": [
                {"vec_id": i, "embedding": (self.any_vector() or [])[:64] or None}
                for i in range(40)
            ],
            "graph_changes": self.log("seq", 900, self.graph_change),
            "vector_changes": self.log("seq", 300, self.vector_change),
            "search_requests": self.log("request_id", 400, self.search_request),
            "graph_requests": self.log("request_id", 500, self.graph_request),
            "embed_calls": self.log("text_id", 120, self.embed_call),
            "tool_calls": self.log("call_id", 400, self.tool_call),
        }

    def log(self, key_column: str, num_events: int, make_event) -> list[dict]:
        rows = []
        for i in range(num_events):
            sent_at = START_TIME + timedelta(
                hours=96 * i // num_events + self.randrange(3)
            )
            delay = timedelta(seconds=self.choice([0, 5, 3600, 3601, 250_000]))
            row = {key_column: 300_000 * i, "db_id": self.namespace(), **make_event()}
            rows += [
                row | {"sent_at": sent_at, "received_at": sent_at + delay}
            ] * self.choice([1, 1, 1, 2])
        self.shuffle(rows)
        return rows

    def namespace(self) -> str:
        return self.choices([BUSY, QUIET, DOOMED, EMPTY, UNLISTED], [12, 4, 2, 2, 1])[0]

    def any_id(self) -> str | None:
        return self.choice(UUIDS * 2 + EDGE_CASE_IDS)

    def good_vector(self) -> list:
        direction = [self.choice([-1, 0, 0, 1, 2]) for _ in range(3)]
        scale = self.choice([0.5, 1.0, 3.0])
        return vector(*(scale * value for value in direction))

    def any_vector(self) -> list | None:
        return (
            self.good_vector() if self.random() < 0.8 else self.choice(INVALID_VECTORS)
        )

    def pairs(self, keys: list[str], values: list) -> list[dict] | None:
        sampled_keys = self.sample(keys, self.randrange(3))
        return [
            {"key": key, "value": self.choice(values)} for key in sampled_keys
        ] or self.choice([[], None])

    def flag(self) -> bool | None:
        return self.choice([True, False, None])

    def node(self, key: int, db_id: str) -> dict:
        return {
            "node_key": key,
            "db_id": db_id,
            "label": self.choices(["Entity", "kg_type", "Memo"], [12, 3, 1])[0],
            "entity_id": self.any_id(),
            "name": self.choice(NAMES),
            "description": self.choice(TEXTS),
            "entity_type": self.choice(NAMES),
        }

    def edge(self, key: int, nodes: list[dict]) -> dict:
        candidates = nodes[:6] if self.random() < 0.3 else nodes
        src = self.choice(candidates)
        dst = self.choice(
            [node for node in candidates if node["db_id"] == src["db_id"]]
        )
        return {
            "edge_key": key,
            "db_id": src["db_id"],
            "src": src["node_key"],
            "dst": dst["node_key"],
            "label": self.choice(LABELS),
            "rel_id": self.choice(REL_IDS),
            "props": self.pairs(
                ["weight", "from_year"], ["2010", "0999", "1990\n", "٢٠٠٠", "", None]
            ),
        }

    def stored_vector(self, db_id: str, vector_id: str) -> dict:
        return {
            "db_id": db_id,
            "vector_id": vector_id,
            "embedding": self.good_vector(),
            "metadata": self.choice(METADATA),
            "payload": self.choice(METADATA),
        }

    def person(self, db_id: str, person_id: str) -> dict:
        region, role = self.choices(["north", "north", "North", "", None], k=2)
        return {"db_id": db_id, "person_id": person_id, "region": region, "role": role}

    def graph_change(self) -> dict:
        ops = [
            *REQUIRED_ARGUMENTS,
            *["create_entity", "create_relationship", "assign_type"] * 4,
        ]
        return {
            "op": self.choice(ops + ["create_type"] * 3),
            "entity_id": self.any_id(),
            "target_id": self.any_id(),
            "name": self.choice(NAMES),
            "description": self.choice(TEXTS),
            "relation": self.choice([*LABELS, "", None]),
            "rel_id": self.choice(REL_IDS),
            "props": self.pairs(
                ["name", "description", "type", "Type", "weight", "region"], NAMES
            ),
        }

    def vector_change(self) -> dict:
        return {
            "call_id": self.randrange(40),
            "op": self.choice(
                ["upsert", "insert", "insert", "update", "update", "delete", "import"]
            ),
            "vector_id": self.any_id(),
            "embedding": self.any_vector() if self.random() < 0.85 else None,
            "embedding_text": self.choice(VECTOR_TEXTS),
            "metadata": self.choice(METADATA),
        }

    def search_request(self) -> dict:
        columns = ["region", "role"] + self.choice(
            [[], [], [], ["person_id", "region or 1"]]
        )
        return {
            "op": self.choice(
                ["nearest", "by_id", "hybrid", "hybrid", "get", "cosine"]
            ),
            "query_vector": self.any_vector() if self.random() < 0.7 else None,
            "source_id": self.any_id(),
            "other_id": self.any_id(),
            "k": self.choice([None, -1, 1, 2, 3, 5, 500]),
            "metadata_filter": self.choice(FILTERS),
            "include_vector": self.flag(),
            "join_table": self.choice(
                [*["people"] * 5, None, "", "People", "people; --"]
            ),
            "conditions": self.pairs(columns, ["north", "north", "north", "", None]),
            "include_neighbors": self.flag(),
            "depth": self.choice([None, 0, 1, 2, 2, 3, 4, 5, 6]),
            "relation": self.choice([None, "", self.choice(LABELS)]),
        }

    def graph_request(self) -> dict:
        op = self.choice(
            "get_entity find_entities get_type get_relationship find_relationships neighbors paths"
            " traverse subgraph similarity".split()
        )
        extra_depths = [] if op in ("traverse", "subgraph") else [4, 5]
        return {
            "op": op,
            "entity_id": self.choice([self.any_id()] * 5 + [None]),
            "other_id": self.choice([self.any_id()] * 3 + [None]),
            "rel_id": self.choice(REL_IDS),
            "name": self.choice([self.choice(NAMES), None]),
            "entity_type": self.choice([self.choice(NAMES), None, None]),
            "phrase": self.choice([None, None, "", "the", "he", "%", "a_b", "😀"]),
            "max_rows": self.choice([None, -1, 0, 1, 3]),
            "depth": self.choice([None, 0, 1, 2, 3, 6, *extra_depths]),
            "direction": self.choice(["out", "in", "both", "OUT", None]),
            "relation": self.choice([None, "", self.choice(LABELS)]),
            "relations": self.choice(
                [None, [], self.choices(LABELS, k=4), [None], ["CITES", None]]
            ),
            "include_types": self.flag(),
        }

    def embed_call(self) -> dict:
        embedding = self.choice(
            [self.good_vector()] * 4 + [[1], vector(None), vector(True), vector(1e39)]
        )
        response = self.choice(
            [
                embedding,
                [embedding],
                list(map(str, embedding)),
                {"embeddings": [embedding]},
                {"embedding": embedding},
                {"data": [{"embedding": embedding}]},
                {"embeddings": None, "embedding": embedding},
                self.choice([{"data": []}, {"embeddings": "x"}, {}, [], [[]], 7, None]),
            ]
        )
        body = json.dumps(response)
        return {
            "op": self.choice(["store", "search"]),
            "vector_id": self.any_id(),
            "content": self.choice([*TEXTS, *NAMES]),
            "status": self.choice([200] * 6 + [500, None]),
            "response": self.choice([body] * 8 + [body[:-1], f"{body} x", None]),
        }

    def tool_call(self) -> dict:
        tool, arguments = self.invocation(nesting=0)
        payload = json.dumps(arguments)
        duplicate_key_json = (
            f'{{"db_id": 5, {payload[1:]}' if arguments.get("db_id") else payload
        )
        return {
            "tool": tool,
            "arguments": self.choice(
                [payload] * 25 + [duplicate_key_json, payload[:-1], "[]", None]
            ),
        }

    def invocation(self, nesting: int) -> tuple[str, dict]:
        tool = self.choice([*TOOLS, "BATCH", *["batch"] * 3])
        if tool == "batch":
            batch_size = self.randrange(6) if nesting < 3 else 0
            operations = [
                dict(zip(("name", "arguments"), self.invocation(nesting + 1)))
                for _ in range(batch_size)
            ]
            operations += self.choice(
                [[]] * 6
                + [[7], [{"name": ""}], [{"name": "create_db", "arguments": 1}]]
            )
            self.shuffle(operations)
            return tool, {"operations": operations, "continue_on_error": self.flag()}
        metadata = json.loads(self.choice(METADATA[1:]))
        items = [
            {
                "id": self.any_id(),
                "vector": self.choice([self.good_vector()] * 4 + [[1]]),
            }
            for _ in range(3)
        ]
        values = {
            "db_id": (
                self.choice([DOOMED, EMPTY])
                if tool == "delete_db"
                else self.namespace()
            ),
            "name": self.choice(NAMES),
            "description": self.choice(TEXTS),
            "relation": self.choice([*LABELS[:3], None]),
            "properties": {"weight": "1"},
            "vector": self.choice(
                [self.good_vector()] * 12 + [None, None, vector("1"), vector(True)]
            ),
            "metadata": metadata,
            "metadata_filter": json.loads(self.choice(FILTERS) or "null"),
            "k": self.choice([None, 0, 2, 4]),
            "depth": self.choice([None, 1, 2, 3, 3, 9]),
            "table": self.choice([None, "people", "people", "other"]),
            "where": self.choice([None, {"region": "north"}]),
            "items": items[: self.randrange(4)],
            "ids": [self.any_id() for _ in range(self.randrange(4))],
            **{
                name: self.flag()
                for name in ("upsert", "include_vector", "include_neighbors")
            },
        }
        arg_names = [name for group in TOOLS.get(tool, ()) for name in group]
        return tool, {
            name: values[name] if name in values else self.any_id()
            for name in arg_names
        }
