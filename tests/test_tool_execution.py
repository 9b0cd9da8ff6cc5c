"""Compare set-based execution of a tool call log with a sequential reference interpreter."""

import json
from collections import Counter, defaultdict
from types import SimpleNamespace
from unittest.mock import ANY

import pytest

from semgraph.operators.tools.catalog import TOOLS
from semgraph.operators.tools.outcomes import resolve_step_outcomes
from semgraph.plans import tools
from semgraph.sources.tables import from_rows
from semgraph.sources.versions import VersionedFolder
from tests.brute_force import GraphModel, normalize_uuid, is_valid, rank_by_distance
from tests.models import to_float32_list
from tests.tables import (
    read_ordered_calls,
    read_table_rows,
    make_uuid,
    vector,
    write_tables,
)

ARGUMENT_NAMES_BY_TYPE = {
    int: "k depth",
    bool: "upsert continue_on_error include_vector include_neighbors",
    dict: "properties metadata metadata_filter where",
    list: "operations items ids vector",
}


def fits(tool, key, value):
    if type(value) is not next(
        (
            arg_type
            for arg_type in ARGUMENT_NAMES_BY_TYPE
            if key in ARGUMENT_NAMES_BY_TYPE[arg_type].split()
        ),
        str,
    ):
        return False
    if key == "vector":
        return {*map(type, value)} <= {int, float} and is_valid(to_float32_list(value))
    if key == "ids":
        return all(isinstance(id_, str) and normalize_uuid(id_) for id_ in value)
    if (tool.partition("_")[0], key) in (("vector", "id"), ("cross", "source_id")):
        return normalize_uuid(value) or (tool, value) == ("vector_add", "")
    return True


class ReferenceInterpreter:
    """Run calls in order, recording each step's outcome and result without generated keys."""

    def __init__(self, data_dir, log_table="tool_calls"):
        self.graph = GraphModel.load(data_dir)
        self.spaces = {space.db_id for space in read_table_rows(data_dir, "kg_spaces")}
        self.vectors = {
            (v.db_id, v.vector_id): v for v in read_table_rows(data_dir, "kg_vectors")
        }
        self.people = {
            (p.db_id, p.person_id): vars(p) for p in read_table_rows(data_dir, "people")
        }
        self.steps = {}
        for call in read_ordered_calls(data_dir, log_table):
            try:
                arguments = json.loads(
                    "{}" if call.arguments is None else call.arguments
                )
            except ValueError:
                arguments = None
            self.run((call.call_id,), call.tool, arguments, skip=False)

    def run(self, path, tool, arguments, skip):
        failed = self.is_faulty(tool, arguments)
        result = None
        if tool == "batch" and not failed:
            for position, step in enumerate(arguments["operations"], 1):
                step = step if isinstance(step, dict) else {}
                step_args = {} if step.get("arguments") is None else step["arguments"]
                outcome = self.run(
                    (*path, position), step.get("name"), step_args, skip or failed
                )
                failed |= (
                    outcome == "error"
                    and arguments.get("continue_on_error") is not True
                )
        elif not (failed or skip):
            step_args = {
                name: arguments.get(name) for group in TOOLS[tool] for name in group
            }
            result = getattr(self, tool)(
                SimpleNamespace(seq=len(self.steps), **step_args)
            )
        outcome = "skipped" if skip else "error" if failed else "ok"
        self.steps[path[0], ".".join(map(str, path[1:]))] = outcome, result
        return outcome

    def is_faulty(self, tool, args):
        if not isinstance(tool, str) or tool not in TOOLS or not isinstance(args, dict):
            return True
        known_args = {
            key: args[key] for key in TOOLS[tool].keys if args.get(key) is not None
        }
        conditions = known_args.get("where", {}) if known_args.get("table") else {}
        return (
            not known_args.keys() >= {*TOOLS[tool].required}
            or not all(fits(tool, key, value) for key, value in known_args.items())
            or ("db_id" in known_args and known_args["db_id"] not in self.spaces)
            or known_args.get("depth") not in (None, 1, 2, 3, 4, 5)
            or known_args.get("table") not in (None, "", "people")
            or not conditions.keys() <= {"region", "role"}
            or not {*map(type, conditions.values())} <= {str, type(None)}
            or (tool == "graph_create_relationship" and not known_args["relation"])
            or (
                tool == "cross_join_query"
                and not known_args.keys() & {"vector", "source_id"}
            )
        )

    def create_db(self, call):
        self.spaces.add(call.seq)

    def delete_db(self, call):
        self.spaces.remove(call.db_id)
        return {"deleted": call.db_id}

    def graph_create_entity(self, call):
        self.graph.create_entity(SimpleNamespace(entity_id=call.id, **vars(call)), {})
        return call.name, call.description

    def graph_create_relationship(self, call):
        edge_count = len(self.graph.edges)
        self.graph.create_relationship(
            SimpleNamespace(entity_id=call.source_id, rel_id=None, **vars(call)), {}
        )
        return (
            (call.relation, call.properties or {})
            if len(self.graph.edges) > edge_count
            else None
        )

    def graph_get_entity(self, call):
        keys = self.graph.entities(call.db_id, call.id)
        keys = sorted(key for key in keys if isinstance(key, int)) or keys
        return next(
            ((n.name, n.description) for n in map(self.graph.nodes.get, keys)), None
        )

    def graph_neighbors(self, call):
        return self.records_around(call, call.entity_id)

    def records_around(self, call, entity_id):
        neighbors = self.graph.neighbors(
            call.db_id, entity_id, call.depth or 1, call.relation
        )
        return Counter(
            make_node_record(self.graph.nodes[key], hops)
            for key, hops in neighbors.items()
        )

    def graph_similarity(self, call):
        def get_node_identity(key):
            entity_id = self.graph.nodes[key].entity_id
            return (key,) if entity_id is None else entity_id

        a, b = (
            {
                *map(
                    get_node_identity,
                    self.graph.neighbors(call.db_id, id_, call.depth or 2),
                )
            }
            for id_ in (call.entity_a, call.entity_b)
        )
        return len(a & b) / max(len(a | b), 1)

    def vector_add(self, call):
        item = {"id": call.id, "vector": call.vector, "metadata": call.metadata}
        self.vector_batch_add(SimpleNamespace(items=[item], upsert=True, **vars(call)))
        return {"id": call.id or ANY, "metadata": call.metadata or {}}

    def vector_batch_add(self, call):
        counts = {"inserted": 0, "updated": 0, "errors": 0}
        for position, item in enumerate(call.items):
            fields = item.items() if isinstance(item, dict) else []
            item = {
                k: v
                for k, v in fields
                if k in ("id", "vector", "metadata") and v is not None
            }
            id_ = (
                normalize_uuid(str(item["id"]))
                if item.get("id")
                else f"fresh {call.seq} {position}"
            )
            fields_valid = all(fits("vector_add", *entry) for entry in item.items())
            valid = id_ and "vector" in item and fields_valid
            counts[
                "errors" if not valid else "updated" if call.upsert else "inserted"
            ] += 1
            if valid and (call.upsert or (call.db_id, id_) not in self.vectors):
                metadata = json.dumps(item.get("metadata") or {})
                row = SimpleNamespace(
                    vector_id=id_, embedding=item["vector"], metadata=metadata
                )
                self.vectors[call.db_id, id_] = row
        return counts

    def vector_batch_delete(self, call):
        deleted = [
            self.vectors.pop((call.db_id, normalize_uuid(id_)), None)
            for id_ in call.ids
        ]
        return {"deleted": len(deleted) - deleted.count(None)}

    def vector_get(self, call):
        row = self.vectors.get((call.db_id, normalize_uuid(call.id)))
        return row and (json.loads(row.metadata or "null"), bool(call.include_vector))

    def vector_nearest_neighbors(self, call):
        return [
            score
            for score, _ in self.search(call, call.vector, None, call.metadata_filter)
        ]

    def vector_query_by_id(self, call):
        hits = self.search(
            call, None, call.id, call.metadata_filter, without=normalize_uuid(call.id)
        )
        return [score for score, _ in hits]

    def cross_join_query(self, call):
        result = []
        for score, id_ in self.search(call, call.vector, call.source_id):
            person = self.people.get((call.db_id, id_))
            filters = call.where or {}
            is_match = (
                person
                and None not in filters.values()
                and filters.items() <= person.items()
            )
            if not call.table or is_match:
                neighbors = self.records_around(call, id_)
                result.append(
                    (score, None if call.include_neighbors is False else neighbors)
                )
        return result

    def search(self, call, query, source_id, metadata_filter=None, without=None):
        source = self.vectors.get((call.db_id, normalize_uuid(source_id)))
        query = query or (source.embedding if source else [])
        candidates = [
            v
            for (db_id, id_), v in self.vectors.items()
            if db_id == call.db_id and id_ != without
        ]
        hits = (
            rank_by_distance(query, candidates, metadata_filter) if any(query) else []
        )
        return hits[: 10 if call.k is None else min(max(call.k, 1), 200)]


def make_node_record(node, hops):
    return hops, node.entity_id, node.name, node.description


def get_result_records(result, neighbors):
    """Return the neighbor records of a step result or hit, or None if it has no neighbor count."""
    matched = [node for node in neighbors if node.rank == result.get("rank")]
    assert sorted(node.neighbor_no - 1 for node in matched) == [
        *range(result.get("neighbors", 0))
    ]
    return (
        Counter(make_node_record(node, node.hops) for node in matched)
        if "neighbors" in result
        else None
    )


def summarize_result(tool, result_json, neighbors):
    result = json.loads(result_json or "null")
    if result is None or tool == "create_db":
        return None
    if tool in ("graph_create_entity", "graph_get_entity"):
        return result.get("name"), result.get("description")
    if tool == "graph_create_relationship":
        return result["relation"], result["properties"]
    if tool == "graph_neighbors":
        assert result == {"neighbors": len(neighbors)}
        return get_result_records(result, neighbors)
    if tool == "vector_get":
        return result.get("metadata"), "vector" in result
    if tool in ("vector_nearest_neighbors", "vector_query_by_id"):
        return [hit["score"] for hit in result]
    if tool == "cross_join_query":
        return [(hit["score"], get_result_records(hit, neighbors)) for hit in result]
    return result


def assert_matches_sequential_execution(
    spark, job, data_dir, out_dir, log_table="tool_calls"
):
    rows = job(spark, data_dir, out_dir).collect()
    expected = ReferenceInterpreter(data_dir, log_table)
    output = VersionedFolder(spark, out_dir)
    neighbors = defaultdict(list)
    active_db_ids = expected.spaces
    for node in output.read("neighbors").collect():
        neighbors[node.call_id, node.step].append(node)
    assert len(rows) == len(expected.steps)
    for row in sorted(rows):
        summary = summarize_result(row.tool, row.result, neighbors[row[:2]])
        assert (row.outcome, summary) == expected.steps[row[:2]], row
        assert (row.error is not None) == (row.outcome == "error")
    assert output.read("spaces").count() == len(active_db_ids)
    assert output.read("nodes").count() == sum(
        n.db_id in active_db_ids for n in expected.graph.nodes.values()
    )
    assert output.read("edges").count() == sum(
        edge.db_id in active_db_ids for edge in expected.graph.edges
    )
    assert output.read("vectors").count() == sum(
        db_id in active_db_ids for db_id, _ in expected.vectors
    )


def test_log_execution_matches_sequential_execution(spark, data_dir, tmp_path):
    assert_matches_sequential_execution(
        spark, tools.tool_call_execute, data_dir, tmp_path
    )


def test_sessions_read_their_own_writes(spark, sample, tmp_path):
    assert_matches_sequential_execution(
        spark, tools.session_call_execute, sample, tmp_path, "session_calls"
    )


@pytest.fixture
def odd_calls(spark, tmp_path):
    # Synthetic calls covering argument parsing edge cases.
    relationship_args = '"source_id": "e", "target_id": "e", "relation": "R"'
    search_args = f'"source_id": "{make_uuid(1)}", "table": "people"'
    calls = [
        (
            "graph_create_relationship",
            relationship_args + ', "properties": {"w": "1", "w": "2"}',
        ),
        ("cross_join_query", search_args + ', "where": {"role": "x", "role": "y"}'),
        ("graph_get_entity", '"id": "other", "id": "e", "depth": 9, "k": "x"'),
        ("vector_batch_delete", '"ids": "x"'),
        ("graph_neighbors", '"entity_id": "e", "depth": "3"'),
        (
            "batch",
            '"operations": [{"name": "batch", "arguments": {' * 1100 + "}}]" * 1100,
        ),
    ]
    return write_tables(
        tmp_path / "in",
        kg_spaces=[{"db_id": "d"}],
        kg_nodes=[{"node_key": 1, "db_id": "d", "label": "Entity", "entity_id": "e"}],
        kg_vectors=[{"db_id": "d", "vector_id": make_uuid(1), "embedding": vector(1)}],
        people=[{"db_id": "d", "person_id": make_uuid(1), "role": "y"}],
        tool_calls=[
            {
                "call_id": call_id,
                "tool": tool,
                "arguments": f'{{"db_id": "d", {json_fields}}}',
            }
            for call_id, (tool, json_fields) in enumerate(calls)
        ],
    )


def test_duplicate_unknown_and_mistyped_keys_affect_only_their_call(spark, odd_calls):
    steps_df = tools.tool_call_execute(spark, odd_calls)
    relationship, search, lookup, *failed = sorted(
        steps_df.where("step = ''").collect()
    )
    assert json.loads(relationship.result)["properties"] == {"w": "2"}
    assert [hit["id"] for hit in json.loads(search.result)] == [make_uuid(1)]
    assert json.loads(lookup.result)["id"] == "e"
    assert [call.error for call in failed] == [
        "bad_argument",
        "bad_argument",
        "operation_failed",
    ]
    assert steps_df.count() == 6 + 1100


def test_accepted_calls_do_not_silently_drop_arguments(spark, odd_calls, tmp_path):
    tools.tool_call_validate(spark, odd_calls, tmp_path / "out")
    accepted = sorted(
        VersionedFolder(spark, tmp_path / "out").read("accepted").collect()
    )
    assert [call.mistyped for call in accepted[:5]] == [[], [], [], ["ids"], ["depth"]]
    assert accepted[0].graph_create_relationship.properties == {"w": "2"}
    raw_args = [call.arguments for call in read_ordered_calls(odd_calls, "tool_calls")]
    assert [call.arguments for call in accepted] == raw_args


def test_step_outcomes_for_mistyped_arguments_and_skipped_drops(spark):
    # Synthetic calls covering invalid arguments and failures within a batch.
    def make_batch(*steps, **options):
        return "batch", {
            "operations": [{"name": n, "arguments": a} for n, a in steps],
            **options,
        }

    drop_a = ("delete_db", {"db_id": "a"})
    drop_b = ("delete_db", {"db_id": "b"})
    read_b = ("vector_get", {"db_id": "b", "id": make_uuid(1).upper()})
    mistyped = ("vector_query_by_id", {"db_id": "b", "id": make_uuid(1), "k": "many"})
    calls = [
        drop_a,
        make_batch(drop_a, drop_b),
        make_batch(read_b, continue_on_error=None),
        mistyped,
    ]
    calls += [
        make_batch(drop_b, continue_on_error="yes"),
        ("vector_get", {"db_id": "b", "id": "x"}),
    ]
    calls.append(
        make_batch(
            ("vector_batch_delete", {"db_id": "b", "ids": [make_uuid(1), None]}), drop_b
        )
    )
    calls.append(
        make_batch(
            ("create_db", [1]), ("create_db", None), read_b, continue_on_error=True
        )
    )
    rows = [
        {"call_id": n, "tool": t, "arguments": json.dumps(a)}
        for n, (t, a) in enumerate(calls)
    ]
    namespaces_df = from_rows(spark, "kg_spaces", [{"db_id": "a"}, {"db_id": "b"}])
    steps_df = resolve_step_outcomes(
        from_rows(spark, "tool_calls", rows), namespaces_df, {}, dim=2
    )
    assert [
        step.error or step.outcome for step in steps_df.orderBy("seq").collect()
    ] == [
        "ok",
        *["operation_failed", "unknown_namespace", "skipped"],
        *["ok", "ok"],
        "bad_argument",
        *["bad_argument", "bad_id"],
        *["operation_failed", "bad_id", "skipped"],
        *["ok", "bad_json", "ok", "ok"],
    ]


def test_valid_calls_are_typed_and_invalid_calls_are_quarantined(
    spark, sample, tmp_path
):
    validation_df = tools.tool_call_validate(spark, sample, tmp_path)
    raw_args = {
        call.call_id: call.arguments
        for call in read_ordered_calls(sample, "tool_calls")
    }
    accepted_df, rejected_df = map(
        VersionedFolder(spark, tmp_path).read, ("accepted", "quarantine")
    )
    assert accepted_df.count() + rejected_df.count() == validation_df.count()
    assert all(row.arguments == raw_args[row.call_id] for row in rejected_df.collect())
    neighbor_calls = accepted_df.where("tool = 'graph_neighbors'").collect()
    assert neighbor_calls and all(
        row.graph_neighbors.asDict() == json.loads(raw_args[row[0]])
        for row in neighbor_calls
    )
