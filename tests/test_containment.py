import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from semgraph.functions import containment, variants
from semgraph.functions.containment import contains, load_object, match_matrix, terms
from semgraph.operators.vector import filters, knn
from semgraph.plans import hybrid, vector_reads
from tests import brute_force
from tests.tables import make_uuid, vector, write_tables

keys = st.sampled_from(["a", "b", "a'b", "*"])
values = st.recursive(
    st.sampled_from([None, True, False, 0, -0.0, 1, 1.0, "1", "a", "None"]),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(keys, children, max_size=2),
    max_leaves=5,
)
json_object_lists = st.lists(
    st.dictionaries(keys, values, max_size=2), min_size=1, max_size=8
)


@given(json_object_lists)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_term_containment_matches_reference(documents):
    texts = list(map(json.dumps, documents))
    expected = [
        [brute_force.contains(d, filter_obj) for d in documents]
        for filter_obj in documents
    ]
    assert match_matrix(texts, texts).tolist() == expected
    parsed = list(map(load_object, texts))
    for filter_obj, row in zip(parsed, expected):
        assert [contains(document, filter_obj) for document in parsed] == row
        if len(required_terms := set(terms(filter_obj, leaves_only=True))) == 1:
            assert [
                required_terms <= set(terms(document)) for document in parsed
            ] == row


@pytest.mark.parametrize(
    "wanted, document, matches",
    [
        ('{"a": 100}', '{"a": 1.00e2}', True),
        ('{"a": 9007199254740993}', '{"a": 9007199254740992}', False),
        ('{"a": 1}', '{"a": 1, "a": 2}', False),
        ('{"a": [{"x": 1, "y": 2}]}', '{"a": [{"x": 1}, {"y": 2}]}', False),
        ('{"a": [[1, 2]]}', '{"a": [[1], [2]]}', False),
        ('{"a": null}', "{}", False),
        ('{"a": null}', None, False),
        ("{ }", None, True),
        (None, None, True),
        # Synthetic examples of truncated JSON.
        ('{"a": 1}', '{"a": 1', False),
        ('{"a": 1', '{"a": 1}', False),
    ],
)
def test_edge_cases(wanted, document, matches):
    assert match_matrix([wanted], [document]).tolist() == [[matches]]


def nested(depth, leaf):
    return '{"top": "]\\"}", "deep": ' + '{"a": [' * depth + leaf + "]}" * depth + "}"


@pytest.mark.parametrize("levels", [2500, 30_000])
def test_supports_arbitrary_nesting_depth(levels):
    documents = [nested(levels, "1, 2"), nested(levels, "3"), nested(levels, "1")[:-1]]
    filter_texts = [nested(levels, "2.0"), nested(2, ""), nested(2, "1")]
    assert match_matrix(filter_texts, documents).astype(int).tolist() == [
        [1, 0, 0],
        [1, 1, 0],
        [0, 0, 0],
    ]


@pytest.mark.parametrize("large", [False, True])
def test_searches_deeply_nested_metadata_without_parsing_other_namespaces(
    spark, tmp_path, monkeypatch, request, large
):
    if large:
        request.getfixturevalue("nothing_is_small")
    metadata_rows = [
        ("d", nested(2500, "1")),
        ("d", nested(2500, "2")),
        ("elsewhere", '{"unread": 1}'),
    ]
    search_request = {
        "op": "nearest",
        "query_vector": vector(1),
        "metadata_filter": nested(2500, "1"),
    }
    input_dir = write_tables(
        tmp_path,
        kg_vectors=[
            {
                "db_id": db_id,
                "vector_id": make_uuid(n),
                "embedding": vector(1),
                "metadata": metadata,
            }
            for n, (db_id, metadata) in enumerate(metadata_rows)
        ],
        search_requests=[{"request_id": 1, "db_id": "d"} | search_request],
    )
    guarded_expr = "IF(contains(metadata, 'unread'), raise_error('parsed'), metadata)"
    for module in (filters, knn):
        monkeypatch.setattr(
            module,
            "stored_terms",
            lambda _, mask: variants.stored_terms(guarded_expr, mask),
        )
    for job in (vector_reads.metadata_filter_match, vector_reads.nearest_neighbors):
        assert [row.vector_id for row in job(spark, input_dir).collect()] == [
            make_uuid(0)
        ]


def test_relational_predicates_skip_json_matching(spark, awkward, monkeypatch):
    monkeypatch.setattr(knn, "match_matrix", None)
    assert (
        hybrid.hybrid_filter_first(spark, awkward).where("region IS NOT NULL").count()
        > 0
    )


# Synthetic JSON that Spark parses losslessly, followed by unusual or malformed JSON that it cannot.
COMMON_JSON_TEXTS = [
    None,
    " { } ",
    '{"a": 100, "b": -0.0, "c": 0.000000100, "id": "12e4", "": {"": []}}',
    '{"a": 100.00}',
    '{"a": 9007199254740993, "b": 123456789012345678901234567890}',
    '{"a": 9007199254740992}',
    r'{"\ud83d\ude00": "\u001f\n\"\ud83d\ude00", "k.d[0]?": "\u00e9"}',
    '{"k.d[0]?": "é"}',
    '{"a": "?"}',
    '{"a": [{"x": 1}, {"y": 2}]}',
    '{"a": [{"x": 1, "y": 2}]}',
]
EDGE_CASE_JSON_TEXTS = [
    '{"a": 1.00e2}',
    '{"c": 1E-7}',
    '{"a": 1e999}',
    '{"a": 100.000000000000000000000000000000000000001}',
    '{"a": 1, "a": 100}',
    r'{"a": "\ud800"}',
    r'{"a": "\\ud83d\ude00"}',
    '{"a": 100} and more',
    '{"a": 100}, 5',
    '{"a": 100}]',
    '{"a": 100',
    "[100]",
    "",
    nested(1200, "1"),
]


def generate_json_texts(count):
    rng = random.Random(1)

    def generate_value(depth):
        container_type = rng.choice([dict, list, list, None]) if depth else None
        if container_type is dict:
            return {
                rng.choice("ab*"): generate_value(depth - 1)
                for _ in range(rng.randrange(3))
            }
        if container_type is list:
            return [generate_value(depth - 1) for _ in range(rng.randrange(4))]
        return rng.choice([None, True, 1, 1.0, "1", "true"])

    return [
        json.dumps({key: generate_value(3) for key in "ab"[: 1 + n % 2]})
        for n in range(count)
    ]


def match_with_spark(spark, texts):
    vector_rows = [
        ("d", vector_id, text, [1.0]) for vector_id, text in enumerate(texts)
    ]
    schema = "db_id string, vector_id int, metadata string, embedding array<float>"
    vectors_df = spark.createDataFrame(vector_rows, schema).coalesce(2)
    queries_df = vectors_df.toDF(
        "db_id", "request_id", "metadata_filter", "query_vector"
    )
    candidates = knn.candidates(
        queries_df.dropna().selectExpr("*", f"{len(texts)} AS k"),
        vectors_df,
        by=["request_id"],
        keep=["metadata_filter"],
    )
    return filters.find_matching_vectors(queries_df, vectors_df), candidates.rows


def assert_matches(df, texts):
    documents = [
        value if isinstance(value, dict) else {} for value in map(load_object, texts)
    ]
    parsed_filters = {text: load_object(text) for text in texts if text is not None}
    assert sorted(df.select("metadata_filter", "vector_id").collect()) == sorted(
        (text, vector_id)
        for text in parsed_filters
        for vector_id, document in enumerate(documents)
        if contains(document, parsed_filters[text])
    )


def test_spark_terms_match_python_or_are_null(spark):
    texts = [
        *COMMON_JSON_TEXTS,
        *generate_json_texts(100),
        nested(6, "1"),
        *EDGE_CASE_JSON_TEXTS,
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    for text, actual in df.selectExpr("text", variants.stored_terms("text")).collect():
        expected = (
            None
            if text in EDGE_CASE_JSON_TEXTS
            else sorted({*terms(load_object(text))})
        )
        assert (actual and sorted(actual)) == expected


def test_common_filters_run_without_python_worker(spark, capsys):
    texts = [*dict.fromkeys([*COMMON_JSON_TEXTS, *generate_json_texts(200)])]
    joined_df, candidates_df = match_with_spark(spark, texts)
    joined_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert_matches(joined_df, texts)
    assert_matches(candidates_df, texts)


def test_search_does_not_parse_common_metadata_in_python(spark, monkeypatch):
    monkeypatch.setattr(containment, "_stored_object", lambda text: 1 / 0)
    for df in match_with_spark(spark, COMMON_JSON_TEXTS[:-1]):
        assert_matches(df, COMMON_JSON_TEXTS[:-1])


def test_fallback_matches_mixed_common_and_edge_case_json(spark, monkeypatch):
    monkeypatch.setattr(knn, "BLOCK_ROWS", 10)
    texts = [
        *COMMON_JSON_TEXTS,
        *EDGE_CASE_JSON_TEXTS,
        nested(6, "1"),
        nested(6, "1, 2"),
        nested(2, ""),
    ]
    for df in match_with_spark(spark, texts):
        assert_matches(df, texts)
