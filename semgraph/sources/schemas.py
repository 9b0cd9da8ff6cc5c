"""Schemas of the input tables: the store snapshot and its call logs."""

from pyspark.sql.types import StringType, StructType

from semgraph.functions.pairs import PAIRS_TYPE

_TIMESTAMP_FIELDS = "sent_at timestamp, received_at timestamp"

SCHEMAS = {
    "kg_spaces": "db_id string, created_at timestamp, drop_asked_at timestamp",
    "kg_nodes": """node_key bigint, db_id string, label string, entity_id string, name string,
        description string, entity_type string""",
    "kg_edges": f"""edge_key bigint, db_id string, src bigint, dst bigint, label string,
        rel_id string, props {PAIRS_TYPE}""",
    "kg_vectors": "vector_id string, db_id string, embedding array<float>",
    "people": "person_id string, db_id string, region string, role string",
    "embedding_cache": "content_hash string, embedding array<float>",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "graph_changes": f"""seq bigint, db_id string, op string, entity_id string, target_id string,
        name string, description string, relation string, rel_id string, props {PAIRS_TYPE}, {_TIMESTAMP_FIELDS}""",
    "vector_changes": f"""seq bigint, call_id bigint, db_id string, op string, vector_id string,
        embedding array<float>, embedding_text string, metadata string, {_TIMESTAMP_FIELDS}""",
    "search_requests": f"""request_id bigint, db_id string, op string, query_vector array<float>,
        source_id string, other_id string, k int, metadata_filter string, include_vector boolean,
        join_table string, conditions {PAIRS_TYPE}, include_neighbors boolean, depth int,
        relation string, {_TIMESTAMP_FIELDS}""",
    "graph_requests": f"""request_id bigint, db_id string, op string, entity_id string,
        other_id string, rel_id string, name string, entity_type string, phrase string,
        max_rows int, depth int, direction string, relation string, relations array<string>,
        include_types boolean, {_TIMESTAMP_FIELDS}""",
    "embed_calls": f"""text_id bigint, db_id string, op string, vector_id string, content string,
        status int, response string, {_TIMESTAMP_FIELDS}""",
    "tool_calls": f"call_id bigint, tool string, arguments string, {_TIMESTAMP_FIELDS}",
    "session_calls": f"call_id bigint, tool string, arguments string, {_TIMESTAMP_FIELDS}",
}

# JSON columns that older files may lack. A missing column defaults to an empty JSON object;
# explicit nulls are preserved.
OPTIONAL_JSON_COLUMNS = {"kg_vectors": ("metadata", "payload")}


def get_schema(table_name: str) -> StructType:
    """Return the declared schema of an input table."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    for column in OPTIONAL_JSON_COLUMNS.get(table_name, ()):
        schema.add(column, StringType(), metadata={"EXISTS_DEFAULT": "'{}'"})
    return schema
