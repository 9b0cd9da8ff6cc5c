"""Tool and argument definitions for the JSON interface."""

from typing import NamedTuple


class Tool(NamedTuple):
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def keys(self) -> tuple[str, ...]:
        """All required and optional argument names. Any other arguments are ignored."""
        return self.required + self.optional


# Public tool and argument names; required arguments are listed in validation order.
TOOLS = {
    "create_db": Tool(),
    "delete_db": Tool(("db_id",)),
    "graph_create_entity": Tool(("db_id", "id", "name"), ("description",)),
    "graph_create_relationship": Tool(
        ("db_id", "source_id", "target_id", "relation"), ("properties",)
    ),
    "graph_get_entity": Tool(("db_id", "id")),
    "graph_neighbors": Tool(("db_id", "entity_id"), ("depth", "relation")),
    "graph_similarity": Tool(("db_id", "entity_a", "entity_b"), ("depth",)),
    "vector_add": Tool(("db_id", "id", "vector"), ("metadata",)),
    "vector_get": Tool(("db_id", "id"), ("include_vector",)),
    "vector_nearest_neighbors": Tool(
        ("db_id", "vector"), ("k", "metadata_filter", "include_vector")
    ),
    "vector_query_by_id": Tool(
        ("db_id", "id"), ("k", "metadata_filter", "include_vector")
    ),
    "cross_join_query": Tool(
        ("db_id",),
        (
            "vector",
            "source_id",
            "k",
            "table",
            "where",
            "include_neighbors",
            "depth",
            "relation",
            "include_vector",
        ),
    ),
    "vector_batch_add": Tool(("db_id", "items"), ("upsert",)),
    "vector_batch_delete": Tool(("db_id", "ids")),
    "batch": Tool(("operations",), ("continue_on_error",)),
}
