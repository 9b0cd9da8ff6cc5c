"""Upserts into the people table that hybrid searches filter on."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from semgraph.functions.ids import canonical_id
from semgraph.functions.pairs import pair_value
from semgraph.model import Screened
from semgraph.operators.keyed import first_row_per_key
from semgraph.operators.namespaces import with_namespace_exists

PERSON_KEY = ["db_id", "person_id"]


def upsert_people(
    people: DataFrame, calls: DataFrame, namespaces: DataFrame
) -> Screened:
    """Upsert whole rows from each call's ``props``, keeping the latest call per person.

    ``entity_id`` identifies the person, and missing properties become null. The merged table
    stores the sequence number of the latest call in ``last_seq``.
    """
    reason = "IF(listed, nvl2(person_id, NULL, 'bad_id'), 'unknown_namespace')"
    with_ids = calls.withColumn("person_id", canonical_id("entity_id"))
    validated = with_namespace_exists(with_ids, namespaces).withColumn(
        "reason", expr(reason)
    )
    accepted, rejected = Screened.by_reason(validated.drop("listed"))
    fields = [
        column for column in people.columns if column not in (*PERSON_KEY, "last_seq")
    ]
    updates = accepted.withColumns(
        {field: pair_value("props", field) for field in fields}
    )
    rows = updates.selectExpr(*PERSON_KEY, *fields, "seq AS last_seq").unionByName(
        people, True
    )
    return Screened(
        first_row_per_key(rows, PERSON_KEY, "last_seq DESC NULLS LAST"), rejected
    )
