"""Compare deterministic jobs with their SQL statements and pure Python reference models."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from semgraph.cli import jobs
from semgraph.plans.sql import load_statements
from tests.comparison import assert_same_table, run_statement
from tests.models import ReferenceModel


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since query planning dominates on tiny tables."""

    def run_job(name, input_dir):
        return jobs()[name](spark, input_dir).toArrow()

    module_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [
        (params["name"], request.getfixturevalue(params["data_dir"]))
        for params in module_params
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_job, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", load_statements())
def test_job_matches_sql_statement(results, data_dir, name):
    expected = run_statement(load_statements()[name], data_dir)
    assert len(expected) > 0
    assert_same_table(results[name, data_dir].result(), expected)


@pytest.mark.parametrize(
    "name", [name for name in vars(ReferenceModel) if not name.startswith("_")]
)
def test_job_matches_reference_model(results, data_dir, name):
    def to_hashable(value):
        items = [*value.values()] if isinstance(value, dict) else value
        return tuple(map(to_hashable, items)) if isinstance(items, list) else value

    def to_multiset(rows):
        return Counter(to_hashable([*row]) for row in rows)

    result = results[name, data_dir].result()
    if {"ref", "vector_id"} <= {*result.column_names}:
        result = result.drop_columns("vector_id")
    actual = to_multiset(map(dict.values, result.to_pylist()))
    expected = to_multiset(getattr(ReferenceModel(data_dir), name)())
    assert (
        expected and not [*(actual - expected)][:1] and not [*(expected - actual)][:1]
    )
