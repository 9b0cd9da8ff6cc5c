"""Helpers to run SQL on a directory of Parquet tables and compare tables ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_statement(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    assert actual.column_names == expected.column_names
    assert [_normalize_type(f.type) for f in actual.schema] == [
        _normalize_type(f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    sort_columns = [
        f.name
        for f in actual.schema
        if not pa.types.is_nested(f.type) and f.type != "double"
    ]
    actual, expected = (
        table.sort_by([(c, "ascending") for c in sort_columns])
        for table in (actual, expected)
    )
    for field in expected.schema:
        actual_col, expected_col = (
            actual[field.name].cast(field.type),
            expected[field.name],
        )
        if field.type == "double":
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-10, atol=1e-12, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            row_idx = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            row_key = actual.select(sort_columns).slice(row_idx, 1).to_pylist()
            raise AssertionError(
                f"{field.name} at {row_key}: {actual_col[row_idx]} instead of {expected_col[row_idx]}"
            )


def _normalize_type(data_type: pa.DataType) -> object:
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return {field.name: _normalize_type(field.type) for field in data_type}
    return str(data_type)
