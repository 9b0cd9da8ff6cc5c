"""Helpers for writing input tables from Python rows and reading them back."""

import uuid
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from semgraph.model import DIMENSION
from semgraph.sources.schemas import SCHEMAS, get_schema


def make_uuid(number: int) -> str:
    """Return a UUID that sorts by `number` and contains letters to exercise case handling."""
    return str(uuid.UUID(int=(0xABCDEF << 104) + number))


def vector(*leading: float | None, dim: int = DIMENSION) -> list:
    return [*leading, *[0.0] * (dim - len(leading))]


def write_tables(folder, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(get_schema(name))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_table_rows(folder: str, table: str) -> list[SimpleNamespace]:
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    return [SimpleNamespace(**row) for row in rows]


def read_ordered_calls(folder: str, log_table: str, *ops: str) -> list[SimpleNamespace]:
    """Return a log table's calls, deduplicated and sorted by sequence number (the first column)."""
    calls_by_seq = {
        next(iter(vars(row).values())): row
        for row in read_table_rows(folder, log_table)
    }
    return [row for _, row in sorted(calls_by_seq.items()) if not ops or row.op in ops]
