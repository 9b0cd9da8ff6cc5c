"""Parse vectors from embedding service responses."""

import re
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from semgraph.functions.strict_json import MALFORMED, all_numbers, parse, to_floats
from semgraph.model import DIMENSION

# Maps the key that identifies each response layout to its vector's path, in order of precedence.
OBJECT_LAYOUTS = {
    "embeddings": ("embeddings", 0),
    "embedding": ("embedding",),
    "data": ("data", 0, "embedding"),
}
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def decode_response(status_col: str, body_col: str, dim: int = DIMENSION) -> Column:
    """Parse responses into a struct of ``outcome``, ``layout`` and, if 'ok', ``embedding``."""
    fields = {
        "outcome": pa.string(),
        "layout": pa.string(),
        "embedding": pa.list_(pa.float32()),
    }

    def decode(statuses: pa.Array, bodies: pa.Array) -> pa.Array:
        responses = zip(statuses.to_pylist(), bodies.to_pylist())
        return pa.array(
            [parse_response(*response, dim) for response in responses],
            pa.struct(fields),
        )

    schema = "struct<outcome:string,layout:string,embedding:array<float>>"
    return arrow_udf(decode, schema)(status_col, body_col)


def parse_response(status: int | None, body: str | None, dim: int) -> tuple:
    """Return a response's ``(outcome, layout, vector)``. Only the first matching layout is tried."""
    if status != 200:
        return "no_reply" if status is None else "http_error", None, None
    response = parse(body)
    if response is MALFORMED:
        return "bad_json", None, None
    layout, values = _locate(response)
    if not isinstance(values, list):
        return "bad_layout", layout, None
    if len(values) != dim:
        return "bad_dim", layout, None
    vector = to_floats(
        values if all_numbers(values) else [_number_or_nan(value) for value in values]
    )
    return (
        ("ok", layout, vector)
        if np.isfinite(vector).all()
        else ("bad_element", layout, None)
    )


def _locate(response: Any) -> tuple[str | None, Any]:
    if isinstance(response, list):
        return (
            ("nested", response[0])
            if response and isinstance(response[0], list)
            else ("flat", response)
        )
    for layout, path in OBJECT_LAYOUTS.items():
        if isinstance(response, dict) and layout in response:
            return layout, _get_by_path(response, path)
    return None, None


def _get_by_path(value: Any, path: tuple) -> Any:
    try:
        for segment in path:
            value = value[segment]
    except (LookupError, TypeError):
        return None
    return value


def _number_or_nan(value: Any) -> float:
    if isinstance(value, str) and re.fullmatch(DECIMAL_PATTERN, value.strip()):
        return float(value.strip())
    return value if type(value) in (int, float) else np.nan
