"""Conversion of parsed JSON tool call arguments to their Spark column types."""

import json
from typing import Any

from semgraph.functions.strict_json import all_numbers, to_floats
from semgraph.operators.tools.catalog import TOOLS

_MAX_INT32 = 2**31 - 1


def build_argument_schema(*tools: str) -> str:
    """Build a DDL schema string covering all arguments of the given tools."""
    names = dict.fromkeys(name for tool in tools for name in TOOLS[tool].keys)
    return ", ".join(
        f"`{name}` {_ARGUMENT_TYPES.get(name, _STRING)[0]}" for name in names
    )


def parse_arguments(keys: tuple[str, ...], arguments: dict) -> tuple[dict, list[str]]:
    """Return the converted values for ``keys`` and the keys that failed conversion; skip nulls."""
    values, invalid_keys = {}, []
    for key in keys:
        if arguments.get(key) is not None:
            try:
                values[key] = _ARGUMENT_TYPES.get(key, _STRING)[1](arguments[key])
            except (TypeError, ValueError, RecursionError):
                invalid_keys.append(key)
    return values, invalid_keys


def as_string(value: Any) -> str:
    """Validate a string and replace lone surrogates, which JSON allows but UTF-8 cannot encode."""
    return _require_type(value, str).encode(errors="replace").decode()


def _require_type(value: Any, expected_type: type) -> Any:
    if type(value) is not expected_type:
        raise TypeError(f"expected {expected_type.__name__}")
    return value


def _as_json(value: Any) -> str:
    return json.dumps(value, allow_nan=False)


def _as_vector(value: Any) -> Any:
    if not all_numbers(_require_type(value, list)):
        raise TypeError("expected numbers")
    return to_floats(value)


def _as_map(value: Any) -> dict:
    def stringify(item: Any) -> str | None:
        if item is None:
            return None
        return as_string(item) if isinstance(item, str) else _as_json(item)

    return {
        as_string(key): stringify(item)
        for key, item in _require_type(value, dict).items()
    }


def _as_item(value: Any) -> dict | None:
    """Parse a bulk write item, returning None on a type error so the whole call does not fail."""
    if not isinstance(value, dict):
        return None
    values, invalid_keys = parse_arguments(("id", "vector", "metadata"), value)
    return None if invalid_keys else values


def _array_of(element_type: str, convert: Any) -> tuple:
    return f"array<{element_type}>", lambda value: [
        *map(convert, _require_type(value, list))
    ]


# Each argument type is a (Spark SQL type, JSON value converter) pair.
_STRING = "string", as_string
_BOOLEAN = "boolean", lambda value: _require_type(value, bool)
_INT = "int", lambda value: max(-_MAX_INT32, min(_require_type(value, int), _MAX_INT32))
_OBJECT = "string", lambda value: _as_json(_require_type(value, dict))
_MAP = "map<string,string>", _as_map
_ARGUMENT_TYPES = {
    "vector": ("array<float>", _as_vector),
    "k": _INT,
    "depth": _INT,
    "metadata": _OBJECT,
    "metadata_filter": _OBJECT,
    "properties": _MAP,
    "where": _MAP,
    "ids": _array_of("string", lambda id_: None if id_ is None else as_string(id_)),
    "items": _array_of(
        "struct<id string, vector array<float>, metadata string>", _as_item
    ),
    "operations": _array_of("string", _as_json),
    "include_vector": _BOOLEAN,
    "include_neighbors": _BOOLEAN,
    "upsert": _BOOLEAN,
    "continue_on_error": _BOOLEAN,
}
