"""Strict JSON parsing for external input.

Spark's built-in parsers either reject duplicate keys, where the last value should be kept, or accept
invalid JSON. Service responses and tool calls are therefore parsed in Python, in Arrow batches.
"""

import json
import math
import re
from typing import Any

import numpy as np

MALFORMED = NotImplemented

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]')


def load(text: str, **options: Any) -> Any:
    """Parse like ``json.loads``, but allow any nesting depth and reject NaN and Infinity."""
    try:
        return json.loads(text, parse_constant=_reject_constant, **options)
    except RecursionError:
        return _parse_bottom_up(text, options)


def parse(text: str | None) -> Any:
    """Return the parsed value, or ``MALFORMED`` for null or invalid input."""
    try:
        return load(text)
    except (TypeError, ValueError):
        return MALFORMED


def all_numbers(values: list) -> bool:
    """Return whether every element is a JSON number. Booleans do not count."""
    return set(map(type, values)) <= {int, float}


def to_floats(numbers: list) -> np.ndarray:
    """Convert to float32; out-of-range values become infinite."""
    with np.errstate(over="ignore"):
        try:
            return np.array(numbers, dtype=np.float32)
        except OverflowError:
            return np.array(
                [x if abs(x) < 1e300 else math.inf for x in numbers], dtype=np.float32
            )


def _parse_bottom_up(text: str, options: dict) -> Any:
    """Parse containers innermost first, using NaN as a placeholder for each nested container."""

    def close_container(suffix: str) -> Any:
        fragments, children = stack.pop()
        children.reverse()
        hooks = {
            "parse_constant": lambda name: (
                children.pop() if children else _reject_constant(name)
            )
        }
        return json.loads("NaN".join([*fragments, suffix]), **hooks, **options)

    stack, offset = [([], [])], 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in "[{":
            stack[-1][0].append(text[offset : token.start()])
            stack.append(([], []))
            offset = token.start()
        elif token[0] in "]}" and len(stack) > 1:
            container = close_container(text[offset : token.end()])
            stack[-1][1].append(container)
            offset = token.end()
    return close_container(text[offset:])


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
