"""JSON containment checks for metadata filters.

An object contains another if it has all of the other's keys and each value contains the other's
value. An array contains another if each of the other's elements is contained in one of its own.
Scalars must match in type and value.

A document is indexed by *terms*, one per value down to ``MAX_TERM_DEPTH``. A term combines the path
(without array indices) with the scalar value or container type at that path. A container has all
the terms of anything it contains, so terms serve as join and index keys.

``variants`` computes the same terms in the JVM; this module is the fallback for JSON it cannot
handle. Numbers are exact here, and traversal is iterative, so documents may be nested to any depth.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Generator, Iterator, Sequence
from decimal import MAX_EMAX, MAX_PREC, MIN_EMIN, Context, Decimal
from functools import cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from semgraph.functions.strict_json import load

MAX_TERM_DEPTH = 8

_EXACT_CONTEXT = Context(MAX_PREC, Emin=MIN_EMIN, Emax=MAX_EMAX)
# Numbers up to this power of ten, including all Spark decimals, are formatted without an exponent.
_MAX_PLAIN_DIGITS = 40
_SURROGATE = re.compile(r"[\ud800-\udfff]")


def load_object(text: str | None) -> Any:
    """Parse JSON with exact numbers. Null input gives an empty object; malformed input, None."""
    try:
        return (
            {} if text is None else load(text, parse_float=Decimal, parse_int=Decimal)
        )
    except (ValueError, ArithmeticError):
        return None


def contains(document: Any, filter_value: Any) -> bool:
    """Return whether one parsed JSON value contains another."""
    stack = [_check_containment(document, filter_value)]
    result = None
    while stack:
        try:
            stack.append(_check_containment(*stack[-1].send(result)))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def terms(
    value: Any, leaves_only: bool = False, within: set[str] | None = None
) -> Iterator[str]:
    """Yield a parsed JSON value's terms for the paths in ``within``. Leaf terms imply the rest."""
    for depth, path, node in _walk_paths(value, within):
        if not (
            leaves_only
            and isinstance(node, (dict, list))
            and node
            and depth < MAX_TERM_DEPTH
        ):
            term = f"{path}={_value_token(node)}"
            yield ascii(term) if _SURROGATE.search(term) else term


def needs_recheck(filter_value: Any) -> bool:
    """Return whether term matches for this filter need a full containment check.

    Terms capture neither deeply nested values nor whether values belong to the same array element.
    """
    containers = (
        entry
        for entry in _walk_paths(filter_value)
        if isinstance(entry[2], (dict, list))
    )
    return any(
        depth == MAX_TERM_DEPTH or ("*" in path and len(node) > 1)
        for depth, path, node in containers
    )


def match_matrix(
    filters: Sequence[str | None],
    documents: Sequence[str | None],
    term_lists: pa.Array | None = None,
    packed: bool = False,
) -> np.ndarray:
    """Return a filter-by-document containment matrix, in ``np.packbits`` format if ``packed``.

    A document with precomputed terms in ``term_lists`` is parsed only if it has all the terms of a
    filter that needs a recheck.
    """
    parsed_filters = [load_object(text) for text in filters]
    parse = cache(_stored_object)
    terms_per_filter = [{*terms(value, leaves_only=True)} for value in parsed_filters]
    term_lists = (
        pa.nulls(len(documents), pa.list_(pa.string()))
        if term_lists is None
        else term_lists
    )
    inverted_index = _build_inverted_index(term_lists, set().union(*terms_per_filter))
    paths = {path for value in parsed_filters for _, path, _ in _walk_paths(value)}
    for doc_idx in np.flatnonzero(term_lists.is_null()) if any(parsed_filters) else ():
        for term in terms(parse(documents[doc_idx]), within=paths):
            inverted_index[term].add(doc_idx)
    matches = np.empty((len(filters), (len(documents) + 7) // 8), np.uint8)
    for bits, value, required_terms in zip(matches, parsed_filters, terms_per_filter):
        row = np.full(len(documents), value == {})
        if value != {}:
            hits = set.intersection(*(inverted_index[term] for term in required_terms))
            if needs_recheck(value):
                hits = [
                    doc_idx
                    for doc_idx in hits
                    if contains(parse(documents[doc_idx]), value)
                ]
            row[list(hits)] = True
        bits[:] = np.packbits(row)
    return (
        matches
        if packed
        else np.unpackbits(matches, axis=1, count=len(documents)).view(bool)
    )


def document_terms(column: str) -> Column:
    """Extract the distinct terms from a column of stored JSON text."""
    return _distinct_terms(column, lambda text: terms(_stored_object(text)))


def filter_terms(column: str) -> Column:
    """Extract the distinct terms a document must have to match a filter."""
    return _distinct_terms(
        column, lambda text: terms(load_object(text), leaves_only=True)
    )


def json_contains(document_col: str | Column, filter_col: str | Column) -> Column:
    """Check whether one JSON column contains another, once per distinct pair in each batch."""

    def check_batch(documents: pa.Array, filters: pa.Array) -> pa.Array:
        pairs = [*zip(documents.to_pylist(), filters.to_pylist())]
        results = {
            (d, f): contains(_stored_object(d), load_object(f)) for d, f in set(pairs)
        }
        return pa.array([results[pair] for pair in pairs], pa.bool_())

    return arrow_udf(check_batch, "boolean")(document_col, filter_col)


def _check_containment(
    document: Any, filter_value: Any
) -> Generator[tuple, bool, bool]:
    """Check one nesting level, yielding child pairs for the caller to evaluate."""
    if type(document) is not type(filter_value):
        return False
    if isinstance(filter_value, dict):
        checks = (
            (child, [document[key]] if key in document else [])
            for key, child in filter_value.items()
        )
    elif isinstance(filter_value, list):
        checks = ((child, document) for child in filter_value)
    else:
        return document == filter_value
    for child, candidates in checks:
        for candidate in candidates:
            if (yield candidate, child):
                break
        else:
            return False
    return True


def _walk_paths(
    value: Any, within: set[str] | None = None
) -> Iterator[tuple[int, str, Any]]:
    """Yield ``(depth, path, value)`` for each node down to ``MAX_TERM_DEPTH``."""
    stack = [(0, "", value)]
    while stack:
        depth, path, value = stack.pop()
        if depth <= MAX_TERM_DEPTH and (within is None or path in within):
            yield depth, path, value
            if isinstance(value, dict):
                stack += [
                    (depth + 1, f"{path}{len(key)}:{key}", value[key]) for key in value
                ]
            elif isinstance(value, list):
                stack += [(depth + 1, f"{path}*", child) for child in value]


def _value_token(value: Any) -> str:
    if isinstance(value, Decimal):
        number = value.normalize(_EXACT_CONTEXT) or Decimal(0)
        return format(
            number, "f" if abs(number.adjusted()) <= _MAX_PLAIN_DIGITS else "e"
        )
    if isinstance(value, str):
        return f'"{value}'
    return json.dumps(type(value)() if isinstance(value, (dict, list)) else value)


def _build_inverted_index(
    term_lists: pa.Array, required_terms: set[str]
) -> defaultdict[str, set[int]]:
    """Map each required term to the indices of the rows that contain it."""
    postings = pa.table(
        {"term": pc.list_flatten(term_lists), "row": pc.list_parent_indices(term_lists)}
    )
    postings = postings.filter(
        pc.is_in(postings["term"], pa.array(required_terms, postings["term"].type))
    )
    groups = (
        postings.group_by("term", use_threads=False)
        .aggregate([("row", "list")])
        .to_pydict()
    )
    return defaultdict(set, zip(groups["term"], map(set, groups["row_list"])))


def _distinct_terms(
    column: str, extract: Callable[[str | None], Iterator[str]]
) -> Column:
    def extract_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode(null_encoding="encode")
        term_lists = [
            sorted(set(extract(text))) for text in encoded.dictionary.to_pylist()
        ]
        return pa.array(term_lists, pa.list_(pa.string())).take(encoded.indices)

    return arrow_udf(extract_batch, "array<string>")(column)


def _stored_object(text: str | None) -> dict:
    value = load_object(text)
    return value if isinstance(value, dict) else {}
