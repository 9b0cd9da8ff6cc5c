"""Term extraction and checks from ``containment`` as SQL over VARIANT, without a Python worker.

Spark's parser rejects duplicate keys and deep nesting, rounds some numbers and ignores trailing
content. These expressions return null for JSON that cannot be parsed exactly, and only those rows
need to fall back to ``containment``. Null input is treated as an empty object.

A *mask* is a 64-bit bitmask with one hashed bit set for each top-level key in a set of filters. Its
size is fixed, so it can be attached to every document to skip most keys that no filter references.
"""

from semgraph.functions.bindings import let
from semgraph.functions.containment import MAX_TERM_DEPTH

# Detect possible non-objects, exponent notation, numbers too long for a decimal and lone surrogates.
_INEXACT_PATTERNS = [
    r"\A(?!\s*\{)",
    r"[:,\[]\s*+-?[0-9.]++[eE]",
    r"[0-9.]{38}",
    r"\\u[dD][89abAB]..(?!\\u[dD][c-fC-F])",
    r"\\u[dD][c-fC-F](?<![^\\]\\u[dD][89abAB].{6})",
]


def stored_terms(text: str, mask: str = "-1L") -> str:
    """Build SQL for a document's distinct terms, covering at least the keys in ``mask``."""
    return _terms(
        _nodes(
            text, f"level > 1 OR getbit(bigint({mask}), {_bit_index('node.path')}) = 1"
        )
    )


def filter_summary(text: str) -> str:
    """Build SQL for a struct of a filter's required ``terms`` and its nesting depth, ``levels``.

    The result is also null if the filter reaches ``MAX_TERM_DEPTH``.
    """
    leaf_terms = _terms(f"filter(nodes, node -> size({_children('node.value')}) = 0)")
    depth = "element_at(nodes, -1).level"
    summary = f"named_struct('terms', {leaf_terms}, 'levels', {depth})"
    return let(f"IF({depth} < {MAX_TERM_DEPTH}, {summary}, NULL)", nodes=_nodes(text))


def filter_mask(text: str) -> str:
    """Build SQL for a filter's mask: zero if it matches everything, all ones if unparseable."""
    set_bit = f"(bits, key) -> bits | shiftleft(1L, {_bit_index(_path_segment('key'))})"
    return f"coalesce(aggregate(json_object_keys(nvl({text}, '{{}}')), 0L, {set_bit}), -1L)"


def json_contains_sql(
    document_col: str, filter_col: str, max_depth: int = MAX_TERM_DEPTH
) -> str:
    """Build a SQL predicate for JSON containment, comparing down to ``max_depth``."""

    def match_children(depth: int) -> str:
        doc_node = f"own_{depth}"
        filter_node = f"sought_{depth}"
        predicate = f"{doc_node}.step = {filter_node}.step"
        predicate += f" AND {_value_token(f'{doc_node}.value')} = {_value_token(f'{filter_node}.value')}"
        if depth < max_depth:
            predicate += f" AND {match_children(depth + 1)}"
        doc_children, filter_children = (
            _children(f"{side}_{depth - 1}.value") for side in ("own", "sought")
        )
        return f"forall({filter_children}, {filter_node} -> exists({doc_children}, {doc_node} -> {predicate}))"

    return let(
        f"IF(own_0.value IS NULL OR sought_0.value IS NULL, NULL, {match_children(1)})",
        own_0=f"named_struct('value', {_parse_variant(document_col)})",
        sought_0=f"named_struct('value', {_parse_variant(filter_col)})",
    )


def _parse_variant(text: str) -> str:
    """Build SQL to parse JSON, appending its hash as a sentinel to verify it is a single value."""
    json = f"nvl({text}, '{{}}')"
    pair = f"try_parse_json(concat('[', {json}, ',', string(xxhash64({json})), ']'))"
    is_single_value = f"try_variant_get(pair, '$[1]', 'bigint') = xxhash64({json})"
    return let(
        f"IF({is_single_value}, variant_get(pair, '$[0]'), NULL)",
        pair=f"IF({json} RLIKE r'{'|'.join(_INEXACT_PATTERNS)}', NULL, {pair})",
    )


def _nodes(text: str, predicate: str = "true") -> str:
    """Build SQL for the ``level``, ``path`` and ``value`` of each matching node, breadth-first."""
    child_nodes = f"""transform({_children("node.value")}, child ->
        named_struct('level', level, 'path', node.path || child.step, 'value', child.value))"""
    next_level = f"flatten(transform(filter(known, node -> node.level = level - 1), node -> {child_nodes}))"
    return f"""aggregate(
        sequence(1, {MAX_TERM_DEPTH}),
        array(named_struct('level', 0, 'path', '', 'value', {_parse_variant(text)})),
        (known, level) -> IF(element_at(known, -1).level < level - 1, known,
                             concat(known, filter({next_level}, node -> {predicate}))),
        known -> IF(known[0].value IS NULL, NULL, known))"""


def _children(value: str) -> str:
    return f"""coalesce(
        transform(map_entries({_as_object(value)}),
                  entry -> named_struct('step', {_path_segment("entry.key")}, 'value', entry.value)),
        transform({_as_array(value)}, element -> named_struct('step', '*', 'value', element)),
        array())"""


def _path_segment(key: str) -> str:
    return f"concat(string(length({key})), ':', {key})"


def _value_token(value: str) -> str:
    return f"""CASE WHEN {_as_object(value)} IS NOT NULL THEN '{{}}'
        WHEN {_as_array(value)} IS NOT NULL THEN '[]'
        WHEN schema_of_variant({value}) = 'STRING' THEN concat('"', CAST({value} AS string))
        ELSE to_json({value}) END"""


def _terms(nodes: str) -> str:
    return f"array_distinct(transform({nodes}, node -> node.path || '=' || {_value_token('node.value')}))"


def _bit_index(segment: str) -> str:
    return f"pmod(hash({segment}), 64)"


def _as_object(value: str) -> str:
    return f"try_variant_get({value}, '$', 'map<string,variant>')"


def _as_array(value: str) -> str:
    return f"try_variant_get({value}, '$', 'array<variant>')"
