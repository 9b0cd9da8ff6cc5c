"""Column expressions that locate and replace text spans in roughly linear time.

A span is a struct with zero-based code point offsets ``start`` (inclusive) and ``end`` (exclusive).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    concat,
    element_at,
    flatten,
    floor,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

PAGE_CHARACTERS = 1024
SCAN_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it, even inside other lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of integers with an associative ``combine``, seeded with 0.

    Appending copies the array, so long arrays are scanned in chunks, each seeded with the carry
    from the preceding chunks.
    """

    def scan(items: Column, initial: Column) -> Column:
        def step(acc: Column, item: Column) -> Column:
            return array_append(acc, combine(element_at(acc, -1), item))

        return aggregate(items, array(initial), step)

    def split_into_chunks(items: Column) -> Column:
        starts = sequence(lit(1), greatest(size(items), lit(1)), lit(SCAN_CHUNK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, SCAN_CHUNK_SIZE))

    def scan_chunks(chunks: Column) -> Column:
        totals = transform(chunks, lambda chunk: aggregate(chunk, lit(0), combine))
        carries = F.slice(scan(totals, lit(0)), 1, size(chunks))
        scanned = zip_with(
            chunks,
            carries,
            lambda chunk, carry: F.slice(scan(chunk, carry), 2, SCAN_CHUNK_SIZE),
        )
        return flatten(scanned)

    return let(let(values, split_into_chunks), scan_chunks)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as (``start``, ``end``, ``value``)."""

    def build_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, F.slice(split(text, pattern), 1, size(values)))
        strides = zip_with(
            gaps.otherwise(values), values, lambda a, b: length(a) + length(b)
        )
        return zip_with(values, prefix_scan(strides, lambda a, b: a + b), build_span)

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def paginate(text: Column) -> Column:
    """Split a text into fixed-size pages.

    This lets ``paged_substring`` avoid scanning from the start of the text, as ``substring`` does.
    """
    return regexp_extract_all(text, lit(f"(?s).{{1,{PAGE_CHARACTERS}}}+"), 0)


def paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Return characters ``[start, end)`` from ``paginate`` output, clamped to the text length."""
    first_page, last_page = (
        floor(offset / PAGE_CHARACTERS).cast("int") for offset in (start, end)
    )
    joined_pages = array_join(
        F.slice(pages, first_page + 1, last_page - first_page + 1), ""
    )
    return substring(joined_pages, start % PAGE_CHARACTERS + 1, end - start)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Overlapping spans merge and use the first's."""

    def add_sort_key(span: Column) -> Column:
        return struct(span["start"].alias("start"), -span["end"], span.alias("span"))

    def rewrite_text(pages: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def build_segment(item: Column, index: Column) -> Column:
            prev_end, span = max_ends[index], item["span"]
            gap_text = paged_substring(pages, prev_end, span["start"])
            return when(
                span["start"] >= prev_end, concat(gap_text, span["replacement"])
            )

        suffix = paged_substring(pages, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def apply_replacements(sorted_spans: Column) -> Column:
        ends = transform(sorted_spans, lambda item: item["span"]["end"])
        max_ends = array_prepend(prefix_scan(ends, lambda a, b: greatest(a, b)), 0)
        return let(
            paginate(text),
            lambda pages: let(max_ends, lambda m: rewrite_text(pages, sorted_spans, m)),
        )

    replaced = let(sort_array(transform(spans, add_sort_key)), apply_replacements)
    return when(size(spans) > 0, replaced).otherwise(text)
