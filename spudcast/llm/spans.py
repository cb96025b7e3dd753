"""Column expressions for finding, extracting and replacing text spans.

A span has zero-based ``start`` and ``end`` offsets in code points, with ``end`` exclusive. All
expressions run in near-linear time in the text length, regardless of the number of spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PAGE_SIZE = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, doubling the stride at each step."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_at(value: Column, index: Column) -> Column:
            return F.when(
                index >= stride, combine(acc[index - stride], value)
            ).otherwise(value)

        return F.transform(acc, combine_at)

    return let(
        values, lambda items: F.aggregate(_powers_of_two(items), items, scan_step)
    )


def sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Check whether a sorted array contains ``value`` by binary search; null if it is empty."""

    def search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(sorted_array, index + stride) <= target, index + stride
            ).otherwise(index)

        index = F.aggregate(F.reverse(_powers_of_two(sorted_array)), F.lit(0), advance)
        return F.get(sorted_array, index) == target

    return let(value, search)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the span and matched ``value`` of each leftmost, non-overlapping regex match."""

    def make_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(matches, prefix_scan(lengths, operator.add), make_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def find_gaps(text: Column, spans: Column) -> Column:
    """Return the gap before each span and after the last. ``spans`` must be sorted by start.

    Each gap has a ``start`` and a ``value``. The gap before an overlapping span is empty.
    """
    starts = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    ends = F.array_append(spans["start"], F.length(text))

    def extract_gaps(pages: Column) -> Column:
        def make_gap(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0))
            first_page = (start / _PAGE_SIZE).cast("int") + 1
            n_pages = (length / _PAGE_SIZE).cast("int") + 2
            page_text = F.array_join(F.slice(pages, first_page, n_pages), "")
            value = F.substr(page_text, start % _PAGE_SIZE + 1, length)
            return F.struct(start.alias("start"), value.alias("value"))

        return F.zip_with(starts, ends, make_gap)

    # Spark locates a code point by scanning from the start, so split the text into pages first.
    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0), extract_gaps
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its ``replacement``. ``spans`` must be sorted by start."""
    pieces = F.zip_with(
        find_gaps(text, spans),
        spans,
        lambda gap, span: F.concat_ws("", gap.value, span.replacement),
    )
    return F.when(F.size(spans) > 0, F.array_join(pieces, "")).otherwise(text)


def _powers_of_two(items: Column) -> Column:
    """Return the powers of two (1, 2, 4, ...) up to the length of an array."""
    exponents = F.sequence(
        F.lit(0), F.floor(F.log2(F.greatest(F.size(items), F.lit(1))))
    )
    return F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
