"""Find, merge and replace text spans in array columns using only built-in SQL functions.

A span is a struct with a ``start`` and an exclusive ``end``, in code points. Each expression runs
in near-linear time in the text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.functions.columns import alias_columns

CONTEXT_CHARS = 32
_BLOCK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` uses it, even inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running aggregate, such as a sum or max, in log(n) passes (Hillis-Steele scan)."""

    def scan_level(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1)))
        return F.aggregate(levels, array, scan_level)

    return let(values, scan)


def regex_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as spans with ``value``, ``before`` and ``after``.

    Spark does not report match offsets, so they are computed from the cumulative lengths of the
    matches and the gaps between them. Returns null if there is no match.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, lambda a, b: a + b),
            lambda end, i: F.struct(
                *alias_columns(
                    start=end - F.length(values[i]),
                    end=end,
                    value=values[i],
                    before=F.right(gaps[i], F.lit(CONTEXT_CHARS)),
                    after=F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)),
                )
            ),
        )

    def locate_matches(values: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(values, gaps))
        return F.when(F.size(values) > 0, spans)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def sort_by(spans: Column, key: Callable[[Column], list[Column]]) -> Column:
    def with_sort_key(span: Column) -> Column:
        key_fields = [field.alias(f"key{i}") for i, field in enumerate(key(span))]
        return F.struct(*key_fields, span.alias("span"))

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def with_max_prior_end(spans: Column) -> Column:
    """Add ``reach``, the maximum end of all preceding spans or 0, to spans sorted by start."""

    def add_prior_ends(array: Column) -> Column:
        prior_ends = F.array_prepend(prefix_scan(array["end"], F.greatest), 0)
        return let(
            prior_ends,
            lambda ends: F.transform(
                array, lambda span, i: span.withField("reach", ends[i])
            ),
        )

    return let(spans, add_prior_ends)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span. Overlapping spans are merged and use the first span's replacement."""

    def rebuild_text(sorted_spans: Column, blocks: Column) -> Column:
        def build_segment(span: Column) -> Column:
            prefix = _substring(blocks, span["reach"], span["start"])
            return F.when(
                span["start"] >= span["reach"], F.concat(prefix, replacement(span))
            )

        suffix = F.substr(text, F.array_max(sorted_spans["end"]) + 1)
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def replace(sorted_spans: Column) -> Column:
        text_blocks = F.regexp_extract_all(
            text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0
        )
        rebuilt = let(text_blocks, lambda blocks: rebuild_text(sorted_spans, blocks))
        return F.when(F.size(sorted_spans) > 0, rebuilt).otherwise(text)

    return let(
        with_max_prior_end(sort_by(spans, lambda span: [span["start"], -span["end"]])),
        replace,
    )


def _substring(blocks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from text blocks, to avoid scanning from the start on every call."""
    first, last = (
        F.floor(offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
    )
    joined = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
    return F.substr(joined, start % _BLOCK_CHARS + 1, end - start)
