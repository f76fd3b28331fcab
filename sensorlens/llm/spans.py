"""Finding and replacing stretches of a text within its row, with built-in functions only.

Offsets count code points from 0, and ends are exclusive. The cost stays close to linear in the length of
the text however many matches it has.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# How much of the text before and after a match is kept as its context.
CONTEXT_CHARS = 40

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums or maxima of an array of non-negative integers, by doubling strides."""

    def stride(so_far: Column, power: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            so_far,
            lambda own, i: combine(own, F.coalesce(F.get(so_far, i - back), F.lit(0))),
        )

    def scan(start: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(start) + 1).cast("int")), start, stride
        )

    return bind_once(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches, each with ``start``, ``end``, ``value``, ``before`` and ``after``.

    The pattern must not match the empty string. Context stops at a neighbouring match. A null text has none.
    """

    def located(values: Column, gaps: Column) -> Column:
        steps = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(steps, add),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def if_any(values: Column) -> Column:
        found = bind_once(F.split(text, pattern), lambda gaps: located(values, gaps))
        return F.when(F.size(values) > 0, found).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), if_any)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The text with each span replaced. Spans that overlap become one, replaced as the first and longest is."""

    def between(wide: Column, start: Column, end: Column) -> Column:
        """With four bytes to a character a cut takes no scan. The mark keeps a leading U+FEFF from being lost."""
        piece = F.substring(wide, start * 4 + 1, (end - start) * 4)
        return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), piece), "UTF-32")

    def rebuilt(wide: Column, ordered: Column, covered: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            done = F.coalesce(F.get(covered, i - 1), F.lit(0))
            return F.when(
                span["start"] >= done,
                F.concat(between(wide, done, span["start"]), span["new"]),
            )

        rest = between(wide, F.element_at(covered, -1), F.length(text))
        return F.concat(F.array_join(F.transform(ordered, piece), ""), rest)

    def in_order(ordered: Column) -> Column:
        covered = prefix_scan(
            F.transform(ordered, lambda span: -span["minus_end"]), F.greatest
        )
        both = F.struct(
            F.encode(text, "UTF-32").alias("wide"), covered.alias("covered")
        )
        return bind_once(
            both, lambda own: rebuilt(own["wide"], ordered, own["covered"])
        )

    def sortable(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("minus_end"),
            replacement(span).alias("new"),
        )

    return F.when(
        F.size(spans) > 0,
        bind_once(F.sort_array(F.transform(spans, sortable)), in_order),
    ).otherwise(text)
