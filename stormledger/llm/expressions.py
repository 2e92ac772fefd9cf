"""Built-in expressions over arrays and spans. Spans count from 0 and exclude their end."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once; named inside a lambda, it would be computed for each element."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def indices(count: Column) -> Column:
    """0 to `count` - 1; none if the count is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Whole-number division, which stays exact where a double would round."""
    return F.call_function("div", dividend, F.lit(divisor))


def array_sum(values: Column, kind: str = "bigint") -> Column:
    return F.aggregate(values, F.lit(0).cast(kind), lambda total, value: total + value)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each integer combined with all before it. Doubling the reach avoids appending, which takes quadratic time."""

    def widen(so_far: Column, step: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            so_far,
            lambda x, i: F.when(
                i >= reach, combine(F.get(so_far, i - reach), x)
            ).otherwise(x),
        )

    return let(
        values,
        lambda xs: F.aggregate(
            indices(F.length(F.bin(F.size(xs)))), xs.cast("array<int>"), widen
        ),
    )


def match_spans(
    text: Column, pattern: str, accepts: Callable[[Column], Column]
) -> Column:
    """(`start`, `end`) in code points of those leftmost non-overlapping matches that are accepted.

    The pattern must not match the empty string. Positions are only worked out in texts that have a result.
    """

    def locate(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(found))
        ends = running(
            F.zip_with(gaps, found, lambda gap, match: F.length(gap) + match["length"]),
            lambda a, b: a + b,
        )
        spans = F.zip_with(
            found,
            ends,
            lambda match, end: F.when(
                match["accepted"], span(end - match["length"], end)
            ),
        )
        return F.when(
            F.array_contains(found["accepted"], True), F.array_compact(spans)
        ).otherwise(F.array())

    def judged(value: Column) -> Column:
        return F.struct(
            F.length(value).alias("length"), accepts(value).alias("accepted")
        )

    return let(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), judged), locate
    )


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """The maximal runs (`start`, `end`) that the spans cover, in order."""

    def runs(ordered: Column, reach: Column) -> Column:
        starts = F.filter(
            ordered["start"], lambda start, i: (i == 0) | (start > F.get(reach, i - 1))
        )
        ends = F.filter(
            reach,
            lambda end, i: F.coalesce(
                F.get(ordered, i + 1)["start"] > end, F.lit(True)
            ),
        )
        return F.zip_with(starts, ends, span)

    in_order = F.sort_array(
        F.transform(spans, lambda one: span(one["start"], one["end"]))
    )
    return let(
        in_order,
        lambda ordered: let(
            running(ordered["end"], F.greatest), lambda reach: runs(ordered, reach)
        ),
    )


def concat_replacing_spans(pieces: Column, runs: Column, filler: str) -> Column:
    """Concatenate strings, with each of the ordered, separate runs of them replaced by `filler`."""

    def gaps(all_pieces: Column, cuts: Column) -> Column:
        def gap(i: Column) -> Column:
            start = F.coalesce(F.get(cuts, i - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(cuts, i)["start"], F.size(all_pieces))
            return F.array_join(F.slice(all_pieces, start + 1, end - start), "")

        return F.array_join(F.transform(indices(F.size(cuts) + 1), gap), filler)

    return let(
        pieces, lambda all_pieces: let(runs, lambda cuts: gaps(all_pieces, cuts))
    )
