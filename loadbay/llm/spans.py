"""Text spans as arrays of structs. Offsets are 0-based code point positions, and the end is exclusive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.operators.nested import let

SPAN_SCHEMA = "struct<kind: string, start: int, end: int, score: double>"

_SCAN_BLOCK = 256


def regexp_spans(text: Column, pattern: str) -> Column:
    """Return the `start`, `end` and `value` of the leftmost non-overlapping matches of `pattern`.

    The pattern must not match the empty string. Spark only reports the position of one match, so offsets are computed
    from the cumulative lengths of the matches and the gaps between them.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            matches,
            let(offset_deltas, _running_totals),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def _running_totals(numbers: Column) -> Column:
    """Compute prefix sums within and across blocks. Each append copies the array, so a single scan is quadratic."""

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_sums = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        bases = F.slice(scan(block_sums, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                bases,
                lambda block, base: F.slice(scan(block, base), 2, _SCAN_BLOCK),
            )
        )

    block_starts = F.sequence(F.lit(1), F.size(numbers), F.lit(_SCAN_BLOCK))
    return let(
        F.transform(block_starts, lambda start: F.slice(numbers, start, _SCAN_BLOCK)),
        scan_blocks,
    )


def summarise_spans(spans: Column, rule_kinds: Sequence[str]) -> list[Column]:
    """Build columns that summarise findings without exposing the matched text.

    Returns a count per rule-based kind, a digest of the rule-based spans, and all spans serialised as a string.
    """

    def filter_kinds(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def serialise(subset: Column) -> Column:
        return F.array_join(
            F.transform(
                subset, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = [
        F.size(filter_kinds(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in rule_kinds
    ]
    return [
        *counts,
        F.sha2(serialise(filter_kinds(*rule_kinds)), 256).alias("base_sha256"),
        serialise(spans).alias("spans"),
    ]
