"""Word spans, represented as arrays of zero-based, half-open [start, end) intervals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<start int, end int>>"


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent intervals, given independently sorted arrays of their starts and ends.

    A gap occurs exactly where starts[n + 1] > ends[n], since no interval covers the positions between them.
    """
    merged_starts = F.filter(
        starts,
        lambda start, index: F.coalesce(start > F.get(ends, index - 1), F.lit(True)),
    )
    merged_ends = F.filter(
        ends, lambda end, index: F.coalesce(F.get(starts, index + 1) > end, F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def count_covered_words(spans: Column | str) -> Column:
    """Count the words covered by the spans, which must not overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
