"""Ordered scans within a key that stay parallel when one key holds a large share of the rows.

A window ``partitionBy(key).orderBy(order)`` sends every row of a key to one task. For a hot key
(one pin that holds a tenth of all messages, one topic partition holding a third of the log) that
task gets unbounded work. The operators here cut each key into *segments* -- a caller-supplied
expression that never decreases along the order, such as a block of offsets or a time bucket --
scan every (key, segment) with an ordinary window, and repair the segment boundaries from a small
table with one row per (key, segment). The segment is a pure function of the row, so every branch
of the plan agrees on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SEGMENT = "_segment"


def offset_block(offset: str, block: int = 1 << 20) -> Column:
    """Segments of ``block`` consecutive offsets."""
    return F.floor(F.col(offset) / F.lit(block)).cast("bigint")


def time_bucket(ts: str, micros: int = 3_600_000_000) -> Column:
    """Segments of fixed-length time buckets (default one hour)."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(micros)).cast("bigint")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    segment: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each of ``columns``: the value on the previous row of the same key.

    Rows are ordered by ``order`` within ``keys``; ``order`` must make that order total, and
    ``segment`` must never decrease along it. The first row of a key gets NULLs.
    """
    seg = df.withColumn(_SEGMENT, segment)
    in_segment = Window.partitionBy(*keys, _SEGMENT).orderBy(*order)
    scanned = seg.select(
        "*",
        *[F.lag(c).over(in_segment).alias(prefix + c) for c in columns],
        (F.row_number().over(in_segment) == 1).alias("_first_in_segment"),
    )
    # Per (key, segment): the last row, and the last row of the nearest earlier segment.
    last = seg.groupBy(*keys, _SEGMENT).agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_last"))
    before = Window.partitionBy(*keys).orderBy(_SEGMENT)
    carry = last.select(*keys, _SEGMENT, F.lag("_last").over(before).alias("_carry"))
    joined = scanned.join(carry, [*keys, _SEGMENT], "left")
    filled = [
        F.when(F.col("_first_in_segment"), F.col(f"_carry.{c}")).otherwise(F.col(prefix + c)).alias(prefix + c)
        for c in columns
    ]
    return joined.select(*df.columns, *filled)


def running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    alias: str,
    segment: Column,
) -> DataFrame:
    """Add ``alias``: the largest ``value`` over rows of the same key strictly earlier in
    ``order`` (NULL for the first).

    With one numeric order column, rows tied on it do not see each other (a range frame); with
    several order columns the order must be total and earlier rows are counted (a row frame).
    Within a segment a window gives the maximum so far; the maximum over earlier segments comes
    from a prefix maximum over the per-segment maxima.
    """
    seg = df.withColumn(_SEGMENT, segment)
    by_segment = Window.partitionBy(*keys, _SEGMENT)
    if len(order) == 1:
        in_segment = by_segment.orderBy(order[0]).rangeBetween(Window.unboundedPreceding, -1)
    else:
        in_segment = by_segment.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = seg.withColumn("_so_far", F.max(value).over(in_segment))
    seg_max = seg.groupBy(*keys, _SEGMENT).agg(F.max(value).alias("_seg_max"))
    earlier = Window.partitionBy(*keys).orderBy(_SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    prefix = seg_max.select(*keys, _SEGMENT, F.max("_seg_max").over(earlier).alias("_before"))
    joined = scanned.join(prefix, [*keys, _SEGMENT], "left")
    return joined.select(*df.columns, F.greatest("_so_far", "_before").alias(alias))


def with_number(df: DataFrame, keys: Sequence[str], order: Sequence[str], alias: str, segment: Column) -> DataFrame:
    """Add ``alias``: the 1-based place of each row among the rows of its key, ordered by ``order``.

    ``order`` must make the order total within ``keys``, and ``segment`` must never decrease along it.
    """
    seg = df.withColumn(_SEGMENT, segment)
    scanned = seg.withColumn("_place", F.row_number().over(Window.partitionBy(*keys, _SEGMENT).orderBy(*order)))
    earlier = Window.partitionBy(*keys).orderBy(_SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    counts = seg.groupBy(*keys, _SEGMENT).agg(F.count(F.lit(1)).alias("_rows"))
    before = counts.select(*keys, _SEGMENT, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return scanned.join(before, [*keys, _SEGMENT]).select(*df.columns, (F.col("_before") + F.col("_place")).alias(alias))
