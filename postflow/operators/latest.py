"""Latest-by-key: keep one row per key, the greatest by an explicit order.

This is what a keyed archive or a compacted topic holds: a later write for a key replaces the
earlier one. It is planned as one aggregation with ``max_by``, which is combined on the map side
before the shuffle, so a key that holds a large share of all rows is reduced to one row per map
task instead of being sorted in a single task (as a ``row_number`` window would be).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    ``order`` must identify rows within a key, so the result is deterministic. ``columns`` are the
    carried columns (default: all others). ``count_as`` adds the number of rows per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    carried = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    payload = list(dict.fromkeys([*carried, *[c for c in order if c not in keys]]))
    aggs = [F.max_by(F.struct(*payload), F.struct(*order)).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in carried], *([count_as] if count_as else []))
