"""The cleaning transform shared by the batch and the streaming jobs.

``clean_pins`` turns decoded wire records into the cleaned record: placeholder texts become NULL
in their own column, follower counts become numbers, ``index`` is narrowed to INT and renamed
``index_id``, and the columns are put in the fixed order of ``CLEAN_COLUMNS``. It is a single
projection with no shuffle, so it works unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.followers import parse_follower_count
from postflow.schema import CLEAN_COLUMNS, PLACEHOLDERS


def without_placeholder(column: str, texts: Iterable[str]) -> Column:
    """``column`` with each of ``texts`` (whole value, case-sensitive) replaced by NULL."""
    col = F.col(column)
    return F.when(col.isin(*texts), F.lit(None)).otherwise(col)


def null_placeholders(
    df: DataFrame,
    rules: Mapping[str, Iterable[str]] = PLACEHOLDERS,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Replace placeholder texts by NULL, each only in its own column.

    ``columns`` limits the rules applied; by default every rule whose column exists is used.
    """
    wanted = set(columns) if columns is not None else None
    present = set(df.columns)
    updates = {
        c: without_placeholder(c, texts)
        for c, texts in rules.items()
        if c in present and (wanted is None or c in wanted)
    }
    return df.withColumns(updates) if updates else df


def clean_pins(
    df: DataFrame,
    follower_mode: str = "exact",
    keep: Iterable[str] = (),
    rules: Mapping[str, Iterable[str]] = PLACEHOLDERS,
) -> DataFrame:
    """Clean decoded wire records: one output row per input row, in ``CLEAN_COLUMNS`` order.

    ``keep`` names extra input columns appended after the cleaned ones (for example
    ``partition``, ``offset``, ``event_time`` or ``poster_name``); a kept ``poster_name`` has its
    placeholder turned into NULL too.
    """
    keep = list(keep)
    cleaned = {c: without_placeholder(c, t) for c, t in rules.items() if c in set(CLEAN_COLUMNS) | set(keep)}
    follower_text = cleaned.get("follower_count", F.col("follower_count"))
    cleaned["follower_count"] = parse_follower_count(follower_text, follower_mode)
    cleaned["index_id"] = F.col("index").try_cast("int")
    cleaned["downloaded"] = F.col("downloaded").try_cast("int")
    return df.select(*[cleaned.get(c, F.col(c)).alias(c) for c in CLEAN_COLUMNS], *[cleaned.get(c, F.col(c)).alias(c) for c in keep])
