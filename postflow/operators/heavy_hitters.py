"""Heavy hitters in bounded memory: Misra-Gries summaries, then exact counts of the candidates.

Each task folds its values into a Misra-Gries summary of at most ``counters`` entries: every Arrow
batch is counted with pandas, added to the summary, and when the summary grows past ``counters``
the (counters+1)-th largest count is subtracted from all entries and non-positive ones dropped.
A task's summary undercounts any value by at most (values seen by the task) / (counters + 1), so
the summed summaries undercount by at most N / (counters + 1) overall, where N is the number of
values.

A value whose true count reaches ``support * N`` therefore has a summed count of at least
``(support - 1 / (counters + 1)) * N``; only values above that bar become candidates, and there
are at most ``1 / (support - 1 / (counters + 1))`` of them. Their exact counts come from a second
pass that joins the values with the (small, size-bounded) candidate list. Memory per task is
``counters`` entries plus one batch, whatever the data size.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fold(batches: Iterator[pd.DataFrame], column: str, counters: int) -> Iterator[pd.DataFrame]:
    summary = pd.Series(dtype="int64")
    for batch in batches:
        counts = batch[column].dropna().value_counts()
        summary = summary.add(counts, fill_value=0).astype("int64")
        if len(summary) > counters:
            cut = summary.nlargest(counters + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    yield pd.DataFrame({column: summary.index.astype(str), "_summary": summary.values.astype("int64")})


def heavy_hitters(values: DataFrame, column: str, support: float, counters: int = 1000) -> DataFrame:
    """Values of ``column`` occurring at least ``support`` times the number of non-null values,
    with their exact counts (``count``)."""
    if support <= 1.0 / (counters + 1):
        raise ValueError("support must exceed 1 / (counters + 1)")
    # The per-batch fold travels with the plan (pickled by value): executors need only pandas.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    present = values.select(column).where(F.col(column).isNotNull())
    total = present.agg(F.count(F.lit(1))).scalar()
    summaries = present.mapInPandas(
        lambda batches: _fold(batches, column, counters), schema=f"`{column}` string, _summary bigint"
    )
    bar = F.lit(support - 1.0 / (counters + 1)) * total
    candidates = (
        summaries.groupBy(column)
        .agg(F.sum("_summary").alias("_summed"))
        .where(F.col("_summed") >= bar)
        .select(column)
    )
    # The candidate list holds at most 1 / (support - 1 / (counters + 1)) rows, so broadcasting it
    # is safe at any input size.
    counted = present.join(F.broadcast(candidates), column).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    return counted.where(F.col("count") >= F.lit(support) * total)
