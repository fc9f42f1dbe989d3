"""Row positions and sampling with replacement.

Positions are dense ranks of a unique ordering column, computed without sending all rows to one
task: the input is range-partitioned on the ordering column and checkpointed (so every later use
sees the same ranges), each range numbers its own rows, and a prefix sum over the per-range counts
(one row per range) shifts them into global positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its lower 33 bits


def with_position(df: DataFrame, order: str, alias: str = "position", parts: int | None = None) -> DataFrame:
    """Add ``alias``: the 0-based position of each row when ordered by the unique column ``order``."""
    n = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, F.col(order).asc_nulls_first())
        .sortWithinPartitions(F.col(order).asc_nulls_first())
        .checkpoint()
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    local = F.col("_row_id") - F.shiftleft(F.col("_range").cast("bigint"), _ROW_BITS)
    return ranged.join(starts, "_range").select(
        (F.col("_start") + local).cast("bigint").alias(alias), *df.columns
    )


def sample_with_replacement(
    df: DataFrame, order: str, draws: int | None = None, seed: int = 100, alias: str = "draw"
) -> DataFrame:
    """Exactly ``draws`` rows drawn uniformly with replacement, repeatable from ``seed``.

    Draw ``d`` picks position ``xxhash64(seed, d) mod N`` of the rows ordered by ``order``
    (``N`` rows in total; default ``draws`` is ``N``). The draws are generated with
    ``spark.range`` and joined to the positioned rows, so neither side passes through the driver.
    """
    total = df.count()
    n = total if draws is None else draws
    positioned = with_position(df, order, "_pos")
    picks = df.sparkSession.range(n).select(
        F.col("id").alias(alias),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(max(total, 1))).alias("_pos"),
    )
    if total == 0:
        picks = picks.limit(0)
    return picks.join(positioned, "_pos").select(alias, *df.columns)
