"""Ranges of a key that hold similar numbers of rows.

An index of ranges says how many rows lie in each range and before it. It lets readers split a table
evenly, however unevenly its keys are spread, and find rows by position without sorting or reading the rest.
Building it reads only the key column.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_range(df: DataFrame, column: str, cuts: list, alias: str = "range_id") -> DataFrame:
    """Add the number of ``cuts`` at or below the numeric ``column``, found by binary search; rows with NULL are left out."""
    known = df.where(F.col(column).isNotNull())
    if not cuts:
        return known.withColumn(alias, F.lit(0))
    splits = [float("-inf"), *sorted({float(c) for c in cuts}), float("inf")]
    named = known.withColumn("_value", F.col(column).cast("double"))
    found = Bucketizer(splits=splits, inputCol="_value", outputCol="_range").transform(named)
    return found.withColumn(alias, F.col("_range").cast("int")).drop("_value", "_range")


def even_cuts(df: DataFrame, column: str, ranges: int) -> list:
    """Values that cut ``column`` into at most ``ranges`` ranges of about equal row counts."""
    shares = [i / ranges for i in range(1, ranges)]
    if not shares:
        return []
    return df.agg(F.percentile_approx(column, shares, 100 * ranges)).first()[0] or []


def key_ranges(df: DataFrame, column: str, ranges: int = 64) -> DataFrame:
    """An index of at most ``ranges`` ranges of the unique numeric ``column``.

    Columns: ``range_id`` from 0 by ascending key, ``lower`` and ``upper`` (the smallest and largest key in it),
    ``row_count``, and ``first_position``, the number of rows before it. No range is empty, and none holds much more
    than an even share. An empty table has none; rows with a NULL key are in none.
    """
    keys = df.select(column)
    found = with_range(keys, column, even_cuts(keys, column, ranges)).groupBy("range_id")
    counted = found.agg(F.min(column).alias("lower"), F.max(column).alias("upper"), F.count(F.lit(1)).alias("row_count"))
    # One row per range.
    order = Window.orderBy("lower")
    return counted.select(
        (F.row_number().over(order) - 1).cast("int").alias("range_id"),
        "lower",
        "upper",
        "row_count",
        F.coalesce(F.sum("row_count").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("bigint").alias("first_position"),
    )


def rows_at(df: DataFrame, column: str, ranges: DataFrame, offset: int, count: int = 1, alias: str = "position") -> DataFrame:
    """Rows at positions ``offset`` to ``offset + count - 1`` by ``column``, with their position as ``alias``.

    ``ranges`` is the index of ``df`` that ``key_ranges`` makes. Only the ranges that hold these rows are read;
    positions past the end give no rows.
    """
    held = ranges.where((F.col("first_position") < offset + count) & (F.col("first_position") + F.col("row_count") > offset))
    ends = held.agg(F.min("lower").alias("low"), F.max("upper").alias("high"), F.min("first_position").alias("before")).first()
    if ends["low"] is None:
        return df.select(F.lit(0).cast("bigint").alias(alias), *df.columns).limit(0)
    first = offset - ends["before"]
    wanted = df.where(F.col(column).between(ends["low"], ends["high"])).orderBy(column).offset(first).limit(count)
    place = F.row_number().over(Window.orderBy(column)) - 1 + offset
    return wanted.select(place.cast("bigint").alias(alias), *df.columns)


def range_conditions(ranges: DataFrame, column: str) -> list[str]:
    """SQL conditions on ``column`` that cut a table at the ranges' lower ends; every row meets exactly one.

    The first and last are open, so rows that were added since the index was built are read as well.
    """
    cuts = [row.lower for row in ranges.where("range_id > 0").orderBy("range_id").select("lower").collect()]
    if not cuts:
        return ["1 = 1"]
    between = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *between, f"{column} >= {cuts[-1]}"]
