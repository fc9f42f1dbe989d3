"""Reading a relational table (the seed table of pins) in parallel ranges of a numeric column.

Spark's JDBC source splits ``[lower, upper]`` of ``column`` into ``partitions`` ranges and reads
each with its own connection and query, so the table is scanned in parallel. The bounds only
decide how rows are split: rows outside them are still read (by the first and last ranges), so the
number of ranges never changes the result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from postflow.operators.ranges import key_ranges, range_conditions


def range_read_options(
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """JDBC options for a parallel range read of ``table``."""
    options = {
        "url": url,
        "dbtable": table,
        "partitionColumn": column,
        "lowerBound": str(lower),
        "upperBound": str(upper),
        "numPartitions": str(max(1, partitions)),
        "fetchsize": str(fetch_size),
    }
    options.update(properties or {})
    return options


def quoted(spark: SparkSession, url: str, column: str) -> str:
    """``column`` quoted as the database behind ``url`` wants it; ``index`` is a reserved word in some."""
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(column)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    column: str = "index",
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``column``.

    Without bounds, one small query reads ``min`` and ``max`` of the column first.
    """
    if lower is None or upper is None:
        name = quoted(spark, url, column)
        bounds = (
            spark.read.format("jdbc")
            .options(url=url, query=f"SELECT min({name}) AS lo, max({name}) AS hi FROM {table}", **dict(properties or {}))
            .load()
            .first()
        )
        lower = lower if lower is not None else (bounds["lo"] or 0)
        upper = upper if upper is not None else (bounds["hi"] or 0)
    options = range_read_options(url, table, column, lower, upper, partitions, properties)
    return spark.read.format("jdbc").options(**options).load()


def read_jdbc_evenly(
    spark: SparkSession,
    url: str,
    table: str,
    column: str = "index",
    ranges: int = 64,
    index: DataFrame | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ranges of ``column`` that hold similar numbers of rows, one query each.

    Ranges of equal width leave most of the work to a few tasks when keys are spread unevenly. ``index`` is a stored
    result of ``key_ranges``; without one, the key column is read first.
    """
    if index is None:
        index = key_ranges(read_jdbc_table(spark, url, table, column, partitions=ranges, properties=properties), column, ranges)
    conditions = range_conditions(index, quoted(spark, url, column))
    return spark.read.jdbc(url, table, predicates=conditions, properties=dict(properties or {}))
