"""Writing cleaned rows to table stores: replacing a batch table, appending stream micro-batches.

``overwrite_table`` replaces a whole table through any Spark data source (Cassandra, JDBC,
Parquet). ``append_jdbc`` appends rows with batched inserts from every task.
``jdbc_batch_writer`` makes a function that appends micro-batches and, when one is delivered again
after a failure, adds only the rows that the table still lacks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CASSANDRA = "org.apache.spark.sql.cassandra"


def overwrite_options(fmt: str, options: Mapping[str, str]) -> dict[str, str]:
    """Options for replacing a table; Cassandra needs an explicit truncate confirmation."""
    out = dict(options)
    if fmt == CASSANDRA:
        out.setdefault("confirm.truncate", "true")
    if fmt == "jdbc":
        out.setdefault("truncate", "true")
    return out


def overwrite_table(df: DataFrame, fmt: str, options: Mapping[str, str], path: str | None = None) -> None:
    """Replace the content of a table with ``df``."""
    writer = df.write.format(fmt).options(**overwrite_options(fmt, options)).mode("overwrite")
    writer.save(path) if path else writer.save()


def append_options(url: str, table: str, properties: Mapping[str, str] | None, batch_size: int) -> dict[str, str]:
    options = {"url": url, "dbtable": table, "batchsize": str(batch_size)}
    options.update(properties or {})
    return options


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 5_000,
    max_connections: int | None = None,
) -> None:
    """Append ``df`` to a relational table; ``max_connections`` caps concurrent writers."""
    rows = df.repartition(max_connections) if max_connections else df
    rows.write.format("jdbc").options(**append_options(url, table, properties, batch_size)).mode("append").save()


def missing_rows(batch: DataFrame, present: DataFrame) -> DataFrame:
    """The rows of ``batch`` whose (partition, offset) is not in ``present``."""
    return batch.join(present, ["partition", "offset"], "left_anti").select(batch.columns)


def jdbc_batch_writer(
    url: str, table: str, properties: Mapping[str, str] | None = None, batch_column: str = "batch_id"
) -> Callable[[DataFrame, int], None]:
    """A function (rows, batch id) that appends a micro-batch to ``table``, without rows it already holds.

    The table must exist and have, beside the columns of the rows, ``batch_column`` (a big integer).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reader = spark.read.format("jdbc").options(url=url, dbtable=table, **dict(properties or {}))
        written = reader.load().where(F.col(batch_column) == batch_id).select("partition", "offset")
        # Fixed before the first insert, so that a repeated task does not see rows of this attempt.
        rows = missing_rows(batch, written.checkpoint())
        append_jdbc(rows.withColumn(batch_column, F.lit(batch_id).cast("bigint")), url, table, properties)

    return write
