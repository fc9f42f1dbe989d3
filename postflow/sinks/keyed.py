"""Keyed tables kept as append-only versions, read as the latest version per key.

Object stores and Parquet have no in-place update, so an upsert by key is written as a new
version folder (``batch=<id>``) holding the changed keys, and readers take the latest version of
each key. Writing a batch id again overwrites only that batch's folder, so a replayed micro-batch
leaves the table unchanged. ``compact_versions`` rewrites the current rows as one version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.latest import latest_by_key


def write_version(rows: DataFrame, path: str, batch: str) -> None:
    """Write ``rows`` as version ``batch`` of the keyed table at ``path`` (repeatable)."""
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch}")


def read_earlier(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all numbered versions at ``path``, or of those below ``before``; none if there is no version yet.

    A micro-batch that is repeated sees what it saw the first time, without its own earlier attempt.
    """
    try:
        rows = spark.read.schema(f"{schema}, batch bigint").parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")


def read_current(
    spark: SparkSession, path: str, key: str, order: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """The latest version of every key, by ``order``; ``columns`` are the carried columns."""
    versions = spark.read.parquet(path)
    carried = list(columns) if columns is not None else [c for c in versions.columns if c != "batch"]
    return latest_by_key(versions.select(key, *carried, *[o for o in order if o not in carried]), key, order, carried)


def compact_versions(spark: SparkSession, path: str, target: str, key: str, order: Sequence[str]) -> None:
    """Write the current rows of the keyed table at ``path`` as the first version of a new one at ``target``.

    The job that writes to ``path`` can then go on with ``target``, from the same checkpoint.
    """
    write_version(read_current(spark, path, key, order), target, "compacted")
