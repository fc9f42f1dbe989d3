"""Reading the input tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a tables directory, which may be
any Hadoop URI (local, HDFS, S3A). Reading Parquet keeps filters and column pruning pushed down to
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def table_pattern(tables: str, name: str) -> str:
    """A pattern that only the path of table ``name`` matches.

    A stream reads the table through it whether the table is one file or a folder of files; it takes a
    plain path for folders only.
    """
    return f"{tables.rstrip('/')}/{name}.{{parquet}}"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read table ``name`` from the tables directory ``tables``."""
    return spark.read.parquet(table_path(tables, name))


def read_json_objects(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a folder of JSON object files, one (possibly indented) record per file.

    With ``schema`` (a StructType or DDL string) no inference pass is made; records that cannot
    be parsed keep their text in ``_corrupt_record``.
    """
    reader = spark.read.option("multiLine", "true").option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema).option("mode", "PERMISSIVE")
    return reader.json(path)
