"""The message log as a source: a Kafka topic, or Parquet files with the same columns.

A source is a dict. For Kafka: ``{"format": "kafka", "options": {"kafka.bootstrap.servers": ...,
"subscribe": ...}}``. For the file-backed stand-in: ``{"format": "parquet", "path": <folder or pattern>,
"glob": <file name pattern, if not all files>}``; a streaming read of a folder picks up each new file once, which
is how a rerun with the same checkpoint reads only new messages.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from postflow.schema import TOPIC_SCHEMA
from postflow.sources.tables import table_pattern


def file_topic(tables: str, name: str = "pin_messages") -> dict:
    """A file-backed topic: the ``<name>.parquet`` dataset of a tables directory."""
    return {"format": "parquet", "path": table_pattern(tables, name)}


def _file_options(source: Mapping) -> dict:
    options = dict(source.get("options", {}))
    if source.get("glob"):
        options["pathGlobFilter"] = source["glob"]
    return options


def read_topic(spark: SparkSession, source: Mapping) -> DataFrame:
    """Bounded read of the whole topic, from the earliest to the latest offset.

    Kafka offset ranges are split into at least as many tasks as the cluster has slots
    (``minPartitions``), so decoding is not limited to one task per topic partition.
    """
    if source.get("format", "kafka") == "kafka":
        options = {
            "startingOffsets": "earliest",
            "endingOffsets": "latest",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        options.update(source.get("options", {}))
        return spark.read.format("kafka").options(**options).load()
    return (
        spark.read.format(source["format"]).schema(TOPIC_SCHEMA).options(**_file_options(source)).load(source["path"])
    )


def read_topic_stream(spark: SparkSession, source: Mapping) -> DataFrame:
    """Unbounded read of the topic from the earliest offset not yet recorded in the checkpoint.

    Kafka splits offset ranges into at least as many tasks as the cluster has slots
    (``minPartitions``).
    """
    slots = spark.sparkContext.defaultParallelism
    if source.get("format", "kafka") == "kafka":
        options = {"startingOffsets": "earliest", "failOnDataLoss": "true", "minPartitions": str(slots)}
        options.update(source.get("options", {}))
        return spark.readStream.format("kafka").options(**options).load()
    return (
        spark.readStream.format(source["format"])
        .schema(TOPIC_SCHEMA)
        .options(**_file_options(source))
        .load(source["path"])
    )
