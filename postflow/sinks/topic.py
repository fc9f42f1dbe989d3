"""Publishing records to the message log, and reading back what was published.

A target is a dict: ``{"format": "kafka", "options": {"kafka.bootstrap.servers": ..., "topic":
...}}`` for a real broker, or ``{"format": "parquet", "path": ...}`` for a file-backed stand-in
that stores the same columns (``key``, ``value``, ``headers``). Records are keyed by unique_id, so
all versions of a pin land in one topic partition and log compaction keeps the latest.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.wire import decode_wire, encode_wire
from postflow.schema import WIRE_NAMES


def topic_records(
    records: DataFrame,
    key: str = "unique_id",
    fields: tuple[str, ...] = WIRE_NAMES,
    headers: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Kafka-shaped rows: ``key`` (UTF-8 bytes), ``value`` (ASCII JSON bytes) and ``headers``."""
    header_items = [
        F.struct(F.lit(name).alias("key"), value.cast("binary").alias("value"))
        for name, value in (headers or {}).items()
    ]
    cols = [
        F.col(key).cast("binary").alias("key"),
        encode_wire(*fields).cast("binary").alias("value"),
    ]
    if header_items:
        cols.append(F.array(*header_items).alias("headers"))
    return records.select(*cols)


def write_topic(records: DataFrame, target: Mapping) -> None:
    """Publish Kafka-shaped rows to ``target`` (see the module docstring)."""
    fmt = target.get("format", "kafka")
    writer = records.write.format(fmt).options(**dict(target.get("options", {})))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(target["path"])


def read_published(spark: SparkSession, target: Mapping, header_names: tuple[str, ...] = ()) -> DataFrame:
    """Decode published messages: the 12 wire fields plus a ``header_<name>`` text column for
    each of ``header_names``."""
    fmt = target.get("format", "kafka")
    if fmt == "kafka":
        options = {"startingOffsets": "earliest", "endingOffsets": "latest", "includeHeaders": "true"}
        options.update(target.get("options", {}))
        raw = spark.read.format("kafka").options(**options).load()
    else:
        raw = spark.read.format(fmt).load(target["path"])
    names = list(header_names)
    if names:
        raw = raw.withColumn("_headers", F.map_from_entries("headers"))
    text = raw.select(
        F.col("value").cast("string").alias("_value_text"),
        *[F.col("_headers")[n].cast("string").alias(f"header_{n}") for n in names],
    )
    keep = [f"header_{n}" for n in names]
    return decode_wire(text, "_value_text", keep).drop("corrupt", "problem")
