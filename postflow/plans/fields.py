"""What the raw archive really holds: every field of every object, whether or not the record schema knows it.

Producers add fields, change types and misspell names. Reading the archive with a fixed schema would lose
those. Here objects are read as a folder of JSON files, one record per file, and cut into their top-level
fields, each with its exact JSON text.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SPACE = re.compile(r"[ \t\n\r]*")
_INTEGER = re.compile(r"-?[0-9]+")
_KINDS = {'"': "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean", "n": "null"}
READABLE = "object_key string, last_modified timestamp, fields map<string, string>"


def _refuse(constant: str):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(parse_constant=_refuse)


def object_fields(text: str) -> dict[str, str] | None:
    """The top-level fields of a JSON object with their JSON text; NULL for any other text. Of repeated names, the last counts."""

    def after(at: int, mark: str) -> int:
        at = _SPACE.match(text, at).end()
        if text[at : at + 1] != mark:
            raise ValueError(mark)
        return _SPACE.match(text, at + 1).end()

    fields: dict[str, str] = {}
    try:
        at = after(0, "{")
        while text[at : at + 1] != "}" or fields:
            name, at = _DECODER.raw_decode(text, at)
            if not isinstance(name, str):
                return None
            start = after(at, ":")
            _, end = _DECODER.raw_decode(text, start)
            fields.pop(name, None)
            fields[name] = text[start:end]
            at = _SPACE.match(text, end).end()
            if text[at : at + 1] == "}":
                break
            at = after(at, ",")
        return fields if after(at, "}") == len(text) else None
    except (ValueError, RecursionError):
        return None


def read_object_texts(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of objects, one file each: ``file`` (its name) and ``body``."""
    files = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return files.select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("body"))


def readable_objects(objects: DataFrame) -> DataFrame:
    """Objects (object_key, last_modified, body) that hold one JSON object, as a map from field to JSON text.

    A map takes in whatever fields there are, and names that differ only in case stay apart.
    """

    def cut(batches):
        for batch in batches:
            rows = [(key, at, object_fields(body)) for key, at, body in zip(*(column.to_pylist() for column in batch.columns)) if body is not None]
            keys, times, fields = zip(*[r for r in rows if r[2] is not None]) if any(r[2] is not None for r in rows) else ((), (), ())
            clean = [[(name.encode("utf-8", "replace").decode(), value) for name, value in own.items()] for own in fields]
            kinds = [pa.string(), batch.schema.field(1).type, pa.map_(pa.string(), pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip((keys, times, clean), kinds)], names=["object_key", "last_modified", "fields"])

    return objects.select("object_key", "last_modified", "body").mapInArrow(cut, READABLE)


def field_types(readable: DataFrame) -> DataFrame:
    """Every field and JSON type found: in how many objects, and the times of the first and last of them."""
    value = F.col("value")
    first = F.substring(value, 1, 1)
    kind = F.when(value.rlike(rf"^{_INTEGER.pattern}\z"), "integer")
    for mark, name in _KINDS.items():
        kind = kind.when(first == mark, name)
    each = readable.select("last_modified", F.explode("fields").alias("field", "value")).select("last_modified", "field", kind.otherwise("number").alias("json_type"))
    return each.groupBy("field", "json_type").agg(
        F.count(F.lit(1)).alias("objects"), F.min("last_modified").alias("first_written"), F.max("last_modified").alias("last_written")
    )


def catalog_fields(spark: SparkSession, folder: str, listing: DataFrame, table_path: str) -> DataFrame:
    """Write all readable objects of ``folder`` as one table at ``table_path``; return its fields and types.

    ``listing`` gives the ``object_key`` and ``last_modified`` of every ``file``.
    """
    readable_objects(read_object_texts(spark, folder).join(listing, "file")).write.parquet(table_path)
    return field_types(spark.read.parquet(table_path))
