"""The pin record: wire fields, placeholder texts and the cleaned column order."""

from __future__ import annotations

from pyspark.sql import types as T

# The 12 fields of a wire record, in the order producers send them, with their coerced types.
WIRE_FIELDS: tuple[tuple[str, str], ...] = (
    ("category", "string"),
    ("index", "bigint"),
    ("unique_id", "string"),
    ("title", "string"),
    ("description", "string"),
    ("poster_name", "string"),
    ("follower_count", "string"),
    ("tag_list", "string"),
    ("is_image_or_video", "string"),
    ("image_src", "string"),
    ("downloaded", "int"),
    ("save_location", "string"),
)
WIRE_NAMES: tuple[str, ...] = tuple(name for name, _ in WIRE_FIELDS)

_SPARK_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType()}
WIRE_SCHEMA = T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in WIRE_FIELDS])

# Placeholder texts that stand for missing data, per column. A placeholder only counts on a
# whole-value, case-sensitive match in its own column.
PLACEHOLDERS: dict[str, tuple[str, ...]] = {
    "follower_count": ("User Info Error",),
    "poster_name": ("User Info Error",),
    "description": ("No description available Story format", "No description available"),
    "image_src": ("Image src error.",),
    "tag_list": ("N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",),
    "title": ("No Title Data Available",),
}
NO_TAGS = PLACEHOLDERS["tag_list"][0]
NO_POSTER = PLACEHOLDERS["poster_name"][0]

# Columns of the cleaned batch table and of the stream table's record part, in order.
CLEAN_COLUMNS: tuple[str, ...] = (
    "unique_id",
    "index_id",
    "title",
    "category",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
)

# Columns of the message log as a Kafka source delivers it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Order of messages within one unique_id: later timestamp wins, then partition, then offset.
MESSAGE_ORDER: tuple[str, ...] = ("timestamp", "partition", "offset")
