"""Audits and views of the message log itself: decoding, rejects, keys, volume and lateness.

Most of these read every message, valid or not. Grouping runs on keys with partial aggregation;
the per-partition lateness scan uses the segment scan of ``postflow.operators.sequence`` so a
topic partition is not processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.timeparts import utc_hour_start
from postflow.functions.wire import json_string_field
from postflow.operators.latest import latest_by_key
from postflow.operators.messages import decode_messages, rejected_messages
from postflow.operators.sequence import offset_block, running_max_before
from postflow.plans.common import messages
from postflow.plans.common_sql import VALID_MESSAGES_CTE, decoded_cte
from postflow.schema import MESSAGE_ORDER, WIRE_NAMES

HOUR_MICROS = 3_600_000_000
OFFSET_BLOCK = 1 << 20


def decode_all_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every message decoded into the 12 typed wire fields, with a corrupt flag."""
    decoded = decode_messages(messages(spark, tables))
    return decoded.select(
        "partition", "offset", F.col("timestamp").alias("event_time"), *WIRE_NAMES, "corrupt"
    )


def message_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Messages that fail the ingest rule, with the raw text and the first reason found."""
    rejects = rejected_messages(messages(spark, tables))
    return rejects.select("partition", "offset", F.col("timestamp").alias("event_time"), "raw", "reason")


def keyed_messages(msgs: DataFrame) -> DataFrame:
    """Messages whose value is a JSON object with a string unique_id, read as text.

    Other fields are not checked. Adds ``unique_id`` and ``value_text``.
    """
    text = msgs.withColumn("value_text", F.col("value").cast("string"))
    return text.withColumn("unique_id", json_string_field(F.col("value_text"), "unique_id")).where(
        F.col("unique_id").isNotNull()
    )


def latest_pin_versions(spark: SparkSession, tables: str) -> DataFrame:
    """The last message per unique_id over the whole topic: the version a keyed archive holds."""
    keyed = keyed_messages(messages(spark, tables)).select("unique_id", "value_text", *MESSAGE_ORDER)
    latest = latest_by_key(keyed, "unique_id", MESSAGE_ORDER, count_as="versions")
    return latest.select(
        "unique_id",
        "partition",
        "offset",
        F.col("timestamp").alias("event_time"),
        F.col("value_text").alias("value"),
        "versions",
    )


def topic_key_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Keyed messages whose key text differs from the unique_id inside their value."""
    msgs = messages(spark, tables).where(F.col("key").isNotNull())
    checked = msgs.select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key_text"),
        json_string_field(F.col("value").cast("string"), "unique_id").alias("value_unique_id"),
    )
    return checked.where(~F.col("key_text").eqNullSafe(F.col("value_unique_id")))


def with_seen_before(msgs: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``seen_before``: the largest timestamp among lower offsets of the same partition.

    Each topic partition is scanned in blocks of ``block`` offsets, in parallel.
    """
    positioned = msgs.select("topic", "partition", "offset", "timestamp", "timestampType")
    return running_max_before(
        positioned, ["topic", "partition"], ["offset"], "timestamp", "seen_before", offset_block("offset", block)
    )


def hourly_partition_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Messages per topic partition and UTC hour, the offsets they span and how many were late."""
    seen = with_seen_before(messages(spark, tables))
    late = F.col("timestamp") < F.col("seen_before")
    return seen.groupBy("topic", "partition", utc_hour_start(F.col("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.when(late, F.lit(1))).alias("late_messages"),
    )


def late_message_report(spark: SparkSession, tables: str) -> DataFrame:
    """Messages more than an hour behind the latest time their partition had already shown."""
    seen = with_seen_before(messages(spark, tables))
    lag_micros = F.unix_micros("seen_before") - F.unix_micros("timestamp")
    return seen.where(lag_micros > HOUR_MICROS).select(
        "partition",
        "offset",
        F.col("timestamp").alias("event_time"),
        "seen_before",
        F.floor(lag_micros / 1_000_000).cast("bigint").alias("lateness_seconds"),
        F.col("timestampType").alias("timestamp_type"),
    )


def duplicate_resends(spark: SparkSession, tables: str) -> DataFrame:
    """Message payloads sent two or more times, with their first copy and time span."""
    msgs = messages(spark, tables).where(F.col("value").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    grouped = msgs.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(F.struct("partition", "offset"), order).alias("_first"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        F.col("value").cast("string").alias("value"),
        "copies",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "first_seen",
        "last_seen",
    )


_DECODED_MESSAGES_CTE = "WITH " + decoded_cte(
    "pin_messages", "try(decode(value))", '"partition", "offset", "timestamp", "timestampType", "topic", "key", value'
)

DECODE_MESSAGES_SQL = (
    _DECODED_MESSAGES_CTE
    + """
SELECT "partition", "offset", "timestamp" AS event_time, category, "index", unique_id, title,
       description, poster_name, follower_count, tag_list, is_image_or_video, image_src,
       downloaded, save_location, corrupt OR value IS NULL AS corrupt
FROM decoded"""
)

MESSAGE_REJECT_POSITIONS_SQL = (
    VALID_MESSAGES_CTE
    + """
SELECT "partition", "offset", "timestamp" AS event_time, txt AS raw
FROM decoded_ok WHERE NOT ok OR ok IS NULL"""
)

_KEYED_MESSAGES_CTE = """WITH keyed AS (
  SELECT *, decode(value) AS value_text,
    CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              AND json_type(decode(value), '$.unique_id') = 'VARCHAR'
         THEN decode(value) ->> '$.unique_id' END AS unique_id
  FROM pin_messages WHERE value IS NOT NULL
)"""

LATEST_PIN_VERSIONS_SQL = (
    _KEYED_MESSAGES_CTE
    + """
SELECT unique_id, "partition", "offset", "timestamp" AS event_time, value_text AS value, versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn,
         count(*) OVER (PARTITION BY unique_id) AS versions
  FROM keyed WHERE unique_id IS NOT NULL
) WHERE rn = 1"""
)

TOPIC_KEY_MISMATCH_SQL = (
    _KEYED_MESSAGES_CTE.replace("WHERE value IS NOT NULL", "")
    + """
SELECT "partition", "offset", decode(key) AS key_text, unique_id AS value_unique_id
FROM keyed WHERE key IS NOT NULL AND decode(key) IS DISTINCT FROM unique_id"""
)

_SEEN_BEFORE_CTE = """WITH seen AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
  FROM pin_messages
)"""

HOURLY_PARTITION_VOLUME_SQL = (
    _SEEN_BEFORE_CTE
    + """
SELECT topic, "partition", date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) FILTER (WHERE "timestamp" < seen_before) AS late_messages
FROM seen GROUP BY 1, 2, 3"""
)

LATE_MESSAGE_REPORT_SQL = (
    _SEEN_BEFORE_CTE
    + """
SELECT "partition", "offset", "timestamp" AS event_time, seen_before,
       CAST(floor((epoch_us(seen_before) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lateness_seconds,
       "timestampType" AS timestamp_type
FROM seen WHERE epoch_us(seen_before) - epoch_us("timestamp") > 3600000000"""
)

DUPLICATE_RESENDS_SQL = """
SELECT decode(value) AS value, count(*) AS copies,
       arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM pin_messages WHERE value IS NOT NULL
GROUP BY value HAVING count(*) >= 2"""
