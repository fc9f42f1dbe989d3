"""Admission of raw posted records: validate, publish to the topic, quarantine the rest.

``accepted_requests`` and ``rejected_requests`` split decoded request bodies into accepted records (the 12 coerced wire fields) and
rejects (with the first reason found). ``run_ingest`` publishes the accepted records as ASCII
JSON messages keyed by unique_id and writes the rejects to a quarantine table, in one pass over
the decoded input.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.timeparts import utc_date
from postflow.functions.wire import decode_wire, encode_wire, route_rows
from postflow.operators.messages import valid_messages
from postflow.operators.sequence import time_bucket, with_number
from postflow.plans.common import messages
from postflow.plans.common_sql import VALID_MESSAGES_BODY, decoded_cte
from postflow.schema import WIRE_NAMES
from postflow.sinks.files import run_folder
from postflow.sinks.topic import read_published, topic_records, write_topic
from postflow.sources.tables import read_table


def decode_requests(requests: DataFrame) -> DataFrame:
    """Decode request bodies: request_id, received_at, body, the 12 fields, corrupt, problem."""
    return decode_wire(requests, "body", ["request_id", "received_at", "body"])


def accepted_requests(decoded: DataFrame) -> DataFrame:
    return route_rows(decoded, F.col("problem").isNull(), ["request_id", *WIRE_NAMES])


def rejected_requests(decoded: DataFrame) -> DataFrame:
    rejected = decoded.withColumn(
        "reason",
        F.when((F.col("body").isNotNull()) & (F.length("body") == 0), F.lit("empty body"))
        .when(F.col("body").isNull(), F.lit("null body"))
        .otherwise(F.col("problem")),
    )
    return route_rows(rejected, F.col("problem").isNotNull(), ["request_id", "body", "reason"])


def run_ingest(requests: DataFrame, topic: dict, quarantine_path: str) -> None:
    """Publish accepted requests to ``topic`` and write rejects to ``quarantine_path``.

    ``topic`` holds ``format``, ``options`` and, for file formats, ``path`` (see
    ``postflow.sinks.topic.write_topic``). The decoded input is persisted so both outputs come
    from one decoding pass; it is released afterwards.
    """
    decoded = decode_requests(requests).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = accepted_requests(decoded)
        write_topic(topic_records(accepted, headers={"request_id": F.col("request_id").cast("string")}), topic)
        rejected_requests(decoded).write.mode("overwrite").parquet(quarantine_path)
    finally:
        decoded.unpersist()


def ingest_requests_to_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Run ingest into a fresh run folder and return the accepted records as published.

    The result is read back from the published messages (decoding their JSON values), so it
    shows what consumers of the topic receive: request_id and the 12 coerced fields.
    """
    folder = run_folder(spark, "ingest")
    topic = {"format": "parquet", "path": f"{folder}/topic"}
    run_ingest(read_table(spark, tables, "ingest_requests"), topic, f"{folder}/quarantine")
    published = read_published(spark, topic, ("request_id",))
    return published.select(F.col("header_request_id").cast("bigint").alias("request_id"), *WIRE_NAMES)


def ingest_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Every request body that fails validation, with a reason (the quarantine side of ingest)."""
    return rejected_requests(decode_requests(read_table(spark, tables, "ingest_requests")))


def lost_requests(requests: DataFrame, topic_messages: DataFrame) -> DataFrame:
    """Valid requests that have no message of their own in the topic: request_id, received_at, the 12 fields.

    Every valid request should have given one message with an equal record. Where a record has more
    requests than messages, its last requests by (received_at, request_id) are the lost ones.
    """
    record = F.sha2(encode_wire(), 256).alias("_record")
    kept = ["request_id", "received_at", *WIRE_NAMES]
    accepted = route_rows(decode_requests(requests), F.col("problem").isNull(), kept).select(record, *kept).checkpoint()
    arrived = valid_messages(topic_messages).select(record).groupBy("_record").agg(F.count(F.lit(1)).alias("_arrived"))
    # A record that was posted very often is numbered hour by hour rather than in one task.
    numbered = with_number(accepted, ["_record"], ["received_at", "request_id"], "_number", time_bucket("received_at"))
    lost = F.col("_number") > F.coalesce("_arrived", F.lit(0))
    return numbered.join(arrived, "_record", "left").where(lost).select(*kept)


def run_replay(spark: SparkSession, requests: DataFrame, topic_messages: DataFrame, topic: dict, lost_path: str) -> DataFrame:
    """Publish the lost requests to ``topic`` again; returns them as recorded in ``lost_path``.

    They are recorded before they are published. A later run finds only what the topic still lacks.
    """
    lost_requests(requests, topic_messages).write.parquet(lost_path)
    lost = spark.read.parquet(lost_path)
    write_topic(topic_records(lost, headers={"request_id": F.col("request_id").cast("string")}), topic)
    return lost


def replay_lost_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Find accepted requests whose message never reached the topic, and publish them again."""
    folder = run_folder(spark, "replay")
    topic = {"format": "parquet", "path": f"{folder}/topic"}
    return run_replay(spark, read_table(spark, tables, "ingest_requests"), messages(spark, tables), topic, f"{folder}/lost")


def ingest_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day of receipt: requests, accepted, rejected, and repeats of an earlier body.

    A request is a repeat when a request with the same non-empty body came earlier by
    (received_at, request_id). A day's repeats are its non-empty bodies less those seen for the first time.
    """
    requests = read_table(spark, tables, "ingest_requests")
    filled = F.length("body") > 0
    day = utc_date(F.col("received_at")).alias("day")
    summary = decode_requests(requests).groupBy(day).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("problem").isNull(), F.lit(1))).alias("accepted"),
        F.count(F.when(filled, F.lit(1))).alias("_filled"),
    )
    first_seen = requests.where(filled).groupBy("body").agg(F.min("received_at").alias("received_at"))
    firsts = first_seen.groupBy(day).agg(F.count(F.lit(1)).alias("_firsts"))
    return summary.join(firsts, "day", "left").select(
        "day",
        "requests",
        "accepted",
        (F.col("requests") - F.col("accepted")).alias("rejected"),
        (F.col("_filled") - F.coalesce("_firsts", F.lit(0))).alias("duplicates"),
    )


def duplicate_submissions(spark: SparkSession, tables: str) -> DataFrame:
    """Request bodies posted two or more times: first request, copies and time span."""
    requests = read_table(spark, tables, "ingest_requests")
    nonempty = requests.where(F.col("body").isNotNull() & (F.length("body") > 0))
    grouped = nonempty.groupBy("body").agg(
        F.min(F.struct("received_at", "request_id")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        F.col("_first.request_id").alias("first_request_id"), "copies", "first_received", "last_received"
    )


_DECODED_REQUESTS_CTE = "WITH " + decoded_cte("ingest_requests", "body", "request_id, received_at, content_type, body")

INGEST_REQUESTS_TO_TOPIC_SQL = (
    _DECODED_REQUESTS_CTE
    + """
SELECT request_id, category, "index", unique_id, title, description, poster_name, follower_count,
       tag_list, is_image_or_video, image_src, downloaded, save_location
FROM decoded_ok WHERE ok"""
)

INGEST_REJECTED_IDS_SQL = (
    _DECODED_REQUESTS_CTE
    + """
SELECT request_id, body FROM decoded_ok WHERE ok IS NOT TRUE"""
)

INGEST_DAILY_SUMMARY_SQL = (
    _DECODED_REQUESTS_CTE
    + """, ranked AS (
  SELECT *, CASE WHEN body IS NOT NULL AND length(body) > 0
                 THEN row_number() OVER (PARTITION BY body ORDER BY received_at, request_id) END AS copy_no
  FROM decoded_ok
)
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE ok) AS accepted, count(*) FILTER (WHERE ok IS NOT TRUE) AS rejected,
       count(*) FILTER (WHERE copy_no > 1) AS duplicates
FROM ranked GROUP BY 1"""
)

DUPLICATE_SUBMISSIONS_SQL = """
SELECT arg_min(request_id, (received_at, request_id)) AS first_request_id, count(*) AS copies,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ingest_requests WHERE body IS NOT NULL AND length(body) > 0
GROUP BY body HAVING count(*) >= 2"""

_RECORD_LIST = ", ".join(f'"{n}"' for n in WIRE_NAMES)

REPLAY_LOST_REQUESTS_SQL = (
    "WITH "
    + VALID_MESSAGES_BODY
    + ", "
    + decoded_cte("ingest_requests", "body", "request_id, received_at", prefix="request_")
    + f""", arrived AS (
  SELECT {_RECORD_LIST}, count(*) AS arrived FROM valid GROUP BY ALL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {_RECORD_LIST} ORDER BY received_at, request_id) AS place
  FROM request_decoded_ok WHERE ok
)
SELECT request_id, received_at, {_RECORD_LIST}
FROM numbered LEFT JOIN arrived USING ({_RECORD_LIST}) WHERE place > coalesce(arrived, 0)"""
)
