"""Message-log operators: decode, validate and reduce topic messages.

Topic messages carry a binary ``value`` holding one wire record as JSON. These operators decode
it once per message (see ``postflow.functions.wire``), split valid records from rejects, and
reduce the log to the latest valid version of every pin -- the "base pins" most analytics run on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.followers import parse_follower_count
from postflow.functions.wire import decode_wire, route_rows
from postflow.operators.latest import latest_by_key
from postflow.schema import MESSAGE_ORDER, WIRE_NAMES

POSITION = ("partition", "offset", "timestamp")


def decode_messages(messages: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """Decode every message: ``keep`` columns, the 12 typed wire fields, ``corrupt``, ``problem``.

    ``value`` is read as UTF-8 text. ``problem`` is NULL exactly for records that pass the ingest
    rule; ``corrupt`` marks a NULL value or text that is not one JSON object.
    """
    text = messages.select(*keep, F.col("value").cast("string").alias("_value_text"))
    return decode_wire(text, "_value_text", keep)


def valid_messages(messages: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """Messages that pass the ingest rule, with their coerced wire fields (extras dropped)."""
    decoded = decode_messages(messages, keep)
    return route_rows(decoded, F.col("problem").isNull(), [*keep, *WIRE_NAMES])


def rejected_messages(messages: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """Messages that fail the ingest rule: ``keep`` columns, ``raw`` text and ``reason``."""
    text = messages.select(*keep, F.col("value").cast("string").alias("raw"))
    decoded = decode_wire(text, "raw", [*keep, "raw"]).withColumnRenamed("problem", "reason")
    return route_rows(decoded, F.col("reason").isNotNull(), [*keep, "raw", "reason"])


def latest_valid_pins(
    messages: DataFrame,
    columns: Sequence[str] = WIRE_NAMES,
    follower_mode: str = "exact",
    count_as: str | None = None,
) -> DataFrame:
    """Base pins: per unique_id, the valid message with greatest (timestamp, partition, offset).

    Returns ``unique_id``, the requested wire ``columns``, ``event_time``, ``partition`` and
    ``offset``; when ``follower_count`` is requested a parsed ``followers`` (BIGINT) is added.
    Only the requested columns travel through the shuffle.
    """
    wanted = [c for c in columns if c != "unique_id"]
    valid = valid_messages(messages).select("unique_id", *wanted, *MESSAGE_ORDER)
    latest = latest_by_key(valid, "unique_id", MESSAGE_ORDER, count_as=count_as)
    out = latest.withColumn("event_time", F.col("timestamp")).drop("timestamp")
    if "follower_count" in wanted:
        out = out.withColumn("followers", parse_follower_count(F.col("follower_count"), follower_mode))
    return out
