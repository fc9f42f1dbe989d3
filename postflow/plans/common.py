"""Inputs shared by the named queries: the message log and the base pins derived from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postflow.operators.messages import latest_valid_pins, valid_messages
from postflow.schema import WIRE_NAMES
from postflow.sources.tables import read_table


def messages(spark: SparkSession, tables: str) -> DataFrame:
    """The message log (``pin_messages``): one row per topic message."""
    return read_table(spark, tables, "pin_messages")


def valid(spark: SparkSession, tables: str) -> DataFrame:
    """Every message that passes the ingest rule, resends included."""
    return valid_messages(messages(spark, tables))


def base_pins(spark: SparkSession, tables: str, columns: Sequence[str] = WIRE_NAMES) -> DataFrame:
    """Latest valid version of every pin, with ``event_time`` and parsed ``followers``."""
    return latest_valid_pins(messages(spark, tables), columns)
