"""Totals over the latest pins, corrected from new messages alone.

A pin counts once, by its newest valid version. When a newer one arrives, the old contribution has to go
wherever it was counted. So the job keeps two tables of versions, one folder per micro-batch: what each pin
currently adds, and the changes of the totals. A micro-batch looks up its own pins in what earlier ones
wrote, and adds the difference. One that is delivered again finds the same earlier state and writes the same
folders. An older version that arrives late loses against the stored one and changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.followers import parse_follower_count
from postflow.functions.timeparts import utc_year
from postflow.operators.latest import latest_by_key
from postflow.schema import MESSAGE_ORDER
from postflow.sinks.keyed import read_earlier, write_version
from postflow.sources.topic import read_topic_stream
from postflow.streaming.jobs import valid_stream
from postflow.streaming.runner import run_batches

STATE = "unique_id string, period int, category string, followers bigint, timestamp timestamp, partition int, offset bigint"
TOTALS = "period int, category string, pins bigint, counted bigint, followers bigint"


def contributions(valid: DataFrame) -> DataFrame:
    """What the newest version of each pin among ``valid`` messages adds to the totals."""
    measured = valid.select(
        "unique_id",
        utc_year(F.col("timestamp")).alias("period"),
        "category",
        parse_follower_count(F.col("follower_count")).alias("followers"),
        *MESSAGE_ORDER,
    )
    return latest_by_key(measured, "unique_id", MESSAGE_ORDER)


def replaced(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``fresh`` that are newer than the ``stored`` ones of their pins, with the old row as ``old``."""
    columns = [c for c in stored.columns if c != "unique_id"]
    # Only the pins of this micro-batch are looked up; older versions of them are dropped before the join.
    own = stored.join(fresh.select("unique_id"), "unique_id", "left_semi")
    known = latest_by_key(own, "unique_id", MESSAGE_ORDER).select("unique_id", F.struct(*columns).alias("old"))
    order = lambda side: F.struct(*[F.col(f"{side}{c}") for c in MESSAGE_ORDER])
    return fresh.join(known, "unique_id", "left").where(F.col("old").isNull() | (order("") > order("old.")))


def total_changes(changed: DataFrame) -> DataFrame:
    """How the totals change: new rows count once, the rows they replace are taken back."""
    row = lambda sign, side: F.struct(
        F.lit(sign).alias("sign"), *[F.col(f"{side}{c}").alias(c) for c in ("period", "category", "followers")]
    )
    both = changed.select(F.explode(F.array_compact(F.array(row(1, ""), F.when(F.col("old").isNotNull(), row(-1, "old."))))).alias("r")).select("r.*")
    return both.groupBy("period", "category").agg(
        F.sum("sign").alias("pins"),
        F.sum(F.when(F.col("followers").isNotNull(), F.col("sign")).otherwise(0)).alias("counted"),
        F.sum(F.coalesce(F.col("sign") * F.col("followers"), F.lit(0))).alias("followers"),
    )


def run_category_totals(spark: SparkSession, source: dict, folder: str, checkpoint: str) -> None:
    """Bring the yearly category totals in ``folder`` up to date with all new messages of the topic."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(valid_stream(batch), folder, batch_id)

    run_batches(read_topic_stream(spark, source), checkpoint, handle)


def apply_batch(valid: DataFrame, folder: str, batch_id: int) -> None:
    """Correct the totals by one micro-batch of valid messages; repeating it changes nothing."""
    stored = read_earlier(valid.sparkSession, f"{folder}/pins", STATE, batch_id)
    changed = replaced(contributions(valid), stored).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_version(total_changes(changed), f"{folder}/totals", f"{batch_id:012d}")
        write_version(changed.drop("old"), f"{folder}/pins", f"{batch_id:012d}")
    finally:
        changed.unpersist()


def summed_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("period", "category").agg(*[F.sum(c).alias(c) for c in ("pins", "counted", "followers")])


def read_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Pins and followers per year and category; groups that lost all their pins have no row."""
    totals = summed_changes(read_earlier(spark, f"{folder}/totals", TOTALS))
    return totals.where(F.col("pins") > 0).select("period", "category", "pins", F.when(F.col("counted") > 0, F.col("followers")).alias("followers"))


def compact_category_totals(spark: SparkSession, folder: str, target: str, last_batch: int) -> None:
    """Write the state after micro-batch ``last_batch`` as that batch's only version in ``target``.

    The job then goes on in ``target`` with the same checkpoint, and looks pins up in one version instead of many.
    """
    pins = latest_by_key(read_earlier(spark, f"{folder}/pins", STATE, last_batch + 1), "unique_id", MESSAGE_ORDER)
    write_version(pins, f"{target}/pins", f"{last_batch:012d}")
    write_version(summed_changes(read_earlier(spark, f"{folder}/totals", TOTALS, last_batch + 1)), f"{target}/totals", f"{last_batch:012d}")
