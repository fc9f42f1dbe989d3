"""Summaries that merge: follower quantiles, scores that fade, and fair samples.

Each job reduces a micro-batch to small parts and stores them as a version folder. Parts of any split of
the topic, merged in any order, give the same answer as the whole, so restarts, repeated batches and late
messages change nothing, and no state is kept between batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.followers import parse_follower_count
from postflow.functions.timeparts import MICROS_PER_DAY, utc_date
from postflow.streaming.jobs import poster_or_null, run_parts, valid_stream

#: Accuracy of the quantile sketches: ranks are off by under half a percent.
SKETCH_SIZE = 800
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def run_follower_sketches(spark: SparkSession, source: dict, table_path: str, checkpoint: str) -> None:
    """Keep a sketch of the follower counts of all valid messages per category and UTC day."""

    def sketched(batch: DataFrame) -> DataFrame:
        sent = valid_stream(batch).select("category", utc_date(F.col("timestamp")).alias("day"), parse_follower_count(F.col("follower_count")).alias("followers"))
        return sent.groupBy("category", "day").agg(F.kll_sketch_agg_bigint("followers", SKETCH_SIZE).alias("sketch"), F.count("followers").alias("counted"))

    run_parts(spark, source, sketched, table_path, checkpoint)


def daily_sketches(spark: SparkSession, table_path: str) -> DataFrame:
    """One sketch per category and day, merged over all versions; written elsewhere, it is the compacted table."""
    parts = spark.read.parquet(table_path).groupBy("category", "day")
    return parts.agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"), F.sum("counted").alias("counted"))


def _with_quantiles(merged: DataFrame, *keys: str) -> DataFrame:
    """Replace ``sketch`` by its quantiles, where anything was counted."""
    found = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.where(F.col("counted") > 0).select(*keys, "counted", *found)


def follower_quantiles(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Follower quantiles per category over the days ``first`` to ``last``, from the daily sketches alone."""
    chosen = daily.where(F.col("day").between(first, last)).groupBy("category")
    return _with_quantiles(chosen.agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"), F.sum("counted").alias("counted")), "category")


def rolling_follower_quantiles(daily: DataFrame, days: int = 30) -> DataFrame:
    """Follower quantiles per category for every day, over that day and the ``days`` - 1 before it."""
    spans = daily.groupBy("category").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    # One row per category: few enough for one window.
    spans = spans.withColumn("_end", F.max("_last").over(Window.partitionBy()))
    wanted = spans.select("category", F.explode(F.sequence("_first", F.least(F.date_add("_last", days - 1), "_end"))).alias("day"))
    filled = wanted.join(daily, ["category", "day"], "left").withColumn("_number", F.unix_date("day"))
    recent = Window.partitionBy("category").orderBy("_number").rangeBetween(1 - days, Window.currentRow)
    merged = filled.select(
        "category",
        "day",
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).over(recent).alias("sketch"),
        F.sum("counted").over(recent).alias("counted"),
    )
    return _with_quantiles(merged, "category", "day")


def run_fading_scores(spark: SparkSession, source: dict, table_path: str, checkpoint: str, half_life_days: float = 7) -> None:
    """Keep, per poster, sums of message weights that halve every ``half_life_days``.

    Weights are relative to the start of the half-life period they fall in, so that they never run out of
    range and sums of one period just add up. Unknown posters are kept as NULL: their messages move time on, too.
    """
    half_life = int(half_life_days * MICROS_PER_DAY)

    def weighed(batch: DataFrame) -> DataFrame:
        periods = F.unix_micros("timestamp") / F.lit(half_life)
        sent = valid_stream(batch).select(poster_or_null().alias("poster_name"), "timestamp", periods.alias("_at"), F.floor(periods).alias("period"))
        return sent.groupBy("poster_name", "period").agg(F.sum(F.pow(F.lit(2.0), F.col("_at") - F.col("period"))).alias("weight"), F.max("timestamp").alias("last_seen"))

    run_parts(spark, source, weighed, table_path, checkpoint)


def fading_scores(parts: DataFrame, half_life_days: float = 7, now: dt.datetime | None = None) -> DataFrame:
    """Score and last message of every poster at ``now``, by default the time of the latest message."""
    latest = F.lit(now) if now else F.lit(parts.agg(F.max("last_seen")).first()[0])
    ago = F.unix_micros(latest) / F.lit(int(half_life_days * MICROS_PER_DAY)) - F.col("period")
    known = parts.where(F.col("poster_name").isNotNull()).groupBy("poster_name")
    return known.agg(F.sum(F.col("weight") * F.pow(F.lit(0.5), ago)).alias("score"), F.max("last_seen").alias("last_seen"))


def smallest_draws(pins: DataFrame, size: int, seed: int) -> DataFrame:
    """``size`` distinct pins per category: those with the smallest hash, which is the same in every part."""
    drawn = pins.select("category", "unique_id").distinct().withColumn("_draw", F.xxhash64(F.lit(seed), "category", "unique_id"))
    place = F.row_number().over(Window.partitionBy("category").orderBy("_draw", "unique_id"))
    return drawn.withColumn("_place", place).where(F.col("_place") <= size).select("category", "unique_id")


def run_pin_samples(spark: SparkSession, source: dict, table_path: str, checkpoint: str, size: int = 200, seed: int = 100) -> None:
    """Keep a fair sample of ``size`` pins per category; how often a pin is sent makes no difference."""
    run_parts(spark, source, lambda batch: smallest_draws(valid_stream(batch), size, seed), table_path, checkpoint)
