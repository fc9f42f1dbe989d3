"""Alerts and mergeable summaries of the message stream."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from postflow.sinks.files import run_folder
from postflow.streaming import summaries


def test_quantiles_of_any_range_of_days(spark):
    folder = run_folder(spark, "test-sketches")
    rows = spark.range(20_000).select(F.lit("art").alias("category"), F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 10).cast("int")).alias("day"), "id")
    for part in range(3):
        own = rows.where(F.pmod("id", F.lit(3)) == part).groupBy("category", "day")
        own.agg(F.kll_sketch_agg_bigint("id", summaries.SKETCH_SIZE).alias("sketch"), F.count("id").alias("counted")).write.parquet(f"{folder}/batch={part}")
    found = summaries.follower_quantiles(summaries.daily_sketches(spark, folder), dt.date(2024, 1, 3), dt.date(2024, 1, 6)).first()
    assert found.counted == 8000
    assert abs(found.p50 - 10_000) < 200 and abs(found.p99 - 19_800) < 200


def test_scores_of_parts_add_up(spark):
    seen = lambda *rows: spark.createDataFrame(rows, "poster_name string, period long, weight double, last_seen timestamp")
    day = lambda n: dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)
    one, two = seen(("a", 1, 1.5, day(9)), ("b", 0, 1.0, day(0))), seen(("a", 2, 1.0, day(14)), (None, 3, 1.0, day(21)))
    whole = {r.poster_name: (r.score, r.last_seen) for r in summaries.fading_scores(one.unionAll(two)).collect()}
    assert whole["a"][0] == pytest.approx(1.5 / 4 + 1 / 2) and whole["b"][0] == pytest.approx(1 / 8)
    apart = [r.score for part in (one, two) for r in summaries.fading_scores(part, now=day(21)).collect() if r.poster_name == "a"]
    assert sum(apart) == pytest.approx(whole["a"][0])
