"""Totals corrected from new messages alone, and as-of joins, against full recounts."""

from __future__ import annotations

import random
import uuid

import pytest
from pyspark.sql import functions as F

from postflow.operators.asof import as_of_join
from postflow.plans import repins
from postflow.sinks.files import run_folder
from postflow.streaming import upkeep
from tests.conftest import assert_same_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (repins.credit_repins, repins.CREDIT_REPINS_SQL),
    ],
)
def test_matches_reference_sql(spark, tables, query, sql):
    assert_same_rows(query(spark, tables), sql, tables)


def test_a_group_without_pins_disappears(spark):
    folder = run_folder(spark, "test-totals")
    schema = "unique_id string, category string, follower_count string, t long, partition int, offset bigint"
    versions = [("p", "art", "5", 10, 0, 0), ("p", "food", "1k", 20, 0, 1), ("p", "old", "9", 5, 0, 2), ("q", "food", "?", 30, 0, 3)]
    for batch_id, row in enumerate(versions):
        rows = spark.createDataFrame([row], schema).withColumn("timestamp", F.timestamp_seconds("t"))
        upkeep.apply_batch(rows, folder, batch_id)
    assert [tuple(r) for r in upkeep.read_category_totals(spark, folder).collect()] == [(1970, "food", 2, 1000)]


@pytest.mark.parametrize("stretch", [1, 7, 10_000])
def test_as_of_join_matches_brute_force(spark, stretch):
    """Ties, NULL keys, events before any state, and a key that holds half of all rows."""
    draw = random.Random(stretch)
    key = lambda: "hot" if draw.random() < 0.5 else draw.choice(["a", "b", "c", None])
    states = [(key(), draw.randrange(60), i, f"s{i}" if i % 9 else None) for i in range(200)]
    events = [(key(), draw.randrange(60) if i % 20 else None, i, uuid.UUID(int=i).hex) for i in range(300)]

    def frame(rows, names):
        return spark.createDataFrame(rows, names).withColumn("at", F.timestamp_micros("t")).drop("t")

    joined = as_of_join(
        frame(events, "k string, t long, id long, name string"),
        frame(states, "k string, t long, no long, name string"),
        "k",
        "at",
        ["at", "no"],
        stretch_micros=stretch,
    )
    got = {r.id: (r.state.no, r.state.name) if r.state else None for r in joined.collect()}
    assert len(got) == len(events) and joined.columns == ["k", "id", "name", "at", "state"]
    for k, t, i, _ in events:
        fit = [s for s in states if k is not None and t is not None and s[0] == k and s[1] <= t]
        best = max(fit, key=lambda s: s[1:3], default=None)
        assert got[i] == (best and (best[2], best[3]))
