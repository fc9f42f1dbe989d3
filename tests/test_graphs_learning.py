"""Clusters, influence, classifier, recommender and ad-hoc SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from postflow.operators.components import connected_components, link_components
from postflow.plans import adhoc, learning
from postflow.plans.common import base_pins
from postflow.schema import PLACEHOLDERS
from tests.conftest import data_dir, duck

ALL_PLACEHOLDERS = {p for own in PLACEHOLDERS.values() for p in own}


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    return {x: find(x) for x in parent}


def test_components_of_a_chain(spark):
    # A chain a-b-c-d-e through keys k1..k4 and a separate pair x-y; z has no keys.
    edges = spark.createDataFrame(
        [("e", "k4"), ("d", "k4"), ("d", "k3"), ("c", "k3"), ("c", "k2"), ("b", "k2"), ("b", "k1"), ("a", "k1"),
         ("x", "k9"), ("y", "k9")],
        "item string, key string",
    )
    items = spark.createDataFrame([("z",)], "item string")
    got = {r["item"]: r["component"] for r in connected_components(edges, items=items).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x", "z": "z"}


def test_long_chain_is_one_component(spark):
    order = random.Random(5).sample(range(1000), 1000)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {(r.node, r.component) for r in link_components(links).collect()} == {(i, 0) for i in range(1000)}


def test_classifier_holdout_accuracy(spark, small_tables):
    from postflow.plans.common import base_pins

    rows = learning.training_rows(base_pins(spark, small_tables, ["category", "title", "description", "tag_list"]))
    train, held = rows.randomSplit([0.8, 0.2], seed=11)
    model = learning.fit_category_model(train)
    scored = learning.label_pins(model, held).join(held.select("unique_id", "category"), "unique_id")
    total = scored.count()
    correct = scored.where(F.col("predicted_category") == F.col("category")).count()
    assert total > 0 and correct / total >= 0.7


def test_classifier_labels_every_pin(spark, tables):
    labelled = learning.category_classifier(spark, tables)
    from postflow.plans.common import base_pins

    base = base_pins(spark, tables, ["category"])
    assert labelled.count() == base.count()
    seen = {r[0] for r in base.select("category").distinct().collect()}
    for r in labelled.collect():
        assert r["predicted_category"] in seen
        assert 0.0 <= r["confidence"] <= 1.0


def test_recommendations_are_the_nearest_profiles(spark):
    """At least 95% of the true ten nearest are found, and every score is the cosine."""
    features = learning.poster_features(base_pins(spark, os.path.join(data_dir(), "sf0.01"), ["poster_name", "category", "tag_list"])).checkpoint()
    profiles = {}
    for r in features.collect():
        profiles.setdefault(r.poster_name, {})[r.feature] = r.weight
    norm = {n: math.sqrt(sum(w * w for w in p.values())) for n, p in profiles.items()}
    cosine = lambda a, b: sum(w * profiles[b].get(f, 0) for f, w in profiles[a].items()) / norm[a] / norm[b]
    found = {}
    for r in learning.recommend_posters(features).collect():
        assert r.poster_name != r.recommended_poster
        assert abs(r.score - cosine(r.poster_name, r.recommended_poster)) < 1e-9
        found.setdefault(r.poster_name, []).append(r.recommended_poster)
    hits = 0
    for name in profiles:
        scores = {o: cosine(name, o) for o in profiles if o != name}
        tenth = sorted(scores.values())[-10]
        assert len(set(found[name])) == 10
        hits += sum(scores[o] >= tenth - 1e-9 for o in found[name])
    assert hits >= 0.95 * 10 * len(profiles)


def test_profiles_meet_their_neighbourhood_in_one_group(spark):
    """Every profile is dealt once or twice per order, never once per pair."""
    profiles = spark.range(500).select(F.hex("id").alias("profile"), F.xxhash64("id").alias("signature"))
    dealt = learning.neighbourhoods(profiles, orders=4, near=10).collect()
    assert len(dealt) <= 1.5 * 4 * 500 + 4
    members = {}
    for r in dealt:
        members.setdefault(r.group, set()).add(r.block)
    blocks = {r.block for r in dealt}
    assert all(members[b // 4] >= {b - 1, b, b + 1} & blocks for b in blocks)


def test_products_of_sparse_rows():
    rng = np.random.default_rng(5)
    full = rng.random((90, 300)) * (rng.random((90, 300)) < np.linspace(0.01, 0.6, 300))
    features, weights = np.concatenate([np.flatnonzero(r) for r in full]), np.concatenate([r[r > 0] for r in full])
    product, shared = learning._products(features, weights, (full > 0).sum(axis=1))
    others = ~np.eye(90, dtype=bool)
    assert np.allclose(product[others], (full @ full.T)[others], atol=1e-12)
    assert (shared == (full > 0).astype(int) @ (full > 0).T.astype(int))[others].all()


def test_equal_profiles_recommend_each_other_first(spark):
    # Made-up posters: 40 with one and the same profile, one alone with another.
    rows = [(f"p{i:02d}", "c:art", 1.0) for i in range(40)] + [("solo", "c:food", 2.0)]
    recs = learning.recommend_posters(spark.createDataFrame(rows, "poster_name string, feature string, weight double")).collect()
    of = lambda name: [r.recommended_poster for r in sorted(recs, key=lambda r: r.recommendation_rank) if r.poster_name == name]
    assert of("p03") == [f"p{i:02d}" for i in range(11) if i != 3]
    assert of("solo") == []


def test_categories_with_few_tags_are_filled_up(spark):
    # Made-up pins: "art" has one tag of its own, "new" was never seen.
    tagged = spark.createDataFrame([("art", ["ink"]), ("food", ["a", "b", "b", "c"]), ("food", ["a", "b"])], "category string, tags array<string>")
    pins = spark.createDataFrame([("1", "art"), ("2", "new"), ("3", None)], "unique_id string, category string")
    got = {}
    for r in learning.suggest_tags(learning.learn_tags(tagged, top=3), pins).orderBy("suggestion_rank").collect():
        got.setdefault(r.unique_id, []).append(r.tag)
    assert got == {"1": ["ink", "a", "b"], "2": ["a", "b", "c"], "3": ["a", "b", "c"]}


def test_forecast_beats_repeating_the_last_week(spark, small_tables):
    daily = learning.daily_posts(spark, small_tables).checkpoint()
    counts = {(r.category, r.day): r.posts for r in daily.collect()}
    last = max(d for _, d in counts) - dt.timedelta(28)
    forecast = learning.forecast_volume(daily.where(F.col("day") <= F.lit(last))).collect()
    assert len(forecast) == 28 * len({c for c, d in counts if d <= last})
    ours = naive = 0.0
    for r in forecast:
        step = (r.day - last).days
        truth = counts.get((r.category, r.day), 0)
        week_before = last + dt.timedelta((step - 1) % 7 - 6)
        ours += (r.expected_posts - truth) ** 2
        naive += (counts.get((r.category, week_before), 0) - truth) ** 2
    assert ours <= naive


def test_forecast_of_a_short_history(spark):
    # Made-up counts: three days of history; Wednesday is the last.
    days = [("art", dt.date(2024, 1, 1), 3), ("art", dt.date(2024, 1, 3), 6), ("food", dt.date(2024, 1, 1), 3)]
    forecast = learning.forecast_volume(spark.createDataFrame(days, "category string, day date, posts long")).collect()
    of = {(r.category, r.day.day): r.expected_posts for r in forecast if r.day.month == 1 and r.day.day <= 10}
    assert of["art", 4] == 3.0 and of["food", 4] == 1.0  # no Thursday yet: the mean
    assert of["art", 8] == 3.0 and of["art", 9] == 1.5 and of["art", 10] == 4.5
    assert of["food", 8] == 2.0


def test_adhoc_sql_runs_over_all_views(spark, small_tables):
    out = adhoc.adhoc_sql(spark, small_tables)
    assert out.count() > 0
    total = duck(
        """SELECT count(*) FROM (SELECT DISTINCT ON (1) 1 FROM archive_objects)""", small_tables
    )
    assert total
    count = adhoc.adhoc_sql(spark, small_tables, "SELECT count(*) AS n FROM batch_pins").first()["n"]
    from postflow.plans.archive import REBUILD_BATCH_SNAPSHOT_SQL

    assert count == len(duck(REBUILD_BATCH_SNAPSHOT_SQL, small_tables))
