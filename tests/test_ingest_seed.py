"""Ingest and seed-table jobs against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postflow.plans import ingest, seed
from postflow.sinks.files import run_folder
from postflow.sources.tables import read_table
from tests.conftest import assert_same_rows, duck

CASES = [
    (ingest.ingest_requests_to_topic, ingest.INGEST_REQUESTS_TO_TOPIC_SQL),
    (ingest.ingest_daily_summary, ingest.INGEST_DAILY_SUMMARY_SQL),
    (ingest.duplicate_submissions, ingest.DUPLICATE_SUBMISSIONS_SQL),
    (ingest.replay_lost_requests, ingest.REPLAY_LOST_REQUESTS_SQL),
    (seed.read_seed_table, seed.READ_SEED_TABLE_SQL),
    (seed.clean_seed_posts, seed.CLEAN_SEED_POSTS_SQL),
    (seed.parse_follower_counts, seed.PARSE_FOLLOWER_COUNTS_SQL),
    (seed.slice_seed_rows, seed.SLICE_SEED_ROWS_SQL),
    (seed.publish_seed_table, seed.PUBLISH_SEED_TABLE_SQL),
    (seed.unposted_seed_pins, seed.UNPOSTED_SEED_PINS_SQL),
    (seed.unmatched_seed_messages, seed.UNMATCHED_SEED_MESSAGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    assert_same_rows(query(spark, tables), sql, tables)


def test_rejects_and_accepted_partition_the_requests(spark, tables):
    rejects = ingest.ingest_rejects(spark, tables)
    accepted = ingest.ingest_requests_to_topic(spark, tables)
    assert rejects.where(F.col("reason").isNull() | (F.length("reason") == 0)).count() == 0
    assert_same_rows(rejects.drop("reason"), ingest.INGEST_REJECTED_IDS_SQL, tables)
    total = duck("SELECT count(*) FROM ingest_requests", tables)[0][0]
    assert rejects.count() + accepted.count() == total
    assert rejects.join(accepted, "request_id").count() == 0


def test_slice_past_the_end_is_empty(spark, small_tables):
    assert seed.slice_seed_rows(spark, small_tables, offset=10**9).count() == 0
    rows = seed.slice_seed_rows(spark, small_tables, offset=5, count=3).orderBy("position").collect()
    want = duck('SELECT "index" FROM seed_posts ORDER BY "index" LIMIT 3 OFFSET 5', small_tables)
    assert [r["index"] for r in rows] == [w[0] for w in want]
    assert [r["position"] for r in rows] == [5, 6, 7]


def test_sample_is_repeatable_and_uniform(spark, small_tables):
    first = seed.sample_seed_rows(spark, small_tables, draws=4000, seed=7)
    second = seed.sample_seed_rows(spark, small_tables, draws=4000, seed=7)
    assert first.count() == 4000
    assert first.select("draw").distinct().count() == 4000
    assert first.exceptAll(second).count() == 0
    total = duck("SELECT count(*) FROM seed_posts", small_tables)[0][0]
    # Share of draws landing in the lower half of the table, by index, stays near one half.
    half = duck(f'SELECT max("index") FROM (SELECT "index" FROM seed_posts ORDER BY "index" LIMIT {total // 2})', small_tables)[0][0]
    s = (total // 2) / total
    share = first.where(F.col("index") <= half).count() / 4000
    assert abs(share - s) <= 5 * (s * (1 - s) / 4000) ** 0.5


def test_second_replay_publishes_nothing(spark, tables):
    folder = run_folder(spark, "replay-test")
    requests, sent = read_table(spark, tables, "ingest_requests"), read_table(spark, tables, "pin_messages")
    topic = {"format": "parquet", "path": f"{folder}/topic"}
    assert ingest.run_replay(spark, requests, sent, topic, f"{folder}/lost").count() > 0
    replayed = spark.read.parquet(topic["path"]).select("value", *[F.lit(None).alias(c) for c in ("partition", "offset", "timestamp")])
    now = sent.select("value", "partition", "offset", "timestamp").unionByName(replayed)
    assert ingest.lost_requests(requests, now).count() == 0
