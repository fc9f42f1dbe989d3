"""Archive jobs: reading, auditing, rebuilding, draining, exporting and the daily refresh."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from postflow.plans import archive as q
from postflow.plans import topic
from postflow.sinks.files import run_folder
from postflow.sinks.objects import file_system
from postflow.sources.topic import file_topic
from tests.conftest import assert_same_rows, duck

CASES = [
    (q.read_archive_objects, q.READ_ARCHIVE_OBJECTS_SQL),
    (q.archive_integrity_check, q.ARCHIVE_INTEGRITY_CHECK_SQL),
    (q.rebuild_batch_snapshot, q.REBUILD_BATCH_SNAPSHOT_SQL),
    (q.compact_archive, q.COMPACT_ARCHIVE_SQL),
    (q.preview_pins, q.PREVIEW_PINS_SQL),
    (q.snapshot_drift, q.SNAPSHOT_DRIFT_SQL),
    (q.daily_batch_refresh, q.DAILY_BATCH_REFRESH_SQL),
]

SAFE = re.compile(r"^[A-Za-z0-9-]+$")


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    assert_same_rows(query(spark, tables), sql, tables)


def _check_keys(rows):
    keys = [r["object_key"] for r in rows]
    assert len(keys) == len(set(keys))
    for r in rows:
        key, uid = r["object_key"], r["unique_id"]
        if SAFE.match(uid):
            assert key == f"events/event-{uid}.json"
        else:
            assert key.startswith("events/") and "/" not in key[len("events/"):] and ".." not in key


def test_rebuild_rerun_leaves_table_unchanged(spark, small_tables):
    folder = run_folder(spark, "rebuild-test")
    listing = q.archive_listing(spark, small_tables)
    q.run_rebuild_snapshot(listing, f"{folder}/t", f"{folder}/quarantine")
    first = spark.read.parquet(f"{folder}/t").collect()
    q.run_rebuild_snapshot(listing, f"{folder}/t", f"{folder}/quarantine")
    second = spark.read.parquet(f"{folder}/t").collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, second), key=repr)
    quarantined = spark.read.parquet(f"{folder}/quarantine")
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert quarantined.count() + spark.read.parquet(f"{folder}/t").count() <= listing.count()


def test_backlog_replaces_objects_and_resumes(spark, tables):
    result = q.archive_topic_backlog(spark, tables).collect()
    latest = {r[0]: r for r in duck(topic.LATEST_PIN_VERSIONS_SQL, tables)}
    old = duck(
        """SELECT coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                                 AND json_type(body, '$.unique_id') = 'VARCHAR' THEN body ->> '$.unique_id' END,
                            regexp_extract(object_key, '^events/event-(.+)[.]json$', 1)) AS uid, body,
                  last_modified, object_key
           FROM archive_objects""",
        tables,
    )
    old_latest = {}
    for uid, body, modified, key in old:
        if not uid:
            continue
        if uid not in old_latest or (modified, key) > old_latest[uid][1:]:
            old_latest[uid] = (body, modified, key)
    by_id = {r["unique_id"]: r for r in result}
    assert set(by_id) == set(latest) | set(old_latest)
    for uid, row in by_id.items():
        if uid in latest:
            assert row["from_topic"]
            assert json.loads(row["body"]) == json.loads(latest[uid][4])
        else:
            assert not row["from_topic"]
            assert row["body"] == old_latest[uid][0]
    _check_keys(result)


def test_drain_rerun_reads_only_new_messages(spark, small_tables):
    folder = run_folder(spark, "drain-test")
    source = file_topic(small_tables)
    q.drain_topic_to_archive(spark, source, f"{folder}/archive", f"{folder}/cp", f"{folder}/rejects")
    versions = spark.read.parquet(f"{folder}/archive").count()
    q.drain_topic_to_archive(spark, source, f"{folder}/archive", f"{folder}/cp", f"{folder}/rejects")
    assert spark.read.parquet(f"{folder}/archive").count() == versions
    rejects = spark.read.parquet(f"{folder}/rejects")
    assert rejects.count() > 0


def test_append_archive_is_exactly_once_and_compacts_to_latest(spark, tables):
    folder = run_folder(spark, "append-test")
    source = file_topic(tables)
    q.run_append_archive(spark, source, f"{folder}/t", f"{folder}/cp", f"{folder}/rejects")
    first = q.read_append_archive(spark, f"{folder}/t")
    n = first.count()
    q.run_append_archive(spark, source, f"{folder}/t", f"{folder}/cp", f"{folder}/rejects")
    again = q.read_append_archive(spark, f"{folder}/t")
    assert again.count() == n
    assert any(d.startswith("arrival_date=") for d in os.listdir(file_system(f"{folder}/t/batch={0:012d}")[1]))
    from postflow.operators.latest import latest_by_key

    compacted = latest_by_key(again, "unique_id", ["event_time", "partition", "offset"]).select(
        "unique_id", "partition", "offset", "event_time", "value"
    )
    want = topic.LATEST_PIN_VERSIONS_SQL.replace(", versions\nFROM", "\nFROM")
    assert_same_rows(compacted, want, tables)
    total = duck("SELECT count(*) FROM pin_messages", tables)[0][0]
    assert n + spark.read.parquet(f"{folder}/rejects").count() == total


def test_export_documents_parse_back(spark, tables):
    rows = q.export_archive_json(spark, tables).collect()
    want = {r[0]: r for r in duck(q.EXPORT_ARCHIVE_KEYS_SQL, tables)}
    assert len(rows) == len(want)
    names = ["category", "index", "title", "description", "poster_name", "follower_count", "tag_list",
             "is_image_or_video", "image_src", "downloaded", "save_location"]
    for r in rows:
        doc = r["document"]
        assert doc.isascii() and "\n" in doc
        parsed = json.loads(doc)
        expected = dict(zip(names, want[r["unique_id"]][1:]))
        assert parsed["unique_id"] == r["unique_id"]
        assert {k: parsed[k] for k in names} == expected
    _check_keys(rows)


def test_export_writes_one_file_per_pin(spark, small_tables):
    from postflow.sinks.objects import write_objects

    folder = run_folder(spark, "export-test")
    docs = q.export_documents(q.messages(spark, small_tables))
    write_objects(docs, f"{folder}/objects", body="document")
    files = os.listdir(file_system(f"{folder}/objects/events")[1])
    assert len(files) == docs.count()


def test_daily_refresh_twice_changes_nothing(spark, small_tables):
    folder = run_folder(spark, "daily-test")
    q.start_daily_refresh(spark, q.archive_listing(spark, small_tables), folder)
    q.run_daily_refresh(spark, file_topic(small_tables), folder)
    first = sorted(map(tuple, q.current_batch_table(spark, folder).collect()), key=repr)
    q.run_daily_refresh(spark, file_topic(small_tables), folder)
    second = sorted(map(tuple, q.current_batch_table(spark, folder).collect()), key=repr)
    assert first == second


def test_appends_after_compaction_replace_compacted_records(spark):
    # Made-up messages: two pins with several versions; one more version of the first comes later.
    folder = run_folder(spark, "compact-test")
    source = {"format": "parquet", "path": f"{folder}/topic", "options": {}}

    def send(rows):
        values = "CAST(value AS BINARY) AS key, CAST(value AS BINARY) AS value, 'pins' AS topic, partition, offset"
        sent = spark.createDataFrame(rows, "value string, partition int, offset long, at string")
        columns = [*values.replace(", ", ",").split(","), "timestamp(at) AS timestamp", "0 AS timestampType"]
        sent.selectExpr(*columns).coalesce(1).write.mode("append").parquet(source["path"])

    def append(part):
        q.run_append_archive(spark, source, f"{folder}/{part}", f"{folder}/checkpoint", f"{folder}/{part}-rejects")

    def latest(*parts):
        rows = q.read_append_archive(spark, *[f"{folder}/{p}" for p in parts]).collect()
        return {r.unique_id: r.value for r in sorted(rows, key=lambda r: (r.event_time, r.partition, r.offset))}, len(rows)

    a, b = '{"unique_id":"a","v":%d}', '{"unique_id":"b","v":%d}'
    send([(a % 1, 0, 1, "2024-01-01"), (a % 2, 0, 2, "2024-01-02"), (b % 1, 0, 3, "2024-01-01"), (b % 1, 0, 4, "2024-01-01")])
    append("first")
    q.compact_append_archive(q.read_append_archive(spark, f"{folder}/first"), f"{folder}/compacted")
    assert latest("compacted") == ({"a": a % 2, "b": b % 1}, 2)
    send([(a % 3, 0, 5, "2024-01-03")])
    append("second")
    assert latest("compacted", "second") == ({"a": a % 3, "b": b % 1}, 3)
    both = q.read_append_archive(spark, f"{folder}/compacted", f"{folder}/second")
    q.compact_append_archive(both, f"{folder}/again")
    assert latest("again") == ({"a": a % 3, "b": b % 1}, 2)


def test_objects_without_an_id_are_rejected(spark):
    # Made-up objects: an id in the body, one in the key only, and none.
    rows = [("x", '{"unique_id":"a"}'), ("events/event-b.json", "broken"), ("events/other", "[]"), ("y", None)]
    listing = spark.createDataFrame(rows, "object_key string, body string").withColumn("last_modified", F.current_timestamp())
    assert {r.unique_id for r in q.listing_archive_rows(listing).collect()} == {"a", "b"}
    assert {r.object_key for r in q.unkeyed_objects(listing).collect()} == {"events/other", "y"}
