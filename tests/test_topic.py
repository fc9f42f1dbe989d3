"""Message-log audits against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postflow.plans import topic as q
from tests.conftest import assert_same_rows

CASES = [
    (q.decode_all_messages, q.DECODE_MESSAGES_SQL),
    (q.latest_pin_versions, q.LATEST_PIN_VERSIONS_SQL),
    (q.topic_key_mismatch, q.TOPIC_KEY_MISMATCH_SQL),
    (q.hourly_partition_volume, q.HOURLY_PARTITION_VOLUME_SQL),
    (q.late_message_report, q.LATE_MESSAGE_REPORT_SQL),
    (q.duplicate_resends, q.DUPLICATE_RESENDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    assert_same_rows(query(spark, tables), sql, tables)


def test_rejects_cover_the_invalid_messages(spark, tables):
    rejects = q.message_rejects(spark, tables)
    assert rejects.where(F.col("reason").isNull() | (F.length("reason") == 0)).count() == 0
    assert_same_rows(rejects.drop("reason"), q.MESSAGE_REJECT_POSITIONS_SQL, tables)


def test_latest_versions_is_idempotent(spark, small_tables):
    latest = q.latest_pin_versions(spark, small_tables)
    again = latest.select(
        F.col("value").cast("binary").alias("value"), "partition", "offset", F.col("event_time").alias("timestamp")
    )
    from postflow.operators.latest import latest_by_key

    keyed = q.keyed_messages(again)
    twice = latest_by_key(keyed.select("unique_id", "value_text", "timestamp", "partition", "offset"), "unique_id", ["timestamp", "partition", "offset"])
    assert twice.count() == latest.count()
    assert twice.select("unique_id", "offset").exceptAll(latest.select("unique_id", "offset")).count() == 0


def test_segmented_running_max_matches_one_window(spark, small_tables):
    from pyspark.sql import Window

    msgs = q.messages(spark, small_tables)
    mine = q.with_seen_before(msgs, block=37)
    whole = Window.partitionBy("topic", "partition").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    plain = msgs.select("topic", "partition", "offset", F.max("timestamp").over(whole).alias("want"))
    diff = mine.join(plain, ["topic", "partition", "offset"]).where(~F.col("seen_before").eqNullSafe(F.col("want")))
    assert mine.count() == msgs.count()
    assert diff.count() == 0
