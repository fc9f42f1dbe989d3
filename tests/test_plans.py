"""Physical plan shapes: where shuffles and Python evaluation may appear."""

from __future__ import annotations

from postflow.operators.cleaning import clean_pins
from postflow.operators.latest import latest_by_key
from postflow.operators.messages import valid_messages
from postflow.plans.seed import seed_table
from postflow.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_shuffle_and_no_python(spark, small_tables):
    text = plan_text(clean_pins(seed_table(spark, small_tables)))
    assert "Exchange" not in text
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_latest_by_key_shuffles_once_after_a_partial_aggregate(spark, small_tables):
    msgs = read_table(spark, small_tables, "pin_messages")
    valid = valid_messages(msgs).where("true")
    latest = latest_by_key(valid.select("unique_id", "title", "timestamp", "partition", "offset"), "unique_id", ["timestamp", "partition", "offset"])
    text = plan_text(latest)
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_max_by" in text


def test_scan_reads_only_needed_columns(spark, small_tables):
    from postflow.plans.categories import top_categories_by_year

    text = plan_text(top_categories_by_year(spark, small_tables))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint,timestamp:timestamp>" in text


def test_hot_key_results_match_brute_force(spark):
    from pyspark.sql import functions as F

    from postflow.operators.sequence import time_bucket, with_number, with_previous

    # Made-up rows: key "hot" holds a third of them, spread over many hours.
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{i % 97}"
        rows.append((key, i * 997 % 5000, i))
    df = spark.createDataFrame(rows, "key string, t long, id long").withColumn(
        "ts", F.timestamp_micros(F.col("t") * F.lit(600_000_000))
    )
    latest = {r["key"]: r["id"] for r in latest_by_key(df, "key", ["ts", "id"], ["id"]).collect()}
    want = {}
    for key, t, i in rows:
        if key not in want or (t, i) > want[key]:
            want[key] = (t, i)
    assert latest == {k: v[1] for k, v in want.items()}

    prev = {r["id"]: r["prev_id"] for r in with_previous(df, ["key"], ["ts", "id"], ["id"], time_bucket("ts")).collect()}
    ordered = {}
    for key, t, i in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        ordered.setdefault(key, []).append(i)
    expected = {}
    for ids in ordered.values():
        for a, b in zip([None, *ids], ids):
            expected[b] = a
    assert prev == expected

    numbers = {r["id"]: r["n"] for r in with_number(df, ["key"], ["ts", "id"], "n", time_bucket("ts")).collect()}
    assert numbers == {i: n for ids in ordered.values() for n, i in enumerate(ids, 1)}
