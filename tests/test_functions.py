"""Unit cases for the column functions, cleaning, sources and sinks."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postflow.functions.followers import parse_follower_count
from postflow.functions.keys import object_key
from postflow.functions.wire import decode_wire, encode_wire
from postflow.operators.cleaning import clean_pins, null_placeholders
from postflow.schema import WIRE_FIELDS, WIRE_NAMES, WIRE_SCHEMA
from postflow.sinks.objects import file_system
from postflow.sinks.relational import CASSANDRA, overwrite_options
from postflow.sources.jdbc import quoted, range_read_options

FOLLOWER_CASES = [
    ("25k", 25000, 25000),
    ("2M", 2000000, 2000000),
    ("512", None, 512),
    ("0", None, 0),
    ("1.5k", 1, 1500),
    ("2.25M", 2, 2250000),
    ("3000M", None, 3000000000),
    ("999999999999M", None, 999999999999000000),
    ("9999999999999M", None, None),
    ("5K", None, None),
    ("k", 0, None),
    (".5k", 0, None),
    ("1kk", 1000000, None),
    ("-5k", -5000, None),
    (" 5k", 5000, None),
    ("5k ", None, None),
    ("1,2k", None, None),
    ("", None, None),
    ("User Info Error", None, None),
    (None, None, None),
]


def test_follower_counts_both_ways(spark):
    df = spark.createDataFrame([(c[0],) for c in FOLLOWER_CASES], "raw string")
    got = df.select(
        "raw", parse_follower_count(F.col("raw"), "legacy").alias("legacy"), parse_follower_count(F.col("raw")).alias("exact")
    ).collect()
    assert [(r["raw"], r["legacy"], r["exact"]) for r in got] == FOLLOWER_CASES


def test_unknown_follower_mode_is_refused():
    with pytest.raises(ValueError):
        parse_follower_count(F.col("x"), "fuzzy")


def test_placeholders_only_in_their_own_column(spark):
    df = spark.createDataFrame(
        [("No description available yet", "User Info Error", "Image src error", "no title data available"),
         ("", "x", "Image src error.", "No Title Data Available"),
         ("No description available Story format", "y", "ok", "t")],
        "description string, title string, image_src string, tag_list string",
    )
    rows = null_placeholders(df).collect()
    assert rows[0]["description"] == "No description available yet"
    assert rows[0]["title"] == "User Info Error"
    assert rows[0]["image_src"] == "Image src error"
    assert rows[0]["tag_list"] == "no title data available"
    assert rows[1]["description"] == "" and rows[1]["image_src"] is None
    assert rows[2]["description"] is None


# A made-up wire record used as the base of the validation cases.
SAMPLE = {
    "category": "travel", "index": 7, "unique_id": "pin-00000007", "title": "Coastal walks",
    "description": "No description available", "poster_name": "user_3", "follower_count": "25k",
    "tag_list": "travel,coast", "is_image_or_video": "image", "image_src": "https://img.example.com/7.jpg",
    "downloaded": 1, "save_location": "/data/travel",
}


def _variant(**changes):
    record = dict(SAMPLE)
    for k, v in changes.items():
        if v is _DROP:
            record.pop(k)
        else:
            record[k] = v
    return json.dumps(record)


_DROP = object()

VALIDATION_CASES = [
    (_variant(client_version="2"), True, {}),
    (_variant(index="7"), True, {"index": 7}),
    (_variant(index="+7"), True, {"index": 7}),
    (_variant(follower_count=512), True, {"follower_count": "512"}),
    (_variant(downloaded=2), True, {"downloaded": 2}),
    (_variant(downloaded="1"), True, {"downloaded": 1}),
    (_variant(title=_DROP), False, {}),
    (_variant(title=None), False, {}),
    (_variant(index="seven"), False, {}),
    (_variant(index=5.7), False, {}),
    (_variant(index=True), False, {}),
    (_variant(index=2**63), False, {}),
    (_variant(downloaded=2**31), False, {}),
    (_variant(tag_list=["a"]), False, {}),
    (_variant(title={"x": 1}), False, {}),
    (_variant()[:40], False, {}),
    ("", False, {}),
    (None, False, {}),
    ("[1, 2]", False, {}),
    ("heartbeat", False, {}),
]


def test_validation_rule(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(VALIDATION_CASES)], "i int, t string")
    rows = {r["i"]: r for r in decode_wire(df, "t", ["i"]).collect()}
    for i, (text, ok, expect) in enumerate(VALIDATION_CASES):
        row = rows[i]
        assert (row["problem"] is None) == ok, (text, row["problem"])
        for k, v in expect.items():
            assert row[k] == v
        if not ok:
            assert row["problem"]


def test_non_ascii_round_trip(spark):
    # Made-up record with accented, CJK and emoji text.
    record = dict(SAMPLE, title="Café 北京 🌲", description="naïve")
    df = spark.createDataFrame([tuple(record[n] for n in WIRE_NAMES)], WIRE_SCHEMA)
    text = df.select(encode_wire().alias("t")).first()["t"]
    assert text.isascii()
    back = decode_wire(spark.createDataFrame([(text,)], "t string"), "t").first()
    assert back["title"] == "Café 北京 🌲" and back["problem"] is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=30), min_size=1, max_size=5))
def test_decode_undoes_encode(spark, titles):
    rows = [tuple(dict(SAMPLE, title=t)[n] for n in WIRE_NAMES) for t in titles]
    df = spark.createDataFrame(rows, WIRE_SCHEMA)
    encoded = df.select(encode_wire().alias("t"))
    decoded = decode_wire(encoded, "t").select(*WIRE_NAMES)
    assert sorted(map(tuple, decoded.collect()), key=repr) == sorted(rows, key=repr)


def test_object_keys_are_safe_and_distinct(spark):
    ids = ["abc-123", "a/b", "../x", "a b", "a%2Fb", "x-a_b", "a_b", "a.b", "ü"]
    keys = {
        r["u"]: r["k"] for r in spark.createDataFrame([(i,) for i in ids], "u string").select(
            F.col("u"), object_key(F.col("u")).alias("k")
        ).collect()
    }
    assert keys["abc-123"] == "events/event-abc-123.json"
    assert len(set(keys.values())) == len(ids)
    for k in keys.values():
        rest = k[len("events/"):]
        assert k.startswith("events/") and "/" not in rest and ".." not in rest


def test_cleaning_is_idempotent_on_text(spark, small_tables):
    from postflow.plans.seed import seed_table

    once = clean_pins(seed_table(spark, small_tables))
    text_cols = ["title", "description", "tag_list", "image_src"]
    again = null_placeholders(once.select("unique_id", *text_cols))
    assert once.select("unique_id", *text_cols).exceptAll(again).count() == 0


def test_jdbc_and_overwrite_options():
    opts = range_read_options("jdbc:postgresql://db/pins", "seed_posts", "index", 0, 11000, 8, {"user": "u"})
    assert opts["partitionColumn"] == "index" and opts["numPartitions"] == "8" and opts["user"] == "u"
    assert overwrite_options(CASSANDRA, {"keyspace": "k", "table": "t"})["confirm.truncate"] == "true"
    assert overwrite_options("jdbc", {})["truncate"] == "true"


def test_reserved_column_names_are_quoted(spark):
    assert quoted(spark, "jdbc:mysql://db/pins", "index") == "`index`"
    assert quoted(spark, "jdbc:postgresql://db/pins", "index") == '"index"'


def test_object_stores_are_reached_by_their_uri():
    store, path = file_system("s3a://bucket/pins?region=us-east-1")
    assert store.type_name == "s3" and path == "bucket/pins"
    assert file_system("file:/tmp/pins")[1] == file_system("/tmp/pins")[1] == "/tmp/pins"


def test_json_objects_read_back(spark, small_tables):
    from postflow.plans.archive import export_documents
    from postflow.plans.common import messages
    from postflow.sinks.files import run_folder
    from postflow.sinks.objects import write_objects
    from postflow.sources.tables import read_json_objects

    folder = run_folder(spark, "objects-test")
    docs = export_documents(messages(spark, small_tables)).checkpoint()
    write_objects(docs, f"{folder}/objects", body="document")
    back = read_json_objects(spark, f"{folder}/objects", WIRE_SCHEMA)
    want = decode_wire(docs, "document").select(*WIRE_NAMES)
    assert back.select(*WIRE_NAMES).exceptAll(want).count() == 0
    assert back.count() == docs.count()


def test_only_one_whole_json_object_is_decoded(spark):
    from postflow.functions.wire import decode_wire, json_string_field

    # Made-up bodies: one valid record, then the same with text before, behind or around it.
    fields = {name: "x" for name, kind in WIRE_FIELDS if kind == "string"}
    good = json.dumps({**fields, "index": 7, "downloaded": "+1"})
    bodies = {
        good: True,
        f" {good}\n": True,
        good + " garbage": False,
        good + good: False,
        good + "," + good: False,
        good + "}": False,
        good + ',"a":1': False,
        f"[{good}]": False,
        good[:-1]: False,
        good.replace('"+1"', '"7\\n"'): False,
    }
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    rows = decode_wire(df, "body", ["body"]).collect()
    assert {r.body: r.problem is None for r in rows} == bodies
    objects = {r.body: r.id for r in df.select("body", json_string_field(df.body, "unique_id").alias("id")).collect()}
    assert {b for b, i in objects.items() if i == "x"} == {b for b, ok in bodies.items() if ok or "7\\n" in b}


def test_numbers_in_text_fields_keep_their_spelling(spark):
    from postflow.functions.wire import decode_wire

    fields = {name: "x" for name, kind in WIRE_FIELDS if kind == "string"} | {"index": 1, "downloaded": 0}
    for written in ("1.50", "1e3", "12", "-0.10", "123456789012345678901234567890123456789012"):
        body = json.dumps({**fields, "title": "@"}).replace('"@"', written)
        assert decode_wire(spark.createDataFrame([(body,)], "body string"), "body").first().title == written


def test_follower_counts_take_nothing_behind_them(spark):
    from postflow.functions.followers import parse_exact

    df = spark.createDataFrame([("25k\n",), ("25k",)], "t string")
    assert [r[0] for r in df.select(parse_exact(df.t)).collect()] == [None, 25000]


def test_numbers_are_read_from_the_record_itself(spark):
    from postflow.plans.archive import pretty_object

    fields = {n: '"x"' for n in WIRE_NAMES} | {"index": "1", "downloaded": "0", "title": "2.50", "follower_count": "1e3"}
    text = '{"extra":{"title":1.5,"follower_count":7.0},' + ",".join(f'"{n}":{v}' for n, v in fields.items()) + "}"
    row = decode_wire(spark.createDataFrame([(text,)], "t string"), "t").first()
    assert (row.title, row.follower_count, row.problem) == ("2.50", "1e3", None)

    digits = "123456789012345678901234567890123456789012"
    rows = spark.createDataFrame([(f'{{"a": {digits}}}',), ('{"a": 12345678901234567890.5}',)], "t string")
    big, small = [r[0] for r in rows.select(pretty_object(rows.t)).collect()]
    assert json.loads(big) == {"a": int(digits)}
    assert "12345678901234567890.5" in small and "\n" in small
