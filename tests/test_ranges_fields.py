"""Indexes of key ranges, and the fields found in a folder of JSON objects."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from postflow.operators.ranges import key_ranges, range_conditions, rows_at
from postflow.plans import fields, seed
from postflow.sinks.files import run_folder
from postflow.sinks.objects import write_objects
from tests.conftest import assert_same_rows


def check_ranges(rows, keys: list[int], most: int) -> None:
    rows = sorted(tuple(r) for r in rows)
    assert [r[0] for r in rows] == list(range(len(rows))) and len(rows) <= most
    at = 0
    for _, lower, upper, count, first in rows:
        own = keys[at : at + count]
        assert (first, lower, upper) == (at, own[0], own[-1])
        assert 0 < count <= math.ceil(1.5 * len(keys) / most)
        at += count
    assert at == len(keys)


def test_seed_ranges(spark, tables):
    keys = sorted(r["index"] for r in seed.seed_table(spark, tables).select("index").collect())
    check_ranges(seed.seed_read_ranges(spark, tables).collect(), keys, 64)


@pytest.mark.parametrize("most", [1, 7, 50])
def test_unevenly_spread_keys(spark, most):
    keys = sorted({int(1.002**i) for i in range(20_000)} | set(range(-50, 5000)))
    df = spark.createDataFrame([(k, str(k)) for k in keys], "k long, v string")
    index = key_ranges(df, "k", most).checkpoint()
    check_ranges(index.collect(), keys, most)
    read = [[r.k for r in df.where(c).collect()] for c in range_conditions(index, "k")]
    assert sorted(k for part in read for k in part) == keys
    for offset, count in ((0, 3), (2500, 1), (len(keys) - 2, 5), (len(keys), 1)):
        got = [tuple(r) for r in rows_at(df, "k", index, offset, count).collect()]
        assert got == [(offset + i, k, str(k)) for i, k in enumerate(keys[offset : offset + count])]


def test_a_slice_reads_only_its_ranges(spark, small_tables):
    table = seed.seed_table(spark, small_tables)
    index = key_ranges(table, "index", 16).checkpoint()
    third = index.where("range_id = 2").first()
    plan = rows_at(table, "index", index, third.first_position, 1)._jdf.queryExecution().executedPlan().toString()
    assert f"GreaterThanOrEqual(index,{third.lower}), LessThanOrEqual(index,{third.upper})" in plan
    assert_same_rows(seed.slice_seed_rows(spark, small_tables), seed.SLICE_SEED_ROWS_SQL, small_tables)


def test_no_rows_have_no_ranges(spark):
    empty = spark.createDataFrame([], "k long")
    index = key_ranges(empty, "k")
    assert index.count() == 0 and range_conditions(index, "k") == ["1 = 1"]
    assert rows_at(empty, "k", index, 0).count() == 0


# Made-up objects: differing fields, repeated names, odd numbers, and texts that are no object.
OBJECTS = {
    '{"a": 1, "b": "x"}': {"a": "integer", "b": "string"},
    ' {"a" : 1.0 , "A": 1e5, " a": -0}\n': {"a": "number", "A": "number", " a": "integer"},
    '{"a": null, "a": {"c": [1]}, "d": [], "e": true}': {"a": "object", "d": "array", "e": "boolean"},
    '{"long": 123456789012345678901234567890123456789012, "\\u00e9\\ud800": "\\""}': {"long": "integer", "é?": "string"},
    '{\n    "a": 1,\n    "b": "x"\n}\n': {"a": "integer", "b": "string"},
    "{}": {},
    "{ }": {},
    '{"a": 1,}': None,
    '{"a": 1} {"a": 2}': None,
    '{"a": NaN}': None,
    '{"a" 1}': None,
    '{a: 1}': None,
    '{1: 1}': None,
    '[{"a": 1}]': None,
    '{"a": 1': None,
    "": None,
    '{"deep": ' + "[" * 100_000 + "]" * 100_000 + "}": None,
}


def test_fields_of_a_folder_of_objects(spark):
    folder = run_folder(spark, "test-fields")
    start = dt.datetime(2024, 1, 1)
    rows = [(f"{i}.json", f"key-{i}", start + dt.timedelta(days=i), body) for i, body in enumerate(OBJECTS)]
    listing = spark.createDataFrame(rows, "file string, object_key string, last_modified timestamp, body string")
    write_objects(listing, f"{folder}/objects", key="file")
    found = fields.catalog_fields(spark, f"{folder}/objects", listing.drop("body"), f"{folder}/table").collect()
    want = {}
    for i, types in enumerate(OBJECTS.values()):
        for field, kind in (types or {}).items():
            want.setdefault((field, kind), []).append(start + dt.timedelta(days=i))
    assert {tuple(r) for r in found} == {(*key, len(days), min(days), max(days)) for key, days in want.items()}
    stored = {r.object_key: r.fields for r in spark.read.parquet(f"{folder}/table").collect()}
    assert len(stored) == sum(types is not None for types in OBJECTS.values())
    assert json.loads(stored["key-2"]["a"]) == {"c": [1]} and stored["key-3"]["long"].endswith("789012")
