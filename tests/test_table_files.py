"""Tables that lie in several files give the same rows as tables in one."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postflow.plans import posters
from postflow.schema import TOPIC_SCHEMA, WIRE_FIELDS


@pytest.fixture(scope="module")
def layouts(tmp_path_factory) -> tuple[str, str]:
    """Two folders with the same made-up messages and requests: one file a table, and three."""
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(hours=7 * i) for i in range(30)]
    record = lambda i: json.dumps({n: i % 10 if t != "string" else f"{n} {i % 10}" for n, t in WIRE_FIELDS} | {"follower_count": f"{i}k"})
    stamp = pa.timestamp("us", tz="UTC")
    messages = {
        "key": pa.array([None] * 30, pa.binary()),
        "value": pa.array([record(i).encode() for i in range(30)], pa.binary()),
        "topic": pa.array(["pins"] * 30),
        "partition": pa.array([0] * 30, pa.int32()),
        "offset": pa.array(range(30), pa.int64()),
        "timestamp": pa.array(times, stamp),
        "timestampType": pa.array([0] * 30, pa.int32()),
    }
    requests = {
        "request_id": pa.array(range(30), pa.int64()),
        "received_at": pa.array([t - dt.timedelta(minutes=40 * (i % 3)) for i, t in enumerate(times)], stamp),
        "content_type": pa.array(["application/json"] * 30),
        "body": pa.array([record(i) for i in range(30)]),
    }
    root = tmp_path_factory.mktemp("layouts")
    for name, columns in {"pin_messages": messages, "ingest_requests": requests}.items():
        table = pa.table(columns)
        Path(root, "one").mkdir(exist_ok=True)
        pq.write_table(table, f"{root}/one/{name}.parquet")
        Path(root, "many", f"{name}.parquet").mkdir(parents=True)
        for i in range(3):
            pq.write_table(table.slice(10 * i, 10), f"{root}/many/{name}.parquet/part-{i}.parquet")
    return f"{root}/one", f"{root}/many"


def test_pins_of_a_name_stay_together_in_the_account_join(spark, tmp_path):
    """So that files hold the repeated accounts in little room. Made-up pins of three posters with two accounts each."""
    record = lambda i: json.dumps({n: i if t != "string" else f"{n} {i}" for n, t in WIRE_FIELDS} | {"poster_name": f"n{i % 3}"})
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(None, record(i).encode(), "pins", 0, i, at, 0) for i in range(60)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{tmp_path}/pin_messages.parquet")
    accounts = [(i, f"n{i % 3}", "DE", at, False) for i in range(6)]
    columns = "account_id long, poster_name string, country_code string, created_at timestamp, is_business boolean"
    spark.createDataFrame(accounts, columns).write.parquet(f"{tmp_path}/poster_accounts.parquet")
    joined = posters.pins_with_accounts(spark, str(tmp_path)).select(F.spark_partition_id(), "poster_name").collect()
    assert len(joined) == 120
    assert len([1 for a, b in zip([None, *joined], joined) if a != b]) == len(set(joined))
