"""Long texts with very many spans, found and masked in time that grows with their number."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from postflow.llm import personal_data


def test_a_long_text_of_separate_numbers(spark):
    # Made-up numbers and addresses.
    words = [f"{i:08d}" if i % 10 else f"10.{i // 60000}.{i // 250 % 240}.{i % 250}" for i in range(1, 110_001)]
    text = " ".join(words)
    start = time.perf_counter()
    df = spark.createDataFrame([(1, text), (2, "é mail a@b.cd, 1.2.3.4")], "doc_id int, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(df).collect()}
    assert len(text) > 900_000 and len(found[1].base) == 11_000
    at = 0
    want = []
    for word in words:
        if "." in word:
            want.append((at, at + len(word)))
        at += len(word) + 1
    assert [(s.start, s.end) for s in found[1].base] == want
    hidden = {r.doc_id: r.text for r in personal_data.mask_personal_data(df).collect()}
    assert hidden[1] == " ".join("<ip>" if "." in w else w for w in words)
    assert hidden[2] == "é mail <email>, <ip>"
    assert time.perf_counter() - start < 120


def test_overlapping_spans_merge(spark):
    df = spark.createDataFrame([("0123456789" * 20,)], "text string")
    spans = [(5, 9, "b"), (2, 7, "a"), (9, 10, "c"), *[(20 + 2 * i, 21 + 2 * i, "d") for i in range(80)]]
    array = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(s).alias("start"), F.lit(e).alias("end")) for s, e, k in spans])
    text = "0123456789" * 20
    want = text[:2] + "<a><c>" + text[10:20] + "".join("<d>" + text[21 + 2 * i] for i in range(80)) + text[180:]
    assert df.select(personal_data.masked(df.text, array)).first()[0] == want
