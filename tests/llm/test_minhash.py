"""Likeness of document fingerprints against the exact similarity of the shingle sets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from postflow.llm.minhash import as_text, likeness, with_minhash


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_estimates_the_shared_shingles(spark):
    words = [f"w{i}" for i in range(400)]
    # The second text keeps a growing share of the first.
    pairs = [(" ".join(words), " ".join(words[:n] + [f"x{i}" for i in range(400 - n)])) for n in range(0, 401, 10)]
    pairs += [("", None), ("", "a"), ("one two", "One  two"), ("a b c d e", "a b c d e f")]
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = with_minhash(with_minhash(df, "a", "x"), "b", "y").select(
        "a", "b", as_text(F.col("x")).alias("x"), as_text(F.col("y")).alias("y"), likeness(F.col("x"), F.col("y")).alias("near")
    )
    errors = []
    for r in rows.collect():
        a, b = shingles(r.a), shingles(r.b)
        errors.append(r.near - (len(a & b) / len(a | b) if a | b else 1))
        assert a != b or r.x == r.y
    assert np.sqrt(np.mean(np.square(errors))) < 0.06 and max(map(abs, errors)) < 0.2
