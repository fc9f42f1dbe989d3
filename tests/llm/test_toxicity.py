"""Every insult that the labels teach is learned, however many there are."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from postflow.llm import toxicity


def test_sixty_distinct_insults_are_all_found(spark):
    # Made-up words; none of the insults is a real one.
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("bcdfgklmnprstvz") + draw.choice("aeiou") for _ in range(4))
    plain = [word() for _ in range(400)]
    # No two begin alike: words that share a beginning are learned as one.
    insults = list({w[:3]: w for w in (word() for _ in range(200))}.values())[:60]
    sentence = lambda *extra: " ".join(draw.sample([*draw.choices(plain, k=9), *extra], 9 + len(extra)))
    labelled = [(sentence(insults[i % 60]), 1) for i in range(600)] + [(sentence(), 0) for _ in range(3000)]
    model = toxicity.fit_toxicity(labelled)
    rows = [(i, sentence(insult[:3] + "-" + insult[3:])) for i, insult in enumerate(insults)] + [(-1 - i, sentence()) for i in range(300)]
    scored = spark.createDataFrame(rows, "id int, text string").withColumn("score", toxicity.toxicity_score(F.col("text"), model)).collect()
    assert all(r.score >= 0.5 for r in scored if r.id >= 0)
    assert sum(r.score >= 0.5 for r in scored if r.id < 0) <= 3
