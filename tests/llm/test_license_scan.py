"""Licence notices with changed words, scrambled words and odd rows."""

from __future__ import annotations

from postflow.llm.license_scan import find_templates

BSD = "redistribution and use in source and binary forms with or without modification are permitted"


def found(spark, texts, **options) -> list[list[tuple]]:
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = find_templates(df, **options).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    return [[(p.label, p.start, round(p.share, 2)) for p in r.places] for r in rows]


def test_changed_notices(spark):
    texts = [
        f"Copyright 2020. {BSD.capitalize()}.",
        BSD.replace("use in", "use of this software in"),
        BSD.replace("with or without modification ", ""),
        f"{BSD} {BSD}",
        " ".join(reversed(BSD.split())),
        "in source and binary " * 500,
        "",
        None,
    ]
    assert found(spark, texts) == [
        [("bsd", 2, 1.0)],
        [("bsd", 0, 0.92)],
        [],
        [("bsd", 0, 1.0), ("bsd", 14, 1.0)],
        [],
        [],
        [],
        [],
    ]


def test_votes_must_follow_the_template(spark):
    # Half of the pairs would do, and all of them are there, but never two in order.
    template = [("made-up", "a b c d e")]
    texts = ["d e c d b c a b", "a b x c d e", "a b c d e"]
    assert found(spark, texts, exact=[], near=template, share=0.75) == [[], [("made-up", 0, 0.75)], [("made-up", 0, 1.0)]]


def test_repeated_rows_extra_columns_and_empty_tables(spark):
    rows = [(1, "cc by", 5, "x"), (1, "cc by", 5, "x"), (None, "cc by cc by", None, None)]
    df = spark.createDataFrame(rows, "doc_id int, text string, row int, template string")
    got = find_templates(df, keep=("doc_id", "row", "template"))
    assert sorted((r.doc_id or 0, r["row"] or 0, r.n_words, [p.start for p in r.places]) for r in got.collect()) == [
        (0, 0, 4, [0, 2]), (1, 5, 2, [0]), (1, 5, 2, [0])
    ]
    assert find_templates(df.limit(0)).collect() == []
