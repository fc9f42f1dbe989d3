"""Licence phrases and notices in texts, found by diagonal voting.

Every pair of neighbouring words of a text (a rolling 2-gram) is hashed and joined to the positions
of the same pair in the templates. A match at text position *p* and template position *t* votes for
diagonal *p - t*: an unchanged copy of a template puts all its votes on one diagonal. Words added or
left out shift the rest of a copy to a neighbouring diagonal, so each diagonal is merged with its
neighbours. Of the merged votes, only those count that follow one another both in the text and in
the template; their share of the template decides.

Joined pairs are compared as text, so a hash collision casts no vote. Only matches are shuffled, and
every text is read once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Short phrases that count only word for word: label, phrase.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

#: Notices that may be slightly changed: label, opening words.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("gpl-notice", "this work is licensed under the gnu general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the mit license"),
)


def text_words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased: runs of digits, letters and non-ASCII characters."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BETWEEN, -1), "")


def in_order(votes: Column, pairs: Column) -> Column:
    """How many of ``votes``, an array of (place, at), can follow one another in the text and in the template.

    ``longest[t]`` is the longest such run that ends at template pair *t*. Votes at one place are
    taken from the last template pair to the first, so that none follows another of the same place.
    """
    ordered = F.sort_array(F.transform(votes, lambda v: F.struct(v["place"], (-v["at"]).alias("back"))))
    none = F.array_repeat(F.lit(0), pairs)

    def follow(longest: Column, vote: Column) -> Column:
        run = 1 + F.coalesce(F.array_max(F.slice(longest, F.lit(1), -vote["back"])), F.lit(0))
        return F.transform(longest, lambda n, t: F.when(t == -vote["back"], F.greatest(n, run)).otherwise(n))

    return F.array_max(F.aggregate(ordered, none, follow))


def find_templates(
    docs: DataFrame,
    exact: Iterable[tuple[str, str]] = PHRASES,
    near: Iterable[tuple[str, str]] = NOTICES,
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    share: float = 0.8,
) -> DataFrame:
    """Per row of ``docs``: the ``keep`` columns, ``n_words`` and ``places``.

    ``places`` is an array of (label, exact, start, share), sorted: ``start`` is the word at which
    the template begins, told by its first pair that was found. ``exact`` templates need every word in its place; ``near`` ones need
    ``share`` of their word pairs in order, on diagonals at most a quarter of the template away (two at
    least). Templates have at least two words. NULL and empty texts have no words and no places.
    """
    spark = docs.sparkSession
    rows = [
        (number, label, is_exact, len(words) - 1, 0 if is_exact else max(2, len(words) // 4), place, f"{a} {b}")
        for number, (label, is_exact, words) in enumerate(
            [(label, True, phrase.split()) for label, phrase in exact] + [(label, False, phrase.split()) for label, phrase in near]
        )
        for place, (a, b) in enumerate(zip(words, words[1:]))
    ]
    widest = max((row[4] for row in rows), default=0)
    templates = spark.createDataFrame(
        rows, "template int, label string, exact boolean, pairs int, slack int, at int, pair string"
    ).withColumn("code", F.xxhash64("pair"))
    # The row's number only has to tell rows apart. Every text sends one gram more, NULL, which stands for
    # the row itself, so nothing is joined to a second scan.
    words = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("kept"), text_words(F.col(text)).alias("words"))
    pairs = F.transform("words", lambda w, i: F.concat_ws(" ", w, F.get("words", i + 1)))
    grams = words.select(
        "row",
        "kept",
        F.size("words").cast("long").alias("n_words"),
        F.posexplode(F.concat(F.array(F.lit(None).cast("string")), pairs)).alias("place", "gram"),
    ).withColumn("code", F.xxhash64("gram"))
    is_row = F.col("gram").isNull()
    template = ["template", "label", "exact", "pairs", "slack"]
    votes = (
        # The templates were listed by the caller, so they fit in memory; all grams stay where they are.
        grams.join(F.broadcast(templates), (grams.code == templates.code) & (F.col("gram") == F.col("pair")), "left")
        .where(is_row | F.col("template").isNotNull())
        .groupBy("row", *template, (F.col("place") - 1 - F.col("at")).alias("diagonal"))
        .agg(
            F.collect_set("at").alias("hits"),
            F.first(F.when(is_row, F.struct("kept", "n_words")), ignorenulls=True).alias("doc"),
        )
    )
    around = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(-widest, widest)
    within = lambda v: F.abs(v["diagonal"] - F.col("diagonal")) <= F.col("slack")
    near_by = F.filter(F.collect_list(F.struct("diagonal", "hits")).over(around), within)
    needed = F.col("pairs") * F.when(F.col("exact"), 1.0).otherwise(share) - 1e-9
    placed = F.flatten(
        F.transform("near_by", lambda v: F.transform(v["hits"], lambda at: F.struct((v["diagonal"] + at).alias("place"), at.alias("at"))))
    )
    # Runs are only measured where enough of the template is found at all.
    enough = F.size(F.array_distinct(F.flatten(F.transform("near_by", lambda v: v["hits"])))) >= needed
    found = (
        votes.withColumn("near_by", near_by)
        .withColumn("found", F.when(enough, in_order(placed, F.col("pairs"))).otherwise(0))
        .withColumn("earliest", F.array_min(placed))
        .withColumn("rank", F.struct("found", F.size("hits").alias("own"), (-F.col("diagonal")).alias("first")))
    )
    # Neighbouring diagonals see the same copy; the one with most of it reports it.
    rivals = F.filter(F.collect_list(F.struct("diagonal", "rank")).over(around), within)
    best = F.col("rank") == F.array_max(F.transform(F.col("rivals"), lambda v: v["rank"]))
    start = F.greatest(F.col("earliest.place") - F.col("earliest.at"), F.lit(0)).cast("long")
    place = F.struct("label", "exact", start.alias("start"), (F.col("found") / F.col("pairs")).alias("share"))
    return (
        found.withColumn("rivals", rivals)
        .groupBy("row")
        .agg(
            F.first("doc", ignorenulls=True).alias("doc"),
            F.sort_array(F.collect_list(F.when((F.col("found") >= needed) & best, place))).alias("places"),
        )
        .select("doc.kept.*", "doc.n_words", "places")
    )
