"""Variants of the same spelling: frequent words one letter apart, grouped under the most frequent form.

Near words differ by one inserted, deleted or replaced letter. They are found by walking tries that
are tables. An edit lies in one short stretch of a word, and the rest agrees; so every word is cut into
stretches, and the stretches of all words with the same surroundings form one trie. Each word walks the
tries of its own stretches as a set of states (word, position, node, edits): a letter that agrees moves a
state along an edge, any other edge costs the single edit allowed. All states move one level by one join
with the table of nodes. A state that ends, with its edit spent, where another word ends, is a neighbour.

A stretch has few letters, so the number of levels does not grow with the words' length, and as its
surroundings are given, few words meet in a trie. Work grows with the number of words, not of pairs.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RUN = re.compile(r"[A-Za-zÀ-ÿ]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
_DISTINCT = 500_000
_STRETCH = 4
_MOST_STRETCHES = 1024


def lower_ascii(word: str) -> str:
    """``word`` with A to Z, and no other letters, in lower case."""
    return word.lower() if word.isascii() else word.translate(_LOWER)


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """Words (runs of Latin letters, A to Z lower-cased) and how often they occur: ``word``, ``n``.

    Tasks count their own texts first, in memory of bounded size. NULL and empty texts have no words.
    """

    def count(batches):
        def flushed() -> pa.RecordBatch:
            merged = Counter()
            for word, n in counts.items():
                if len(word) >= least_letters:
                    merged[lower_ascii(word)] += n
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(merged.keys(), pa.string()), pa.array(merged.values(), pa.int64())], names=["word", "n"])

        counts = Counter()
        for batch in batches:
            for body in batch.column(0):
                counts.update(_RUN.findall(body.as_py()))
                if len(counts) > _DISTINCT:
                    yield flushed()
        yield flushed()

    counted = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _stretches(size: Column) -> Column:
    """Stretches that a word of ``size`` letters is cut into: letters before, and letters behind."""
    parts = F.least(F.greatest(F.ceil(size / _STRETCH), F.lit(2)), F.lit(_MOST_STRETCHES)).cast("int")
    cut = lambda i: F.floor(i * size / parts).cast("int")
    return F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.struct(cut(i).alias("before"), (size - cut(i + 1)).alias("behind")))


def _placed(words: DataFrame, stretches: Column) -> DataFrame:
    """Every word with each of ``stretches``: ``word``, ``before``, ``behind``, ``around`` (a hash of the rest), ``letters``."""
    size, before, behind = F.length("word"), F.col("before"), F.col("behind")
    rest = F.xxhash64(F.substring("word", F.lit(1), before), F.substring("word", size - behind + 1, behind))
    placed = words.select("word", F.explode(F.array_distinct(stretches)).alias("s")).select("word", "s.*").where(before + behind <= size)
    return placed.select("word", before, behind, rest.alias("around"), F.substring("word", before + 1, size - before - behind).alias("letters"))


def _tries(placed: DataFrame) -> DataFrame:
    """The tries of all stretches, one row per node: ``around``, ``path`` from the root, and ``edges``.

    An edge is its letter and the one that may follow it; a letter alone says that a word can end behind it.
    """
    steps = placed.select("around", "letters", F.explode(F.sequence(F.lit(0), F.greatest(F.length("letters") - 1, F.lit(0)))).alias("depth"))
    edge = F.substring("letters", F.col("depth") + 1, F.lit(2))
    # A node has no more edges than the alphabet has pairs of letters.
    return steps.groupBy("around", F.substring("letters", F.lit(1), F.col("depth")).alias("path")).agg(F.collect_set(edge).alias("edges"))


def _moves() -> Column:
    """Where a state gets from its node, as (position, path, edits); only moves that can go on, or end, are made."""
    letter, ahead = (F.substring("letters", F.col("position") + i, F.lit(1)) for i in (1, 2))
    fresh, more = F.col("edits") == 0, F.col("position") < F.length("letters")
    first, second = (lambda e: F.substring(e, 1, 1)), (lambda e: F.substring(e, 2, 1))

    def along(edges: Column, steps: int) -> Column:
        return F.transform(edges, lambda e: F.struct((F.col("position") + steps).alias("position"), F.concat("path", first(e)).alias("path"), F.lit(1).alias("edits")))

    same = F.array(F.struct((F.col("position") + 1).alias("position"), F.concat("path", letter).alias("path"), F.lit(0).alias("edits")))
    none = F.array().cast("array<struct<position:int,path:string,edits:int>>")
    return F.when(~fresh, along(F.filter("edges", lambda e: e == F.concat(letter, ahead)), 1)).otherwise(
        F.concat(
            F.when(more, same).otherwise(none),
            F.when(more, along(F.filter("edges", lambda e: (first(e) > letter) & (second(e) == ahead)), 1)).otherwise(none),
            along(F.filter("edges", lambda e: (first(e) != letter) & (second(e) == letter)), 0),
        )
    )


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words one edit apart, in both directions: ``word``, ``near``.

    ``words`` holds distinct words (``word``). Being near is mutual, so the search only inserts letters and
    replaces them by later ones.
    """
    size = F.length("word")
    placed = _placed(words, F.concat(_stretches(F.greatest(size - 1, F.lit(1))), _stretches(size)))
    shared = placed.groupBy("around").agg(F.min("word").alias("_low"), F.max("word").alias("_high")).where("_low != _high").select("around").checkpoint()
    nodes = _tries(placed.join(shared, "around")).checkpoint()
    start = {"position": F.lit(0), "path": F.lit(""), "edits": F.lit(0)}
    states = _placed(words, _stretches(size)).join(shared, "around").withColumns(start)
    own = ["word", "before", "behind", "around", "letters"]
    found = []
    while True:
        met = states.join(nodes, ["around", "path"]).select(*own, F.explode(_moves()).alias("move")).select(*own, "move.*").checkpoint()
        ended = (F.col("edits") == 1) & (F.col("position") == F.length("letters"))
        near = F.concat(F.substring("word", F.lit(1), F.col("before")), "path", F.substring("word", size - F.col("behind") + 1, F.col("behind")))
        found.append(met.where(ended).select("word", near.alias("near")))
        states = met.where(~ended)
        if states.isEmpty():
            break
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionAll(more)
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return pairs.distinct().where(F.levenshtein("word", "near", 1) == 1).select(F.inline(both))


def spelling_forms(words: DataFrame, times: int = 5) -> DataFrame:
    """The usual spelling of every word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` holds distinct words and their counts (``word``, ``n``). A word's form is its most frequent
    near word (of equal ones, the first in code-point order) if that occurs at least ``times`` as often, else NULL. ``root``
    follows the forms to the last, and is the word itself if it has none. ``n_near`` counts near words.
    """
    words = words.select("word", "n").checkpoint()
    pairs = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("_n")), "near")
    best = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    joined = words.join(best, "word", "left").withColumn("usual", -F.col("best.less") >= F.greatest(times * F.col("n"), F.col("n") + 1))
    forms = joined.select(
        "word",
        F.when(F.col("usual"), F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("usual"), -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    # Every form is more frequent than its word, so the way to a root is short; each pass doubles what is covered.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        stepped = roots.join(further, "root", "left").checkpoint()
        roots = stepped.select("word", F.coalesce("_next", "root").alias("root"))
        if stepped.where("_next is not null").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
