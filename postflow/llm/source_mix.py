"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a share of the mix. A source whose target exceeds its size is taken whole as often
as fits (complete epochs); the rest is sampled: each document draws an exponential key whose rate is
its quality weight (Efraimidis and Spirakis), documents are taken in key order, and the running sum
of their sizes stops at the source's budget. The plan counts the document at that point up to there, so
that every source meets its target to the word; the mix itself takes documents whole.

Keys come from a hash of the document, so reruns agree. The running sum is taken over slices of the
key range: a source of any size is spread over ``slices`` tasks' worth of windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in order of name, NULL last, take ``weights`` in turn and share ``total_share`` times all
    sizes. No target exceeds ``most`` times its source's size; what lies above is shared out again by
    weight. Taking sources by the ratio of that limit to their weight, one is held at its limit
    exactly when the shares of those still open reach it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("_n", (F.row_number().over(by_name) - 1) % len(weights)).select(
        *sizes.columns,
        F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("_n")).alias("_weight"),
        (F.col("source_size") * float(most)).alias("_limit"),
    )
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * float(total_share)
    level = (total - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(onward)
    levelled = weighed.withColumn("_level", level).withColumn("_held", F.col("_limit") <= F.col("_level") * F.col("_weight"))
    share = F.max(F.when(~F.col("_held"), F.col("_level"))).over(everything) * F.col("_weight")
    return levelled.select(*sizes.columns, F.when(F.col("_held"), F.col("_limit")).otherwise(F.least(share, F.col("_limit"))).alias("target"))


def mix_plan(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    most: float = 2,
    quality: DataFrame | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 7,
    slices: int = 4096,
) -> DataFrame:
    """How much of every document the mix takes: one row per row of ``docs``.

    Columns: ``place`` (the row's place in the input), ``doc_id`` (under its own name), ``size``,
    ``source_size``, ``target`` and ``taken``, all sizes in words. ``quality`` holds positive
    weights (``doc_id``, ``weight``) that make a document likelier to be sampled; documents without
    one count as 1, several are averaged. Documents without words are never
    taken; documents without a source form one source. To find rows again by ``place``, checkpoint
    ``docs`` first: files can be split differently by the next scan.
    """
    place = F.monotonically_increasing_id()
    # A uniform number in (0, 1); its exponential key -ln(u) / rate, brought back to 0..1 in the same order.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    sized = docs.select(
        place.alias("place"),
        F.col(doc_id).alias("id"),
        F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"),
        uniform.alias("uniform"),
    )
    if quality is None:
        rated = sized.withColumn("rate", F.lit(1.0))
    else:
        rates = quality.groupBy(F.col(doc_id).alias("id")).agg(F.avg("weight").alias("rate"))
        rated = sized.join(rates, "id", "left").withColumn("rate", F.coalesce(F.when(F.col("rate") > 0, F.col("rate")), F.lit(1.0)))
    key = 1 - F.pow("uniform", 1 / F.col("rate"))
    drawn = (
        rated.select("place", "id", "source", "size", key.alias("key"))
        .withColumn("slice", F.least(F.floor(F.col("key") * slices), F.lit(slices - 1)))
        .checkpoint()
    )
    by_slice = drawn.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sources = by_slice.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sources, weights, total_share, most).withColumns(
        {"epochs": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)}
    )
    targets = targets.withColumn("budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_slice.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))).drop("slice_size")
    starts = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select("s.*", "source_size", "target", "epochs", "budget")
    within = Window.partitionBy("source", "slice").orderBy("key", "id", "place").rowsBetween(Window.unboundedPreceding, -1)
    ordered = drawn.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    same = F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.slice") == F.col("s.slice"))
    sampled = F.least(F.greatest(F.col("budget") - F.col("slice_start") - F.col("before"), F.lit(0)), F.col("size"))
    return ordered.alias("d").join(starts.alias("s"), same).select(
        "place",
        F.col("id").alias(doc_id),
        "size",
        "source_size",
        "target",
        (F.col("epochs") * F.col("size") + sampled).cast("long").alias("taken"),
    )


def mixed(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated once per epoch, always with their whole text.

    The document at a source's budget is taken or left out, whichever ends nearer to the target.
    """
    docs = docs.checkpoint()
    plan = mix_plan(docs, text=text, **options).where("taken > 0")
    copies = plan.select(F.col("place").alias("_place"), F.floor(F.col("taken") / F.col("size") + 0.5).cast("int").alias("_copies"))
    wanted = copies.where("_copies > 0").select("_place", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    return docs.withColumn("_place", F.monotonically_increasing_id()).join(wanted, "_place").drop("_place", "_copy")
