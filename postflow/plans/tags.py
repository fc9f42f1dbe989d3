"""Tag analytics: frequency, top tags per category, co-occurrence and heavy hitters.

A tag list is comma-joined text; ``postflow.functions.tags.tag_array`` splits it (exact text,
empty pieces dropped, the no-tags placeholder giving none). Per-pin work uses array functions
inside one row, so no pin is joined with itself; only the final counts are shuffled, after a
partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.tags import tag_array
from postflow.operators.heavy_hitters import heavy_hitters
from postflow.plans.common import base_pins, valid
from postflow.plans.common_sql import BASE_PINS_CTE, VALID_MESSAGES_CTE


def tag_counts(tags: Column) -> Column:
    """Array of (tag, occurrences) structs for the distinct tags of one list."""
    return F.transform(
        F.array_distinct(tags),
        lambda t: F.struct(t.alias("tag"), F.size(F.filter(tags, lambda x: x == t)).alias("occurrences")),
    )


def tag_frequency_table(base: DataFrame) -> DataFrame:
    """Per category and tag: base pins carrying the tag and its total occurrences."""
    tagged = base.select("category", tag_array(F.col("tag_list")).alias("_tags"))
    per_pin = tagged.select("category", F.explode(tag_counts(F.col("_tags"))).alias("t"))
    return per_pin.groupBy("category", F.col("t.tag").alias("tag")).agg(
        F.count(F.lit(1)).alias("pins"), F.sum("t.occurrences").cast("bigint").alias("mentions")
    )


def tag_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """How often each tag is used on the base pins of each category."""
    return tag_frequency_table(base_pins(spark, tables, ["category", "tag_list"]))


def top_tags_by_category(spark: SparkSession, tables: str, top: int = 10) -> DataFrame:
    """The ``top`` tags of each category by pins, then mentions, then tag (byte order).

    ``row_number() <= top`` lets Spark keep only ``top`` rows per category on the map side before
    the window's shuffle.
    """
    freq = tag_frequency_table(base_pins(spark, tables, ["category", "tag_list"]))
    ranking = Window.partitionBy("category").orderBy(F.desc("pins"), F.desc("mentions"), F.asc("tag"))
    ranked = freq.withColumn("tag_rank", F.row_number().over(ranking).cast("int"))
    return ranked.where(F.col("tag_rank") <= top).select("category", "tag_rank", "tag", "pins", "mentions")


def tag_pairs(ordered: Column) -> Column:
    """All pairs (tag_a, tag_b), tag_a before tag_b, of a sorted array of distinct tags."""
    return F.flatten(
        F.transform(
            ordered,
            lambda a, i: F.transform(
                F.slice(ordered, i + 2, F.greatest(F.size(ordered) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )


def tag_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """For every pair of distinct tags found together, the number of base pins carrying both."""
    base = base_pins(spark, tables, ["tag_list"])
    tagged = base.select(F.array_sort(F.array_distinct(tag_array(F.col("tag_list")))).alias("_tags"))
    pairs = tagged.select(F.explode(tag_pairs(F.col("_tags"))).alias("p"))
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("pins")
    )


def approx_top_tags(spark: SparkSession, tables: str, support: float = 0.0075, counters: int = 1000) -> DataFrame:
    """Heavy-hitter tags over every valid message (resends included).

    Reports each tag whose mentions reach ``support`` of all mentions (between the 0.5% floor and
    the 1% guarantee). Candidates come from per-task Misra-Gries summaries of ``counters``
    entries, so memory stays bounded; the reported counts are the candidates' exact counts.
    """
    tags = valid(spark, tables).select(F.explode(tag_array(F.col("tag_list"))).alias("tag"))
    hitters = heavy_hitters(tags, "tag", support, counters)
    return hitters.select("tag", F.col("count").alias("mentions_estimate"))


_TAGS_OF_BASE = """, pin_tags AS (
  SELECT unique_id, category, unnest(list_filter(string_split(tag_list, ','), lambda x: length(x) > 0)) AS tag
  FROM base WHERE tag_list <> 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e'
), freq AS (
  SELECT category, tag, count(DISTINCT unique_id) AS pins, count(*) AS mentions FROM pin_tags GROUP BY 1, 2
)"""

TAG_FREQUENCY_SQL = BASE_PINS_CTE + _TAGS_OF_BASE + "\nSELECT category, tag, pins, mentions FROM freq"

TOP_TAGS_BY_CATEGORY_SQL = (
    BASE_PINS_CTE
    + _TAGS_OF_BASE
    + """
SELECT category, tag_rank, tag, pins, mentions FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY pins DESC, mentions DESC, encode(tag)) AS INTEGER) AS tag_rank
  FROM freq
) WHERE tag_rank <= 10"""
)

TAG_COOCCURRENCE_SQL = (
    BASE_PINS_CTE
    + _TAGS_OF_BASE
    + """, distinct_tags AS (SELECT DISTINCT unique_id, tag FROM pin_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS pins
FROM distinct_tags a JOIN distinct_tags b ON a.unique_id = b.unique_id AND encode(a.tag) < encode(b.tag)
GROUP BY 1, 2"""
)

APPROX_TOP_TAG_COUNTS_SQL = (
    VALID_MESSAGES_CTE
    + """, tags AS (
  SELECT unnest(list_filter(string_split(tag_list, ','), lambda x: length(x) > 0)) AS tag
  FROM valid WHERE tag_list <> 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e'
)
SELECT tag, count(*) AS mentions, sum(count(*)) OVER () AS total FROM tags GROUP BY tag"""
)
