"""Category analytics over the base pins (the latest valid version of every pin).

These answer the headline question -- which category is the most popular -- by year, month and
week, and summarise follower counts, media types and downloads per category. Every query is one
shuffle for latest-by-key plus one aggregation whose partial step runs before its shuffle; the
ranking windows run over the aggregated rows (one per period and category), never over pins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.timeparts import utc_month_start, utc_week_start, utc_year
from postflow.plans.common import base_pins
from postflow.plans.common_sql import BASE_PINS_CTE
from postflow.sources.tables import read_table


def rank_categories(base: DataFrame, period: Column, period_name: str) -> DataFrame:
    """Pins (and follower totals, when ``followers`` is present) per period and category, ranked
    by pins within the period. Equal pin counts share a rank and the next rank skips (``rank``).
    """
    measures = [F.count(F.lit(1)).alias("pins")]
    if "followers" in base.columns:
        measures.append(F.sum("followers").alias("followers"))
    totals = base.groupBy(period.alias(period_name), "category").agg(*measures)
    ranking = Window.partitionBy(period_name).orderBy(F.desc("pins"))
    return totals.withColumn("category_rank", F.rank().over(ranking).cast("int"))


def top_categories_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Most popular categories of each year: pins, follower totals and rank by pins."""
    base = base_pins(spark, tables, ["category", "follower_count"])
    ranked = rank_categories(base, utc_year(F.col("event_time")).cast("int"), "period")
    return ranked.select("period", "category", "pins", "followers", "category_rank")


def top_categories_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Category popularity per calendar month (UTC), ranked by pins within the month."""
    base = base_pins(spark, tables, ["category", "follower_count"])
    ranked = rank_categories(base, utc_month_start(F.col("event_time")), "month")
    return ranked.select("month", "category", "pins", "followers", "category_rank")


def top_categories_by_week(spark: SparkSession, tables: str) -> DataFrame:
    """Category popularity per Monday-to-Sunday week (UTC), ranked by pins within the week."""
    base = base_pins(spark, tables, ["category", "follower_count"])
    ranked = rank_categories(base, utc_week_start(F.col("event_time")), "week_start")
    return ranked.select("week_start", "category", "pins", "followers", "category_rank")


def category_of_the_year(spark: SparkSession, tables: str) -> DataFrame:
    """The leading category (or tied categories) of each year by pins, with its share of pins."""
    base = base_pins(spark, tables, ["category"])
    ranked = rank_categories(base, utc_year(F.col("event_time")).cast("int"), "period")
    year_total = F.sum("pins").over(Window.partitionBy("period"))
    return (
        ranked.withColumn("share", F.col("pins") / year_total)
        .where(F.col("category_rank") == 1)
        .select("period", "category", "pins", F.col("share").cast("double"))
    )


def category_rank_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Month-over-month movement of each category in the monthly popularity ranking."""
    base = base_pins(spark, tables, ["category"])
    monthly = rank_categories(base, utc_month_start(F.col("event_time")), "month").select(
        "month", "category", "pins", "category_rank"
    )
    previous = monthly.select(
        F.add_months("month", 1).alias("month"), "category", F.col("category_rank").alias("previous_rank")
    )
    return monthly.join(previous, ["month", "category"], "left").select(
        "month",
        "category",
        "pins",
        "category_rank",
        "previous_rank",
        (F.col("previous_rank") - F.col("category_rank")).cast("int").alias("rank_change"),
    )


def _follower_measures() -> list[Column]:
    return [
        F.count("followers").alias("counted"),
        F.sum("followers").alias("total"),
        F.max("followers").alias("largest"),
        F.min("followers").alias("smallest"),
        F.avg("followers").alias("average"),
    ]


def summarize_followers_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Sum, count, maximum, minimum and average follower count per category."""
    base = base_pins(spark, tables, ["category", "follower_count"])
    return base.groupBy("category").agg(F.count(F.lit(1)).alias("pins"), *_follower_measures())


def summarize_followers_global(spark: SparkSession, tables: str) -> DataFrame:
    """The same five follower measures over all base pins: exactly one row, even when empty."""
    base = base_pins(spark, tables, ["follower_count"])
    return base.agg(F.count(F.lit(1)).alias("pins"), *_follower_measures())


def category_media_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Pins and followers by category and media type, with every subtotal and the grand total."""
    base = base_pins(spark, tables, ["category", "is_image_or_video", "follower_count"])
    return base.cube("category", "is_image_or_video").agg(
        F.count(F.lit(1)).alias("pins"), F.sum("followers").alias("followers")
    )


def media_mix_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each media kind (image, video, story, ...) among a category's base pins."""
    base = base_pins(spark, tables, ["category", "is_image_or_video"])
    counts = base.groupBy("category", F.col("is_image_or_video").alias("media")).agg(F.count(F.lit(1)).alias("pins"))
    category_total = F.sum("pins").over(Window.partitionBy("category"))
    return counts.withColumn("share", (F.col("pins") / category_total).cast("double"))


def download_rate_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """How many of each category's base pins were downloaded (downloaded = 1), and the rate."""
    base = base_pins(spark, tables, ["category", "downloaded"])
    counts = base.groupBy("category").agg(
        F.count(F.lit(1)).alias("pins"),
        F.count(F.when(F.col("downloaded") == 1, F.lit(1))).alias("downloaded_pins"),
    )
    return counts.withColumn("rate", (F.col("downloaded_pins") / F.col("pins")).cast("double"))


def category_group_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Totals per catalog group: base pins joined to the category catalog by exact category.

    Pins whose category matches no catalog row are totalled under a NULL group. The catalog is a
    small dimension table; the join strategy is left to the planner, which broadcasts it from its
    size statistics.
    """
    base = base_pins(spark, tables, ["category", "follower_count"])
    catalog = read_table(spark, tables, "category_catalog").select("category", "group_name")
    # Pre-aggregate to one row per category before the join, so the join sees few rows.
    per_category = base.groupBy("category").agg(
        F.count(F.lit(1)).alias("pins"), F.sum("followers").alias("followers")
    )
    joined = per_category.join(catalog, "category", "left")
    return joined.groupBy("group_name").agg(
        F.sum("pins").cast("bigint").alias("pins"),
        F.sum("followers").cast("bigint").alias("followers"),
        F.count_distinct("category").alias("categories"),
    )


def follower_count_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Base pins per category and power-of-ten bucket of the follower count."""
    base = base_pins(spark, tables, ["category", "follower_count"])
    bucket = (F.length(F.col("followers").cast("string")) - 1).cast("int")
    counts = base.groupBy("category", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("pins"))
    lower = F.when(F.col("bucket") == 0, F.lit(0)).otherwise(F.pow(F.lit(10), F.col("bucket")))
    return counts.withColumn("lower_bound", F.when(F.col("bucket").isNotNull(), lower.cast("bigint")))


TOP_CATEGORIES_BY_YEAR_SQL = (
    BASE_PINS_CTE
    + """, totals AS (
  SELECT CAST(year(utc_time) AS INTEGER) AS period, category, count(*) AS pins,
         CAST(sum(followers) AS BIGINT) AS followers
  FROM base GROUP BY 1, 2
)
SELECT *, CAST(rank() OVER (PARTITION BY period ORDER BY pins DESC) AS INTEGER) AS category_rank
FROM totals"""
)

TOP_CATEGORIES_BY_MONTH_SQL = (
    BASE_PINS_CTE
    + """, totals AS (
  SELECT CAST(date_trunc('month', utc_time) AS DATE) AS month, category, count(*) AS pins,
         CAST(sum(followers) AS BIGINT) AS followers
  FROM base GROUP BY 1, 2
)
SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY pins DESC) AS INTEGER) AS category_rank
FROM totals"""
)

TOP_CATEGORIES_BY_WEEK_SQL = (
    BASE_PINS_CTE
    + """, totals AS (
  SELECT CAST(date_trunc('week', utc_time) AS DATE) AS week_start, category, count(*) AS pins,
         CAST(sum(followers) AS BIGINT) AS followers
  FROM base GROUP BY 1, 2
)
SELECT *, CAST(rank() OVER (PARTITION BY week_start ORDER BY pins DESC) AS INTEGER) AS category_rank
FROM totals"""
)

CATEGORY_OF_THE_YEAR_SQL = (
    BASE_PINS_CTE
    + """, totals AS (
  SELECT CAST(year(utc_time) AS INTEGER) AS period, category, count(*) AS pins FROM base GROUP BY 1, 2
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY period ORDER BY pins DESC) AS r,
         CAST(pins AS DOUBLE) / sum(pins) OVER (PARTITION BY period) AS share
  FROM totals
)
SELECT period, category, pins, share FROM ranked WHERE r = 1"""
)

CATEGORY_RANK_CHANGES_SQL = (
    BASE_PINS_CTE
    + """, monthly AS (
  SELECT CAST(date_trunc('month', utc_time) AS DATE) AS month, category, count(*) AS pins
  FROM base GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY pins DESC) AS INTEGER) AS category_rank
  FROM monthly
)
SELECT cur.month, cur.category, cur.pins, cur.category_rank, prev.category_rank AS previous_rank,
       CAST(prev.category_rank - cur.category_rank AS INTEGER) AS rank_change
FROM ranked cur LEFT JOIN ranked prev
  ON prev.category = cur.category AND CAST(prev.month + INTERVAL 1 MONTH AS DATE) = cur.month"""
)

SUMMARIZE_FOLLOWERS_BY_CATEGORY_SQL = (
    BASE_PINS_CTE
    + """
SELECT category, count(*) AS pins, count(followers) AS counted, CAST(sum(followers) AS BIGINT) AS total,
       max(followers) AS largest, min(followers) AS smallest, avg(followers) AS average
FROM base GROUP BY category"""
)

SUMMARIZE_FOLLOWERS_GLOBAL_SQL = (
    BASE_PINS_CTE
    + """
SELECT count(*) AS pins, count(followers) AS counted, CAST(sum(followers) AS BIGINT) AS total,
       max(followers) AS largest, min(followers) AS smallest, avg(followers) AS average
FROM base"""
)

CATEGORY_MEDIA_CUBE_SQL = (
    BASE_PINS_CTE
    + """
SELECT category, is_image_or_video, count(*) AS pins, CAST(sum(followers) AS BIGINT) AS followers
FROM base GROUP BY CUBE (category, is_image_or_video)"""
)

MEDIA_MIX_BY_CATEGORY_SQL = (
    BASE_PINS_CTE
    + """, counts AS (
  SELECT category, is_image_or_video AS media, count(*) AS pins FROM base GROUP BY 1, 2
)
SELECT *, CAST(pins AS DOUBLE) / sum(pins) OVER (PARTITION BY category) AS share FROM counts"""
)

DOWNLOAD_RATE_BY_CATEGORY_SQL = (
    BASE_PINS_CTE
    + """
SELECT category, count(*) AS pins, count(*) FILTER (WHERE downloaded = 1) AS downloaded_pins,
       CAST(count(*) FILTER (WHERE downloaded = 1) AS DOUBLE) / count(*) AS rate
FROM base GROUP BY category"""
)

CATEGORY_GROUP_ROLLUP_SQL = (
    BASE_PINS_CTE
    + """
SELECT c.group_name, count(*) AS pins, CAST(sum(b.followers) AS BIGINT) AS followers,
       count(DISTINCT b.category) AS categories
FROM base b LEFT JOIN category_catalog c ON c.category = b.category
GROUP BY c.group_name"""
)

FOLLOWER_COUNT_HISTOGRAM_SQL = (
    BASE_PINS_CTE
    + """, bucketed AS (
  SELECT category, CAST(length(CAST(followers AS VARCHAR)) - 1 AS INTEGER) AS bucket FROM base
)
SELECT category, bucket, count(*) AS pins,
       CASE WHEN bucket = 0 THEN 0 WHEN bucket IS NOT NULL THEN CAST(pow(10, bucket) AS BIGINT) END AS lower_bound
FROM bucketed GROUP BY category, bucket"""
)
