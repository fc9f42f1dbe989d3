"""Jobs over the relational seed table of pins that producers draw from.

The seed table lives in a relational store; ``postflow.sources.jdbc`` reads it in parallel
ranges of ``index``. The named queries here take the table from a tables directory instead and
run the same transformations: reading, cleaning, auditing follower counts, positional slices,
sampling with replacement, publishing to the topic and reconciling with the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.followers import parse_follower_count
from postflow.operators.cleaning import clean_pins
from postflow.operators.ranges import key_ranges, rows_at
from postflow.operators.rows import sample_with_replacement
from postflow.plans.common import valid
from postflow.plans.common_sql import VALID_MESSAGES_CTE
from postflow.schema import WIRE_NAMES
from postflow.sinks.files import run_folder
from postflow.sinks.topic import read_published, topic_records, write_topic
from postflow.sources.tables import read_table

SEED_COLUMNS = (
    "index",
    "unique_id",
    "title",
    "description",
    "poster_name",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
    "category",
)


def seed_table(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "seed_posts").select(*SEED_COLUMNS)


def read_seed_table(spark: SparkSession, tables: str) -> DataFrame:
    """The whole seed table, every row once, values exactly as stored."""
    return seed_table(spark, tables)


def clean_seed_posts(spark: SparkSession, tables: str) -> DataFrame:
    """The shared cleaning transform applied to every seed row (none dropped)."""
    return clean_pins(seed_table(spark, tables))


def parse_follower_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Follower counts of the seed rows parsed exactly and the legacy way, side by side."""
    raw = F.col("follower_count")
    return seed_table(spark, tables).select(
        "index",
        raw.alias("raw"),
        parse_follower_count(raw, "exact").alias("exact"),
        parse_follower_count(raw, "legacy").alias("legacy"),
    )


def slice_seed_rows(spark: SparkSession, tables: str, offset: int = 11000, count: int = 1) -> DataFrame:
    """Seed rows at positions ``offset`` .. ``offset + count - 1`` in index order."""
    seed = seed_table(spark, tables)
    return rows_at(seed, "index", key_ranges(seed, "index"), offset, count)


def seed_read_ranges(spark: SparkSession, tables: str, ranges: int = 64) -> DataFrame:
    """The seed table cut by index into ranges of similar row counts, for parallel reads and access by position."""
    found = key_ranges(seed_table(spark, tables), "index", ranges)
    return found.select("range_id", F.col("lower").alias("lower_index"), F.col("upper").alias("upper_index"), "row_count", "first_position")


def sample_seed_rows(spark: SparkSession, tables: str, draws: int | None = None, seed: int = 100) -> DataFrame:
    """``draws`` seed rows drawn uniformly with replacement (default: as many as there are rows)."""
    return sample_with_replacement(seed_table(spark, tables), "index", draws, seed)


PUBLISH_ORDER = (
    "index",
    "category",
    "unique_id",
    "title",
    "description",
    "poster_name",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
)


def run_publish_seed(seed: DataFrame, topic: dict, rejects_path: str) -> None:
    """Publish every seed row with no NULL column to ``topic``; write the others' index to
    ``rejects_path`` with the columns that were NULL."""
    complete = F.lit(True)
    for c in WIRE_NAMES:
        complete = complete & F.col(c).isNotNull()
    write_topic(topic_records(seed.where(complete)), topic)
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in WIRE_NAMES])
    seed.where(~complete).select("index", missing.alias("null_columns")).write.mode("overwrite").parquet(
        rejects_path
    )


def publish_seed_table(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the topic from the seed table and return the published records, decoded."""
    folder = run_folder(spark, "publish-seed")
    topic = {"format": "parquet", "path": f"{folder}/topic"}
    run_publish_seed(seed_table(spark, tables), topic, f"{folder}/rejects")
    return read_published(spark, topic).select(*PUBLISH_ORDER)


def unposted_seed_pins(spark: SparkSession, tables: str) -> DataFrame:
    """Seed rows whose unique_id has no valid message (NULL ids included)."""
    posted = valid(spark, tables).select("unique_id").distinct()
    return seed_table(spark, tables).join(posted, "unique_id", "left_anti").select("index", "unique_id", "category")


def unmatched_seed_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Valid messages whose index is unknown to the seed table or names another unique_id."""
    msgs = valid(spark, tables).select("partition", "offset", "index", "unique_id")
    seeds = seed_table(spark, tables).select("index", F.col("unique_id").alias("seed_unique_id"), F.lit(True).alias("_known"))
    joined = msgs.join(seeds, "index", "left")
    problem = F.when(F.col("_known").isNull(), F.lit("unknown_index")).when(
        ~F.col("seed_unique_id").eqNullSafe(F.col("unique_id")), F.lit("id_mismatch")
    )
    return joined.select("partition", "offset", "index", "unique_id", "seed_unique_id", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


READ_SEED_TABLE_SQL = """
SELECT "index", unique_id, title, description, poster_name, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location, category
FROM seed_posts"""

_PLACEHOLDER_FREE = {
    "title": "CASE WHEN title = 'No Title Data Available' THEN NULL ELSE title END",
    "description": "CASE WHEN description IN ('No description available', 'No description available Story format') THEN NULL ELSE description END",
    "tag_list": "CASE WHEN tag_list = 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e' THEN NULL ELSE tag_list END",
    "image_src": "CASE WHEN image_src = 'Image src error.' THEN NULL ELSE image_src END",
}

_FOLLOWERS_EXACT = """CASE WHEN regexp_full_match(follower_count, '[0-9]{1,12}([.][0-9]{1,6})?[kM]?')
  THEN CAST(floor(CAST(regexp_extract(follower_count, '^([0-9]{1,12}([.][0-9]{1,6})?)', 1) AS DECIMAL(18,6))
       * CASE right(follower_count, 1) WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END) AS BIGINT) END"""

_FOLLOWERS_LEGACY = """CASE WHEN regexp_full_match(expanded, '\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\\s*')
  THEN try_cast(regexp_extract(expanded, '^\\s*([+-]?)', 1)
                || coalesce(nullif(regexp_extract(expanded, '^\\s*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END"""

CLEAN_SEED_POSTS_SQL = f"""
SELECT unique_id, try_cast("index" AS INTEGER) AS index_id, {_PLACEHOLDER_FREE['title']} AS title, category,
       {_PLACEHOLDER_FREE['description']} AS description, {_FOLLOWERS_EXACT} AS follower_count,
       {_PLACEHOLDER_FREE['tag_list']} AS tag_list, is_image_or_video, {_PLACEHOLDER_FREE['image_src']} AS image_src,
       downloaded, save_location
FROM seed_posts"""

PARSE_FOLLOWER_COUNTS_SQL = f"""
SELECT "index", follower_count AS raw, {_FOLLOWERS_EXACT} AS exact,
       {_FOLLOWERS_LEGACY} AS legacy
FROM (
  SELECT *, CASE WHEN suffix(follower_count, 'k') THEN replace(follower_count, 'k', '000')
                 WHEN suffix(follower_count, 'M') THEN replace(follower_count, 'M', '000000') END AS expanded
  FROM seed_posts
)"""

SLICE_SEED_ROWS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY "index") - 1 AS position, "index", unique_id, title, description,
         poster_name, follower_count, tag_list, is_image_or_video, image_src, downloaded, save_location, category
  FROM seed_posts
) WHERE position >= 11000 AND position < 11001"""

PUBLISH_SEED_TABLE_SQL = """
SELECT "index", category, unique_id, title, description, poster_name, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location
FROM seed_posts
WHERE "index" IS NOT NULL AND category IS NOT NULL AND unique_id IS NOT NULL AND title IS NOT NULL
  AND description IS NOT NULL AND poster_name IS NOT NULL AND follower_count IS NOT NULL
  AND tag_list IS NOT NULL AND is_image_or_video IS NOT NULL AND image_src IS NOT NULL
  AND downloaded IS NOT NULL AND save_location IS NOT NULL"""

UNPOSTED_SEED_PINS_SQL = (
    VALID_MESSAGES_CTE
    + """
SELECT s."index", s.unique_id, s.category FROM seed_posts s
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.unique_id = s.unique_id)"""
)

UNMATCHED_SEED_MESSAGES_SQL = (
    VALID_MESSAGES_CTE
    + """
SELECT v."partition", v."offset", v."index", v.unique_id, s.unique_id AS seed_unique_id,
       CASE WHEN s."index" IS NULL THEN 'unknown_index' ELSE 'id_mismatch' END AS problem
FROM valid v LEFT JOIN seed_posts s ON s."index" = v."index"
WHERE s."index" IS NULL OR s.unique_id IS DISTINCT FROM v.unique_id"""
)
