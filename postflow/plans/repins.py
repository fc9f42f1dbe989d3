"""Re-pins: pins that posters saved from others' pins and posted as their own, on a topic of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.followers import parse_follower_count
from postflow.operators.asof import as_of_join
from postflow.operators.cleaning import without_placeholder
from postflow.operators.messages import valid_messages
from postflow.plans.common import messages
from postflow.plans.common_sql import FOLLOWERS_EXACT_SQL, VALID_MESSAGES_BODY, decoded_cte
from postflow.schema import MESSAGE_ORDER, PLACEHOLDERS
from postflow.sources.tables import read_table


def first_saves(repins: DataFrame) -> DataFrame:
    """The first valid message of every re-pin; resends and later versions do not count."""
    valid = valid_messages(repins).select("unique_id", "image_src", "poster_name", *MESSAGE_ORDER)
    first = valid.groupBy("unique_id").agg(F.min_by(F.struct("timestamp", "poster_name", "image_src"), F.struct(*MESSAGE_ORDER)).alias("_first"))
    return first.select("unique_id", "_first.*")


def credit_saves(repins: DataFrame, pins: DataFrame) -> DataFrame:
    """Every re-pin with the pin that showed the same image at the moment of saving, in its latest version then."""
    image = without_placeholder("image_src", PLACEHOLDERS["image_src"])
    poster = without_placeholder("poster_name", PLACEHOLDERS["poster_name"])
    saves = first_saves(repins).withColumns({"image_src": image, "poster_name": poster})
    shown = valid_messages(pins).select(
        image.alias("image_src"), *MESSAGE_ORDER, "unique_id", poster.alias("poster_name"), parse_follower_count(F.col("follower_count")).alias("followers")
    )
    credited = as_of_join(saves, shown, "image_src", "timestamp", MESSAGE_ORDER, alias="source")
    return credited.select(
        F.col("unique_id").alias("repin_id"),
        F.col("timestamp").alias("saved_at"),
        F.col("poster_name").alias("saved_by"),
        F.col("source.unique_id").alias("source_id"),
        F.col("source.poster_name").alias("source_poster"),
        F.col("source.followers").alias("source_followers"),
        F.col("source.timestamp").alias("source_time"),
    )


def credit_repins(spark: SparkSession, tables: str) -> DataFrame:
    """Credit every re-pin to the pin it was saved from, with that pin's poster and followers at that moment."""
    return credit_saves(read_table(spark, tables, "repin_messages"), messages(spark, tables))


CREDIT_REPINS_SQL = (
    "WITH "
    + VALID_MESSAGES_BODY
    + ", "
    + decoded_cte("repin_messages", "try(decode(value))", '"partition", "offset", "timestamp"', prefix="repin_")
    + """, saves AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY "timestamp", "partition", "offset") AS rn
                 FROM repin_decoded_ok WHERE ok) WHERE rn = 1
), matched AS (
  SELECT s.unique_id AS repin_id, v.*,
         row_number() OVER (PARTITION BY s.unique_id ORDER BY v."timestamp" DESC, v."partition" DESC, v."offset" DESC) AS rn
  FROM saves s JOIN valid v ON v.image_src = s.image_src AND v."timestamp" <= s."timestamp"
  WHERE s.image_src <> 'Image src error.'
)
SELECT s.unique_id AS repin_id, s."timestamp" AS saved_at, nullif(s.poster_name, 'User Info Error') AS saved_by,
       m.unique_id AS source_id, nullif(m.poster_name, 'User Info Error') AS source_poster, """
    + FOLLOWERS_EXACT_SQL.format(c="m.follower_count")
    + """ AS source_followers, m."timestamp" AS source_time
FROM saves s LEFT JOIN matched m ON m.repin_id = s.unique_id AND m.rn = 1"""
)
