"""Poster analytics: accounts, countries, leaderboards and follower history.

Poster names link pins to accounts held in another store (``poster_accounts``). Names are
compared as exact text; the placeholder ``User Info Error`` stands for an unknown poster. A few
posters account for a large share of pins, so pin-level rows are aggregated per poster before
they meet the account table wherever the result allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.followers import parse_follower_count
from postflow.functions.timeparts import utc_month_start
from postflow.plans.common import base_pins, valid
from postflow.plans.common_sql import BASE_PINS_CTE, FOLLOWERS_EXACT_SQL, VALID_MESSAGES_CTE
from postflow.schema import NO_POSTER
from postflow.sources.tables import read_table


def poster(col: str = "poster_name") -> Column:
    """The poster name with the unknown-poster placeholder turned into NULL."""
    return F.when(F.col(col) != F.lit(NO_POSTER), F.col(col))


def accounts_without_pins(spark: SparkSession, tables: str) -> DataFrame:
    """Accounts whose poster_name is the poster_name of no valid message."""
    names = valid(spark, tables).select("poster_name").distinct()
    accounts = read_table(spark, tables, "poster_accounts")
    return accounts.join(names, "poster_name", "left_anti").select("account_id", "poster_name", "created_at")


def country_category_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Base pins per poster country and category; a pin is attributed only when its poster
    name belongs to exactly one account, otherwise its country is NULL."""
    base = base_pins(spark, tables, ["category", "poster_name"])
    per_name = base.groupBy("poster_name", "category").agg(F.count(F.lit(1)).alias("pins"))
    accounts = read_table(spark, tables, "poster_accounts")
    unique_names = (
        accounts.groupBy("poster_name")
        .agg(F.count(F.lit(1)).alias("_accounts"), F.first("country_code").alias("country_code"))
        .where(F.col("_accounts") == 1)
        .select("poster_name", "country_code")
    )
    joined = per_name.join(unique_names, "poster_name", "left")
    mix = joined.groupBy("country_code", "category").agg(F.sum("pins").cast("bigint").alias("pins"))
    country_total = F.sum("pins").over(Window.partitionBy("country_code"))
    return mix.withColumn("share", (F.col("pins") / country_total).cast("double"))


def pins_with_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Base pins enriched with every account of the same poster name (federated join).

    Pins with no matching account, or an unknown poster, appear once with NULL account columns.
    The join is a sort-merge or broadcast join chosen by the planner; adaptive execution splits
    a poster name with very many pins across tasks (skew join).

    A name can have many pins and many accounts, so the result can be much larger than both tables. The
    pins of a name go into the join one after the other: the accounts then repeat in the same order, which
    columnar files store in little room.
    """
    base = base_pins(spark, tables, ["category", "poster_name", "follower_count"]).withColumn("_name", poster())
    base = base.select("unique_id", "category", "poster_name", "followers", "_name").sortWithinPartitions("_name", "unique_id").checkpoint()
    accounts = read_table(spark, tables, "poster_accounts").select(
        F.col("poster_name").alias("_name"), "account_id", "country_code", "is_business", "created_at"
    )
    joined = base.join(accounts, "_name", "left")
    return joined.select(
        "unique_id",
        "category",
        "poster_name",
        F.col("followers").alias("follower_count"),
        "account_id",
        "country_code",
        "is_business",
        "created_at",
    )


def poster_leaderboard(spark: SparkSession, tables: str, top: int = 100) -> DataFrame:
    """The posters with the most base pins, ranks 1 to ``top`` with all ties kept.

    Ranks are worked out on the ``top`` largest distinct pin counts, so tied posters never meet in one task.
    """
    base = base_pins(spark, tables, ["poster_name", "follower_count"]).withColumn("poster_name", poster())
    per_poster = (
        base.where(F.col("poster_name").isNotNull())
        .groupBy("poster_name")
        .agg(F.count(F.lit(1)).alias("pins"), F.max("followers").alias("followers"))
        .checkpoint()
    )
    sizes = per_poster.groupBy("pins").agg(F.count(F.lit(1)).alias("_posters")).orderBy(F.desc("pins")).limit(top)
    ahead = F.sum("_posters").over(Window.orderBy(F.desc("pins")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = sizes.select("pins", (F.coalesce(ahead, F.lit(0)) + 1).cast("int").alias("poster_rank"))
    leaders = per_poster.join(F.broadcast(ranks.where(F.col("poster_rank") <= top)), "pins")
    return leaders.select("poster_rank", "poster_name", "pins", "followers")


def poster_follower_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Per poster and UTC month: follower-count reports, highest, lowest and latest value."""
    msgs = valid(spark, tables).select(
        poster().alias("poster_name"),
        parse_follower_count(F.col("follower_count")).alias("followers"),
        "timestamp",
        "partition",
        "offset",
    )
    reported = F.col("followers").isNotNull()
    order = F.when(reported, F.struct("timestamp", "partition", "offset"))
    return (
        msgs.where(F.col("poster_name").isNotNull())
        .groupBy(utc_month_start(F.col("timestamp")).alias("month"), "poster_name")
        .agg(
            F.count("followers").alias("reports"),
            F.max("followers").alias("highest"),
            F.min("followers").alias("lowest"),
            F.max_by(F.col("followers"), order).alias("latest"),
        )
    )


ACCOUNTS_WITHOUT_PINS_SQL = (
    VALID_MESSAGES_CTE
    + """
SELECT account_id, poster_name, created_at FROM poster_accounts a
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.poster_name = a.poster_name)"""
)

COUNTRY_CATEGORY_MIX_SQL = (
    BASE_PINS_CTE
    + """, single AS (
  SELECT poster_name, any_value(country_code) AS country_code FROM poster_accounts
  GROUP BY poster_name HAVING count(*) = 1
), mix AS (
  SELECT s.country_code, b.category, count(*) AS pins
  FROM base b LEFT JOIN single s ON s.poster_name = b.poster_name GROUP BY 1, 2
)
SELECT country_code, category, pins, CAST(pins AS DOUBLE) / sum(pins) OVER (PARTITION BY country_code) AS share
FROM mix"""
)

PINS_WITH_ACCOUNTS_SQL = (
    BASE_PINS_CTE
    + """
SELECT b.unique_id, b.category, b.poster_name, b.followers AS follower_count, a.account_id,
       a.country_code, a.is_business, a.created_at
FROM base b LEFT JOIN poster_accounts a
  ON a.poster_name = b.poster_name AND b.poster_name <> 'User Info Error'"""
)

POSTER_LEADERBOARD_SQL = (
    BASE_PINS_CTE
    + """, per_poster AS (
  SELECT poster_name, count(*) AS pins, max(followers) AS followers FROM base
  WHERE poster_name IS NOT NULL AND poster_name <> 'User Info Error' GROUP BY poster_name
), ranked AS (
  SELECT CAST(rank() OVER (ORDER BY pins DESC) AS INTEGER) AS poster_rank, * FROM per_poster
)
SELECT * FROM ranked WHERE poster_rank <= 100"""
)

POSTER_FOLLOWER_TREND_SQL = (
    VALID_MESSAGES_CTE
    + """, msgs AS (
  SELECT CAST(date_trunc('month', "timestamp" AT TIME ZONE 'UTC') AS DATE) AS month, poster_name,
         """
    + FOLLOWERS_EXACT_SQL.format(c="follower_count")
    + """ AS followers, "timestamp", "partition", "offset"
  FROM valid WHERE poster_name <> 'User Info Error'
)
SELECT month, poster_name, count(followers) AS reports, max(followers) AS highest, min(followers) AS lowest,
       arg_max(followers, ("timestamp", "partition", "offset")) FILTER (WHERE followers IS NOT NULL) AS latest
FROM msgs GROUP BY month, poster_name"""
)
