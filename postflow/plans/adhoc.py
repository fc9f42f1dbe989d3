"""Ad-hoc SQL over the cleaned tables and the other stores, registered as named views.

Analysts query the cleaned batch table, the stream table and tables from other stores together in
one statement; Spark plans the joins across sources. ``run_sql`` registers any DataFrames under
the given names and runs a statement over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.plans.archive import archive_listing, decode_archive, snapshot_from_decoded
from postflow.plans.common import valid
from postflow.sources.tables import read_table
from postflow.streaming.jobs import cleaned_rows

EXAMPLE_SQL = """
SELECT c.group_name, a.country_code, count(*) AS pins, count(DISTINCT b.category) AS categories,
       sum(b.follower_count) AS followers,
       sum(CASE WHEN s.unique_id IS NOT NULL THEN 1 ELSE 0 END) AS pins_with_messages
FROM batch_pins b
LEFT JOIN (SELECT DISTINCT unique_id, poster_name FROM stream_pins) s ON s.unique_id = b.unique_id
LEFT JOIN category_catalog c ON c.category = b.category
LEFT JOIN (SELECT poster_name, min(country_code) AS country_code FROM poster_accounts GROUP BY poster_name) a
       ON a.poster_name = s.poster_name
GROUP BY c.group_name, a.country_code
"""


def run_sql(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame of ``views`` as a temporary view under its name and run ``sql``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def analyst_views(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """The named tables analysts query: batch_pins, stream_pins, poster_accounts, category_catalog."""
    return {
        "batch_pins": snapshot_from_decoded(decode_archive(archive_listing(spark, tables))),
        "stream_pins": cleaned_rows(valid(spark, tables)),
        "poster_accounts": read_table(spark, tables, "poster_accounts"),
        "category_catalog": read_table(spark, tables, "category_catalog"),
    }


def adhoc_sql(spark: SparkSession, tables: str, sql: str = EXAMPLE_SQL) -> DataFrame:
    """Run analyst SQL (by default a cross-store example) over the analyst views."""
    return run_sql(spark, sql, **analyst_views(spark, tables))
