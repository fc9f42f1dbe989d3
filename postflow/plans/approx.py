"""Approximate aggregates: distinct posters and follower-count quantiles.

Both use Spark's mergeable sketches -- HyperLogLog++ (``approx_count_distinct``) and the
Greenwald-Khanna quantile summary (``percentile_approx``) -- so per-task partial results are
small and combine exactly like ordinary partial aggregates, whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.plans.common import base_pins, valid
from postflow.plans.posters import poster

DISTINCT_RSD = 0.02
QUANTILE_ACCURACY = 10_000


def approx_distinct_posters_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Valid messages per category, exactly, and an estimate of their distinct posters."""
    msgs = valid(spark, tables)
    return msgs.groupBy("category").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct(poster(), DISTINCT_RSD).alias("posters_estimate"),
    )


def approx_follower_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of follower counts per category.

    With an accuracy of 10,000 the rank error is at most 0.01% of the values counted.
    """
    base = base_pins(spark, tables, ["category", "follower_count"]).where(F.col("followers").isNotNull())
    q = F.percentile_approx("followers", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_category = base.groupBy("category").agg(F.count(F.lit(1)).alias("counted"), q.alias("_q"))
    return per_category.select(
        "category",
        "counted",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
