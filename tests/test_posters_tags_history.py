"""Poster, tag, history and approximate queries against reference SQL or exact answers."""

from __future__ import annotations

import math

import pytest

from postflow.plans import approx, history, posters, tags
from postflow.plans.common_sql import BASE_PINS_CTE, VALID_MESSAGES_CTE
from tests.conftest import assert_same_rows, duck

CASES = [
    (posters.accounts_without_pins, posters.ACCOUNTS_WITHOUT_PINS_SQL),
    (posters.country_category_mix, posters.COUNTRY_CATEGORY_MIX_SQL),
    (posters.pins_with_accounts, posters.PINS_WITH_ACCOUNTS_SQL),
    (posters.poster_leaderboard, posters.POSTER_LEADERBOARD_SQL),
    (posters.poster_follower_trend, posters.POSTER_FOLLOWER_TREND_SQL),
    (tags.tag_frequency, tags.TAG_FREQUENCY_SQL),
    (tags.top_tags_by_category, tags.TOP_TAGS_BY_CATEGORY_SQL),
    (tags.tag_cooccurrence, tags.TAG_COOCCURRENCE_SQL),
    (history.pin_version_history, history.PIN_VERSION_HISTORY_SQL),
    (history.pin_field_changes, history.PIN_FIELD_CHANGES_SQL),
    (history.pin_history_intervals, history.PIN_HISTORY_INTERVALS_SQL),
    (history.new_pins_per_day, history.NEW_PINS_PER_DAY_SQL),
    (history.posting_heatmap, history.POSTING_HEATMAP_SQL),
    (history.placeholder_rates_by_month, history.PLACEHOLDER_RATES_BY_MONTH_SQL),
    (history.follower_parse_failures, history.FOLLOWER_PARSE_FAILURES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    assert_same_rows(query(spark, tables), sql, tables)


def test_field_changes_with_large_time_buckets(spark, small_tables):
    # The length of the buckets that a pin's versions are split into must not change the result.
    small = history.pin_field_changes(spark, small_tables, bucket_micros=30 * 24 * 3_600_000_000)
    assert_same_rows(small, history.PIN_FIELD_CHANGES_SQL, small_tables)


def test_heavy_hitter_tags_meet_their_bounds(spark, tables):
    exact = {r[0]: (r[1], r[2]) for r in duck(tags.APPROX_TOP_TAG_COUNTS_SQL, tables)}
    got = {r["tag"]: r["mentions_estimate"] for r in tags.approx_top_tags(spark, tables).collect()}
    total = next(iter(exact.values()))[1] if exact else 0
    for tag, (mentions, _) in exact.items():
        if mentions >= 0.01 * total:
            assert tag in got
        if mentions < 0.005 * total:
            assert tag not in got
    for tag, estimate in got.items():
        assert exact[tag][0] <= estimate <= exact[tag][0] + 0.001 * total


def test_distinct_poster_estimates_are_close(spark, tables):
    sql = VALID_MESSAGES_CTE + """
SELECT category, count(*) AS messages,
       count(DISTINCT CASE WHEN poster_name <> 'User Info Error' THEN poster_name END) AS posters
FROM valid GROUP BY category"""
    exact = {r[0]: (r[1], r[2]) for r in duck(sql, tables)}
    got = approx.approx_distinct_posters_by_category(spark, tables).collect()
    assert len(got) == len(exact)
    for row in got:
        messages, posters_exact = exact[row["category"]]
        assert row["messages"] == messages
        assert abs(row["posters_estimate"] - posters_exact) <= 0.1 * posters_exact + 2


def test_follower_quantiles_within_rank_error(spark, tables):
    sql = BASE_PINS_CTE + " SELECT category, list(followers ORDER BY followers) FROM base WHERE followers IS NOT NULL GROUP BY category"
    values = {r[0]: r[1] for r in duck(sql, tables)}
    got = approx.approx_follower_quantiles(spark, tables).collect()
    assert len(got) == len(values)
    for row in got:
        vals = values[row["category"]]
        n = len(vals)
        assert row["counted"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[name]]
            assert ranks, f"{name} is not one of the values"
            assert any(abs(r - target) <= slack for r in ranks)


def test_misra_gries_with_few_counters(spark):
    from postflow.operators.heavy_hitters import heavy_hitters

    # Made-up stream: 'a' is 30%, 'b' 10%, then 600 values seen 1 time each, over 8 partitions.
    values = ["a"] * 300 + ["b"] * 100 + [f"v{i}" for i in range(600)]
    df = spark.createDataFrame([(v,) for v in values], "x string").repartition(8)
    got = {r["x"]: r["count"] for r in heavy_hitters(df, "x", support=0.05, counters=40).collect()}
    assert got == {"a": 300, "b": 100}
