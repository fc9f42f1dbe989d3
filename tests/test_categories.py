"""Category analytics against their reference SQL."""

from __future__ import annotations

import pytest

from postflow.plans import categories as q
from tests.conftest import assert_same_rows

CASES = [
    (q.top_categories_by_year, q.TOP_CATEGORIES_BY_YEAR_SQL),
    (q.top_categories_by_month, q.TOP_CATEGORIES_BY_MONTH_SQL),
    (q.top_categories_by_week, q.TOP_CATEGORIES_BY_WEEK_SQL),
    (q.category_of_the_year, q.CATEGORY_OF_THE_YEAR_SQL),
    (q.category_rank_changes, q.CATEGORY_RANK_CHANGES_SQL),
    (q.summarize_followers_by_category, q.SUMMARIZE_FOLLOWERS_BY_CATEGORY_SQL),
    (q.summarize_followers_global, q.SUMMARIZE_FOLLOWERS_GLOBAL_SQL),
    (q.category_media_cube, q.CATEGORY_MEDIA_CUBE_SQL),
    (q.media_mix_by_category, q.MEDIA_MIX_BY_CATEGORY_SQL),
    (q.download_rate_by_category, q.DOWNLOAD_RATE_BY_CATEGORY_SQL),
    (q.category_group_rollup, q.CATEGORY_GROUP_ROLLUP_SQL),
    (q.follower_count_histogram, q.FOLLOWER_COUNT_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    assert_same_rows(query(spark, tables), sql, tables)
