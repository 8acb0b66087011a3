import pytest

from sourcetags.plans import reach as plans
from tests.conftest import tables
from tests.oracle import assert_matches

CASES = [
    (plans.source_country_counts, plans.SOURCE_COUNTRY_COUNTS_SQL),
    (plans.source_region_counts, plans.SOURCE_REGION_COUNTS_SQL),
    (plans.source_reach, plans.SOURCE_REACH_SQL),
    (plans.reach_summary, plans.REACH_SUMMARY_SQL),
    (plans.source_country_lists, plans.SOURCE_COUNTRY_LISTS_SQL),
    (plans.source_region_lists, plans.SOURCE_REGION_LISTS_SQL),
    (plans.sources_covering_value, plans.SOURCES_COVERING_VALUE_SQL),
    (plans.sources_covering_all, plans.SOURCES_COVERING_ALL_SQL),
    (plans.country_region_counts, plans.COUNTRY_REGION_COUNTS_SQL),
    (plans.country_region_share, plans.COUNTRY_REGION_SHARE_SQL),
    (plans.small_country_share, plans.SMALL_COUNTRY_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql):
    n = assert_matches(job(spark, tables("0.01")), sql, tables("0.01"))
    assert n > 0
