import pytest

from sourcetags.plans import calibration as plans
from tests.conftest import tables
from tests.oracle import assert_matches

CASES = [
    (plans.threshold_sweep, plans.THRESHOLD_SWEEP_SQL),
    (plans.share_stats, plans.SHARE_STATS_SQL),
    (plans.share_exceedance, plans.SHARE_EXCEEDANCE_SQL),
    (plans.preset_tag_counts, plans.PRESET_TAG_COUNTS_SQL),
    (plans.tagged_values, plans.TAGGED_VALUES_SQL),
    (plans.untagged_values, plans.UNTAGGED_VALUES_SQL),
    (plans.coverage_status, plans.COVERAGE_STATUS_SQL),
    (plans.source_volume_histogram, plans.SOURCE_VOLUME_HISTOGRAM_SQL),
    (plans.source_reach_catalog, plans.SOURCE_REACH_CATALOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql):
    n = assert_matches(job(spark, tables("0.01")), sql, tables("0.01"))
    assert n > 0
