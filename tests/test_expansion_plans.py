import pytest

from sourcetags.plans import expansion as plans
from tests.conftest import tables
from tests.oracle import assert_matches

CASES = [
    (plans.expand_sources_all, plans.EXPAND_SOURCES_SQL),
    (plans.source_totals_all, plans.SOURCE_TOTALS_SQL),
    (plans.expansion_check, plans.EXPANSION_CHECK_SQL),
    (plans.source_mentions, plans.SOURCE_MENTIONS_SQL),
    (plans.source_set_counts, plans.SOURCE_SET_COUNTS_SQL),
    (plans.sources_per_event, plans.SOURCES_PER_EVENT_SQL),
    (plans.sources_per_event_capped, plans.SOURCES_PER_EVENT_CAPPED_SQL),
    (plans.distinct_values, plans.DISTINCT_VALUES_SQL),
    (plans.substring_join, plans.SUBSTRING_JOIN_SQL),
    (plans.match_audit, plans.MATCH_AUDIT_SQL),
    (plans.duplicate_audit, plans.DUPLICATE_AUDIT_SQL),
    (plans.top_sources, plans.TOP_SOURCES_SQL),
    (plans.top_source_sets, plans.TOP_SOURCE_SETS_SQL),
    (plans.top_source_scales, plans.TOP_SOURCE_SCALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql):
    n = assert_matches(job(spark, tables("0.01")), sql, tables("0.01"))
    assert n > 0


def test_position_rows_are_as_short_as_the_needles(spark):
    from sourcetags.operators import substrings

    # Made-up texts: one long, one that ends in a needle.
    texts = spark.createDataFrame([(1, "x" * 3000 + "needle" + "y" * 3000), (2, "a needle"), (3, "ne")], "id long, text string")
    needles = spark.createDataFrame([("needle",), ("ne",)], "n string")
    stats = substrings.needle_stats(needles, "n")
    rows = substrings.text_pieces(texts, "text", stats)
    assert "text" not in rows.columns and max(len(r._near) for r in rows.select("_near").collect()) <= 2 * len("needle") + 1
    found = substrings.find_all(texts, "text", substrings.keyed_needles(needles, "n"), "n", stats)
    assert sorted((r.id, r.n, r.start) for r in found.collect()) == [
        (1, "ne", 3001), (1, "needle", 3001), (2, "ne", 3), (2, "needle", 3), (3, "ne", 1)]
