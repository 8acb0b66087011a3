import pytest

from sourcetags.plans import tagging as plans
from tests.conftest import tables
from tests.oracle import assert_matches

CASES = [
    (plans.source_shares, plans.SOURCE_SHARES_SQL),
    (plans.source_shares_by_year, plans.SOURCE_SHARES_BY_YEAR_SQL),
    (plans.source_focus_drift, plans.SOURCE_FOCUS_DRIFT_SQL),
    (plans.majority_tags_default, plans.MAJORITY_TAGS_SQL),
    (plans.catalog, plans.TAG_SOURCES_SQL),
    (plans.tag_catalog_strict, plans.TAG_CATALOG_STRICT_SQL),
    (plans.tag_coverage, plans.TAG_COVERAGE_SQL),
    (plans.tag_sources_current, plans.TAG_SOURCES_CURRENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql):
    n = assert_matches(job(spark, tables("0.01")), sql, tables("0.01"))
    assert n > 0


def test_saved_catalog_round_trips(spark):
    d = tables("0.001")
    assert_matches(plans.tag_sources(spark, d), plans.TAG_SOURCES_SQL, d)


@pytest.mark.parametrize(
    "job,sql",
    [(plans.count_matrix_types, plans.COUNT_MATRIX_SQL), (plans.share_matrix_countries, plans.SHARE_MATRIX_SQL)],
    ids=["count_matrix", "share_matrix"],
)
def test_matrices_match_sql(spark, job, sql):
    assert assert_matches(job(spark, tables("0.01")), sql, tables("0.01")) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wide_export_matches_python(spark, folder):
    import os
    from collections import Counter, defaultdict

    import pyarrow.parquet as pq

    from sourcetags.functions.columns import clean_name
    from tests import bruteforce
    from tests.conftest import DATA_ROOT

    d = os.path.join(DATA_ROOT, folder)
    rows = pq.read_table(f"{d}/incidents.parquet", columns=["source", "country"]).to_pylist()
    counts = defaultdict(Counter)
    for r in rows:
        for s in bruteforce.pieces(r["source"]):
            counts[s][r["country"]] += 1
    countries = sorted({r["country"] for r in rows if r["country"] is not None})
    got = {r["source_singular"]: r for r in plans.country_profile_export(spark, d).collect()}
    assert set(got) == set(counts)
    for s, c in counts.items():
        total = sum(c.values())
        assert got[s]["total"] == total
        for v in countries:
            assert got[s][clean_name(v)] == c[v]
            assert got[s][clean_name(v) + "_pct"] == c[v] / total


@pytest.mark.parametrize("dim", ["country", "sub_event_type"])
def test_wide_from_profile_equals_wide_from_rows(spark, dim):
    from sourcetags.operators.expand import expand_sources
    from sourcetags.operators.profile import value_profile, wide_from_profile, wide_profile
    from sourcetags.sources.tables import read_events

    expanded = expand_sources(read_events(spark, tables("0.01")))
    a = wide_profile(expanded, dim)
    b = wide_from_profile(value_profile(expanded), dim)
    # Nullability may differ (count_if is never NULL, a sum may be); names and types may not.
    assert [(f.name, f.dataType) for f in a.schema] == [(f.name, f.dataType) for f in b.schema]
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_focus_drift_ties_and_null_years(spark):
    from sourcetags.operators.expand import expand_sources
    from sourcetags.operators.profile import focus_drift, value_profile

    # Rows made up for the test: in 2020 a tie between two countries (the smaller
    # name is the top), in 2021 one clear country, in 2022 only NULL countries.
    rows = [
        (2020, "Wire", "Varneth", "Attack"),
        (2020, "Wire", "Calmora", "Attack"),
        (2021, "Wire", "Varneth", "Attack"),
        (2021, "Wire", "Varneth", "Attack"),
        (2022, "Wire", None, "Attack"),
    ]
    events = spark.createDataFrame(rows, "year int, source string, country string, sub_event_type string")
    prof = value_profile(expand_sources(events), ("country", "sub_event_type"), by=("year",))
    got = {r.dimension: r for r in focus_drift(prof).collect()}
    c = got["country"]
    assert (c.years, c.distinct_tops, c.first_year, c.first_top, c.last_year, c.last_top, c.drifted) == (
        2, 2, 2020, "Calmora", 2021, "Varneth", True
    )
    t = got["sub_event_type"]
    assert (t.years, t.distinct_tops, t.drifted) == (3, 1, False)


def test_wide_profile_takes_any_number_of_values(spark):
    from sourcetags.operators.profile import wide_profile

    df = spark.range(5001).selectExpr("'S' AS source_singular", "concat('v', id) AS country").unionAll(
        spark.createDataFrame([("T", "v7"), ("T", None)], "source_singular string, country string"))
    rows = {r.source_singular: r for r in wide_profile(df, "country").collect()}
    assert len(rows["S"]) == 2 * 5001 + 2 and rows["S"]["v5000"] == 1 and rows["S"]["total"] == 5001
    assert (rows["T"]["v7"], rows["T"]["v8"], rows["T"]["total"], rows["T"]["v7_pct"]) == (1, 0, 2, 0.5)
