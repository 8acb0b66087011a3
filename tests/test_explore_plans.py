import pytest

from sourcetags.plans import explore as plans
from tests.conftest import tables
from tests.oracle import assert_matches

CASES = [
    (plans.filter_events, plans.FILTER_EVENTS_SQL),
    (plans.search_events, plans.SEARCH_EVENTS_SQL),
    (plans.sample_excluding, plans.SAMPLE_EXCLUDING_SQL),
    (plans.search_source_names, plans.SEARCH_SOURCE_NAMES_SQL),
    (plans.keyword_examples, plans.KEYWORD_EXAMPLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql):
    n = assert_matches(job(spark, tables("0.01")), sql, tables("0.01"))
    assert n > 0


def test_lookup_returns_every_version(spark):
    from pyspark.sql import functions as F

    d = tables("0.01")
    ids = spark.read.parquet(f"{d}/incidents.parquet").select("data_id").where(F.col("data_id") % 50 == 3)
    got = plans.lookup_events(spark, d, ids)
    want = spark.read.parquet(f"{d}/incidents.parquet").where(F.col("data_id") % 50 == 3)
    assert got.count() == want.count() > 0


def test_sample_is_sorted_by_its_own_order(spark):
    from sourcetags.operators.explore import sample_excluding

    # Two invented versions of one event whose regions sort the other way round than their sources.
    df = spark.createDataFrame([(1, "North", "B", "x"), (1, "South", "A", "x")], "data_id long, region string, source string, kind string")
    rows = sample_excluding(df, ["data_id", "region", "source"], {}, 5, ["data_id", "source", "region"]).collect()
    assert [tuple(r) for r in rows] == [(1, 1, "South", "A"), (2, 1, "North", "B")]
