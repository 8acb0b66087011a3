import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from sourcetags.plans import approx as plans
from tests import bruteforce
from tests.conftest import DATA_ROOT, tables


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def exact(request):
    # The odd tables hold NULL source lists and values, repeated rows and repeated ids.
    folder = os.path.join(DATA_ROOT, request.param)
    rows = pq.read_table(f"{folder}/incidents.parquet", columns=["source", "country", "sub_event_type"]).to_pylist()
    uses = Counter()
    per_value = {}
    for r in rows:
        for s in bruteforce.pieces(r["source"]):
            uses[s] += 1
            for d in ("country", "sub_event_type"):
                per_value.setdefault((d, r[d]), set()).add(s)
    return folder, uses, {k: len(v) for k, v in per_value.items()}


def test_distinct_sources_within_error(spark, exact):
    d, _, want = exact
    got = {(r[0], r[1]): r[2] for r in plans.approx_sources_per_value(spark, d).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= max(2, 0.1 * v), (k, got[k], v)


def test_percentiles_within_error(spark, exact):
    d, uses, _ = exact
    totals = sorted(uses.values())
    n = len(totals)
    for p, t in plans.approx_source_total_percentiles(spark, d).collect():
        assert t in uses.values()
        assert sum(x <= t for x in totals) / n >= p - 0.01
        assert sum(x < t for x in totals) / n <= p + 0.01


def test_top_sources_within_error(spark, exact):
    d, uses, _ = exact
    m = sum(uses.values())
    got = plans.approx_top_sources(spark, d).collect()
    k = min(10, len(uses))
    tenth = sorted(uses.values(), reverse=True)[k - 1]
    assert [r["rank"] for r in got] == list(range(1, k + 1))
    for r in got:
        assert abs(r["count"] - uses[r["source_singular"]]) <= 0.001 * m
        assert uses[r["source_singular"]] >= tenth - 0.002 * m


def test_top_sources_are_the_exact_top_ten(spark):
    from tests.oracle import assert_matches

    d = tables("0.01")
    assert assert_matches(plans.approx_top_sources(spark, d), plans.APPROX_TOP_SOURCES_SQL, d) == 10
