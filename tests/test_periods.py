import os

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from sourcetags.operators import periods as ops
from sourcetags.plans import periods as plans
from tests.conftest import DATA_ROOT, tables
from tests.oracle import assert_matches


def optimal_cost(x, w, k):
    """Least weighted k-means cost of sorted 1-D points, by dynamic programming."""
    n = len(x)
    cw = np.concatenate([[0], np.cumsum(w)])
    cx = np.concatenate([[0], np.cumsum(w * x)])
    cxx = np.concatenate([[0], np.cumsum(w * x * x)])

    def seg(i, j):
        sw = cw[j] - cw[i]
        sx = cx[j] - cx[i]
        return cxx[j] - cxx[i] - sx * sx / sw

    prev = np.full(n + 1, np.inf)
    prev[1:] = [seg(0, j) for j in range(1, n + 1)]
    for layer in range(1, k):
        cur = np.full(n + 1, np.inf)
        for j in range(layer + 1, n + 1):
            i = np.arange(layer, j)
            cur[j] = np.min(prev[i] + seg(i, j))
        prev = cur
    return prev[n]


def test_daily_counts_and_span_match_sql(spark):
    d = tables("0.01")
    assert assert_matches(plans.daily_counts(spark, d), plans.DAILY_COUNTS_SQL, d) > 0
    assert assert_matches(plans.date_span(spark, d), plans.DATE_SPAN_SQL, d) == 1


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def fitted(spark, request):
    # The odd tables hold repeated rows, repeated ids and NULLs in other columns.
    d = os.path.join(DATA_ROOT, request.param)
    daily = plans.daily_counts(spark, d)
    rows = sorted((r["event_date"], r["count"]) for r in daily.collect())
    model = ops.fit_periods(daily, plans.PERIODS, plans.STARTS, plans.ROUNDS)
    labelled = {r["event_date"]: r["time_period"] for r in ops.label_periods(daily, model).collect()}
    return rows, model, labelled


def test_periods_are_a_fixpoint(fitted):
    rows, model, labelled = fitted
    days = np.array([r[0].toordinal() - 719163 for r in rows], dtype=float)
    w = np.array([r[1] for r in rows], dtype=float)
    c = np.array(model.centres)
    nearest = np.abs(days[:, None] - c[None, :]).argmin(axis=1) + 1
    assert [labelled[r[0]] for r in rows] == list(nearest)
    for p in range(1, len(c) + 1):
        m = nearest == p
        assert abs((days[m] * w[m]).sum() / w[m].sum() - c[p - 1]) <= 1.0
    seq = [labelled[r[0]] for r in rows]
    assert seq == sorted(seq)


def test_cost_is_near_optimal(fitted):
    rows, model, _ = fitted
    days = np.array([r[0].toordinal() - 719163 for r in rows], dtype=float)
    w = np.array([r[1] for r in rows], dtype=float)
    best = optimal_cost(days, w, plans.PERIODS)
    assert model.cost <= 1.01 * best + 1e-6


def test_separated_bursts_are_recovered(spark):
    import datetime as dt

    base = dt.date(2021, 1, 1)
    rows = [(base + dt.timedelta(days=o + j), 5) for o in (0, 100, 200, 300) for j in range(5)]
    daily = spark.createDataFrame(rows, "event_date date, count long")
    model = ops.fit_periods(daily, 4, 3, 50)
    got = {r[0]: r[1] for r in ops.label_periods(daily, model).select("event_date", "time_period").collect()}
    assert [got[base + dt.timedelta(days=o)] for o in (0, 100, 200, 300)] == [1, 2, 3, 4]


def test_source_periods_follow_the_date_labels(spark):
    import pyarrow.parquet as pq

    from tests import bruteforce

    d = tables("0.01")
    labels = {r["event_date"]: r["time_period"] for r in plans.daily_counts_by_period(spark, d).collect()}
    rows = pq.read_table(f"{d}/incidents.parquet", columns=["source", "event_date"]).to_pylist()
    want = {(s, labels[r["event_date"]]) for r in rows for s in bruteforce.pieces(r["source"])}
    got = {(r[0], r[1]) for r in plans.tag_time_period(spark, d).collect()}
    assert got == want
    # The strict catalog, every column, with each of its sources' periods.
    from sourcetags.plans import tagging

    catalog = [tuple(r) for r in tagging.tag_catalog_strict(spark, d).collect()]
    joined = sorted(tuple(r) for r in plans.tag_catalog_strict_periods(spark, d).collect())
    assert joined == sorted((*row, period) for row in catalog for source, period in want if source == row[0]) and joined


def test_fitting_leaves_the_counting_of_days_to_many_tasks(spark, scratch):
    def seen(batches):
        open(os.path.join(scratch, str(TaskContext.get().taskAttemptId())), "w").close()
        yield from batches

    days = spark.range(0, 40, 1, 4).select(F.date_from_unix_date(F.col("id").cast("int")).alias("event_date"), F.lit(1).cast("long").alias("count"))
    model = ops.fit_periods(days.mapInArrow(seen, days.schema), k=2, n_init=1)
    assert len(model.centres) == 2 and len(os.listdir(scratch)) >= 4
