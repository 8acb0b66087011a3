"""Laws that hold for any input, checked on generated event tables."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sourcetags.operators import audit
from sourcetags.operators.calibration import threshold_sweep
from sourcetags.operators.expand import expand_sources
from sourcetags.operators.profile import value_profile
from sourcetags.operators.tagging import DEFAULT_RULES, TagRule, tag_catalog
from sourcetags.plans.tagging import tag_coverage_counts
from tests.oracle import normalise

# Invented names, some inside others, with padding and case variants.
NAMES = ["Today", "Calmora Today", "today", "Wire", " Wire\t", "Ost News", "100% Post", " Nord"]
COUNTRIES = ["Calmora", "Varneth", "Isles of Merrow, N.", None]
TYPES = ["Peaceful protest", "Attack", None]

source_lists = st.one_of(
    st.none(),
    st.lists(st.sampled_from(NAMES), min_size=1, max_size=4).map(lambda xs: ";".join(xs)),
    st.just(""),
    st.lists(st.sampled_from(NAMES), min_size=1, max_size=3).map(lambda xs: "; ".join(xs) + ";"),
)
rows = st.lists(st.tuples(source_lists, st.sampled_from(COUNTRIES), st.sampled_from(TYPES)), min_size=1, max_size=40)
SCHEMA = "source string, country string, sub_event_type string"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows)
def test_shares_sum_to_one(spark, data):
    prof = value_profile(expand_sources(spark.createDataFrame(data, SCHEMA))).collect()
    sums = defaultdict(float)
    for r in prof:
        sums[(r.source_singular, r.dimension)] += r.pct
    assert all(abs(v - 1.0) < 1e-9 for v in sums.values())


@SETTINGS
@given(rows)
def test_exact_members_of_substring_pairs_are_the_expansion(spark, data):
    events = spark.createDataFrame(data, SCHEMA)
    pairs = audit.substring_join(events)
    members = {
        (r.source, r.source_singular)
        for r in expand_sources(events).where(F.col("source_singular") != "").select("source", "source_singular").distinct().collect()
    }
    got = {(r.source, r.source_singular) for r in pairs.collect()}
    assert members <= got
    for s, n in got:
        assert n.lower() in s.lower()
    audit_row = audit.match_audit(pairs).collect()[0]
    assert audit_row.match_count == len(members)


@SETTINGS
@given(rows)
def test_substring_pairs_equal_brute_force(spark, data):
    events = spark.createDataFrame(data, SCHEMA)
    strings = {r[0] for r in data if r[0] is not None}
    names = {p.strip() for s in strings for p in s.split(";")} - {""}
    want = {(s, n) for s in strings for n in names if n.lower() in s.lower()}
    assert {(r.source, r.source_singular) for r in audit.substring_join(events).collect()} == want


@SETTINGS
@given(rows, st.floats(min_value=0.51, max_value=1.0))
def test_majority_share_gives_at_most_one_tag(spark, data, share):
    rules = (TagRule("country", 1, 1000, share), TagRule("sub_event_type", 1, 1000, share))
    cat = tag_catalog(value_profile(expand_sources(spark.createDataFrame(data, SCHEMA))), rules)
    assert cat.groupBy("source_singular").count().where("count > 1").count() == 0


@SETTINGS
@given(rows)
def test_coverage_classes_partition_sources(spark, data):
    events = spark.createDataFrame(data, SCHEMA)
    prof = value_profile(expand_sources(events))
    c = tag_coverage_counts(tag_catalog(prof, DEFAULT_RULES)).collect()[0]
    n = expand_sources(events).select("source_singular").distinct().count()
    assert c.both_tags + c.no_tags + c.country_only + c.event_type_only == n


@SETTINGS
@given(rows)
def test_sweep_never_rises(spark, data):
    prof = value_profile(expand_sources(spark.createDataFrame(data, SCHEMA)))
    cells = {(r.dimension, r.floor, r.i): r["values"] for r in threshold_sweep(spark, prof).collect()}
    for (d, f, i), v in cells.items():
        if i < 100:
            assert cells[(d, f, i + 1)] <= v
        if f < 10:
            assert cells[(d, f + 2, i)] <= v


@SETTINGS
@given(rows, st.integers(min_value=1, max_value=7))
def test_partitioning_does_not_change_the_catalog(spark, data, parts):
    events = spark.createDataFrame(data, SCHEMA)
    one = tag_catalog(value_profile(expand_sources(events.coalesce(1))), DEFAULT_RULES)
    many = tag_catalog(value_profile(expand_sources(events.repartition(parts))), DEFAULT_RULES)
    assert normalise(one.collect()) == normalise(many.collect())


def test_substring_pairs_equal_without_broadcast(spark, monkeypatch):
    from sourcetags.operators import substrings

    # Rows made up for the test; a zero bound forces the shuffled hash join.
    data = [("Calmora Today; Wire", "Calmora", "Attack"), ("today;Ost News", None, None), ("100% Post", "Varneth", "Attack")]
    events = spark.createDataFrame(data, SCHEMA)
    broadcast = {(r.source, r.source_singular) for r in audit.substring_join(events).collect()}
    monkeypatch.setattr(substrings, "MAX_BROADCAST_NEEDLES", 0)
    shuffled = {(r.source, r.source_singular) for r in audit.substring_join(events).collect()}
    strings = {r[0] for r in data}
    names = {p.strip() for s in strings for p in s.split(";")} - {""}
    assert broadcast == shuffled == {(s, n) for s in strings for n in names if n.lower() in s.lower()}
