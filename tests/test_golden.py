"""Small hand-built inputs with known answers, including odd rows."""

import pytest
from pyspark.sql import functions as F

from sourcetags.functions.columns import clean_name
from sourcetags.operators import audit, expand, explore
from sourcetags.operators.calibration import threshold_sweep
from sourcetags.operators.expand import expand_sources
from sourcetags.operators.profile import value_profile
from sourcetags.operators.tagging import DEFAULT_RULES, TagRule, majority_tags, source_catalog, tag_catalog

SCHEMA = "source string, country string, sub_event_type string"

# Twelve invented events that cite the Harbour Post, three of them with other papers: nine
# strikes and three marches, ten in Varneth and two in Ostrelia.
HARBOUR_POST = [
    ("Harbour Post", "Varneth", "Strike"),
    ("Harbour Post; Quay Radio", "Varneth", "Strike"),
    *[("Harbour Post", "Varneth", "Strike")] * 5,
    ("Hill Gazette; Harbour Post; Quay Radio", "Varneth", "March"),
    ("Harbour Post", "Varneth", "March"),
    ("Mill Observer; Harbour Post", "Varneth", "March"),
    *[("Harbour Post", "Ostrelia", "Strike")] * 2,
]


def test_one_source_end_to_end(spark):
    events = spark.createDataFrame(HARBOUR_POST, SCHEMA)
    profile = {
        (r.source_singular, r.dimension, r.value): (r.cnt, r.total, r.pct)
        for r in value_profile(expand_sources(events)).collect()
    }
    assert profile[("Harbour Post", "sub_event_type", "Strike")] == (9, 12, 0.75)
    assert profile[("Harbour Post", "country", "Ostrelia")] == (2, 12, 2 / 12)
    assert profile[("Quay Radio", "sub_event_type", "March")] == (1, 2, 0.5)
    catalog = {r.source_singular: r.asDict() for r in source_catalog(events, DEFAULT_RULES).collect()}
    assert sorted(catalog) == ["Harbour Post", "Hill Gazette", "Mill Observer", "Quay Radio"]
    # Three in four events are enough for a type, ten in twelve too few for a country.
    assert catalog.pop("Harbour Post") == {
        "source_singular": "Harbour Post", "country": None, "country_total": None, "country_pct": None,
        "sub_event_type": "Strike_majority", "sub_event_type_total": 9, "sub_event_type_pct": 0.75,
    }
    assert all(r["country"] is None and r["sub_event_type"] is None for r in catalog.values())


@pytest.mark.parametrize(
    "value,label",
    [("Guinea-Bissau", "Guinea_Bissau"), ("Virgin Islands, U.S.", "Virgin_Islands_US"),
     ("Remote explosive/landmine/IED", "Remote_explosive_landmine_IED")],
)
def test_labels(spark, value, label):
    events = spark.createDataFrame([("X", value, "t")] * 5, SCHEMA)
    tags = majority_tags(value_profile(expand_sources(events)), DEFAULT_RULES).where(F.col("dimension") == "country")
    assert [r.label for r in tags.collect()] == [label + "_majority"]
    assert clean_name(value) == label


def _sources_with_totals(spark, totals, dim):
    rows = []
    for i, t in enumerate(totals):
        rows += [(f"src{i}", "Calmora" if dim == "country" else None, "Attack" if dim != "country" else None)] * t
    return spark.createDataFrame(rows, SCHEMA)


def test_country_bounds_are_inclusive(spark):
    events = _sources_with_totals(spark, [2, 3, 250, 251], "country")
    tags = majority_tags(value_profile(expand_sources(events)), DEFAULT_RULES).where(F.col("dimension") == "country")
    assert sorted(r.total for r in tags.collect()) == [3, 250]


def test_type_bounds_are_inclusive(spark):
    events = _sources_with_totals(spark, [4, 5, 83, 84], "type")
    tags = majority_tags(value_profile(expand_sources(events)), DEFAULT_RULES).where(F.col("dimension") == "sub_event_type")
    assert sorted(r.total for r in tags.collect()) == [5, 83]


def test_even_split_at_half_gives_two_tags(spark):
    events = spark.createDataFrame([("X", "A", "t")] * 5 + [("X", "B", "t")] * 5, SCHEMA)
    rules = (TagRule("country", 1, 100, 0.5), TagRule("sub_event_type", 1, 100, 0.5))
    cat = tag_catalog(value_profile(expand_sources(events)), rules).collect()
    assert sorted(r.country for r in cat) == ["A_majority", "B_majority"]


def test_null_counts_in_total_but_is_never_tagged(spark):
    events = spark.createDataFrame([("X", "A", "t")] * 9 + [("X", None, "t")], SCHEMA)
    cat = source_catalog(events, DEFAULT_RULES).collect()
    assert cat[0].country == "A_majority" and cat[0].country_pct == 0.9
    only_null = spark.createDataFrame([("Y", None, None)] * 5, SCHEMA)
    assert source_catalog(only_null, DEFAULT_RULES).collect()[0].country is None


def test_expansion_edge_cases(spark):
    # Invented lists with repeats, case, trailing separators, padding and a percent sign.
    rows = [("A; A",), ("a; A",), ("A;",), ("\tB ; C ",), ("100% News",), (None,), ("",)]
    df = spark.createDataFrame(rows, "source string")
    got = sorted((r.source, r.source_singular) for r in expand_sources(df).collect())
    assert got == sorted([
        ("A; A", "A"), ("a; A", "a"), ("a; A", "A"), ("A;", "A"), ("A;", ""),
        ("\tB ; C ", "B"), ("\tB ; C ", "C"), ("100% News", "100% News"), ("", ""),
    ])


def test_substring_pairs_and_audit(spark):
    events = spark.createDataFrame([("Today",), ("Quay Today",)], "source string")
    pairs = audit.substring_join(events)
    assert sorted(tuple(r) for r in pairs.collect()) == [("Quay Today", "Quay Today"), ("Quay Today", "Today"), ("Today", "Today")]
    r = audit.match_audit(pairs).collect()[0]
    assert (r.match_count, r.mismatch_count) == (2, 1)


def test_mention_and_set_rules(spark):
    events = spark.createDataFrame([("A;B",), ("A; B",), ("B; A",), ("A; A",)], "source string")
    mentions = {r.source: r["count"] for r in expand.source_mentions(events).collect()}
    assert mentions == {"A;B": 1, "A": 4, "B": 2}
    sets = {r.source_cleaned: r["count"] for r in expand.source_set_counts(events).collect()}
    assert sets == {"A;B": 1, "A; B": 2, "A; A": 1}


def test_sweep_floor_is_strict_and_grid_is_in_doubles(spark):
    events = spark.createDataFrame(
        [("two", "Calmora", "t")] * 2 + [("x", "Varneth", "t")] * 17 + [("x", "Ostrelia", "t")] * 3, SCHEMA
    )
    sweep = {(r.dimension, r.floor, r.i): r["values"] for r in threshold_sweep(spark, value_profile(expand_sources(events))).collect()}
    assert len(sweep) == 1212
    assert sweep[("country", 2, 0)] == 1  # 'two' has total 2, not above floor 2
    assert sweep[("country", 0, 0)] == 2
    assert sweep[("country", 10, 69)] == 1 and sweep[("country", 10, 70)] == 0


def test_keyword_union_reads_a_row_once(spark):
    # Invented notes.
    rows = [(1, "coronavirus and COVID-19 rules"), (1, "coronavirus and COVID-19 rules"), (2, "wages"), (3, "Covid-19 fears")]
    df = spark.createDataFrame(rows, "data_id long, notes string")
    assert sorted(r.data_id for r in explore.keyword_union(df, ["coronavirus", "COVID-19"]).collect()) == [1, 3]


def test_report_orders_by_tags(spark):
    cat = spark.createDataFrame(
        [("Hill Gazette", "Varneth_majority", "Attack_majority"), ("B", "Varneth_majority", None), ("C", None, "Attack_majority"), ("D", None, None)],
        "source_singular string, country string, sub_event_type string",
    )
    names = spark.createDataFrame([("Hill Gazette",), ("B",), ("C",)], "n string")
    rows = explore.catalog_report(cat, names).collect()
    assert [r["Source URL"] for r in rows] == ["HillGazette.com", "B.com", "C.com"]


def test_single_dimension_taggers(spark):
    from sourcetags.operators.tagging import tag_country, tag_sub_event_type

    events = expand_sources(spark.createDataFrame(HARBOUR_POST, SCHEMA))
    assert tag_country(events).isEmpty()
    assert [tuple(r)[:3] for r in tag_sub_event_type(events).collect()] == [("Harbour Post", "Strike_majority", 9)]
