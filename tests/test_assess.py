import datetime as dt

import pytest
from pyspark.sql import functions as F

from sourcetags.operators import assess, sources
from sourcetags.plans.text import clean_tokens
from tests import bruteforce
from tests.conftest import tables


def test_a_source_of_every_event_spreads_over_its_days(spark):
    # Invented events: one source is in all of them.
    events = spark.range(20_000).selectExpr("id AS data_id", "date_add(date'2020-01-01', cast(id % 500 AS int)) AS event_date", "'Protest' AS event_type", "concat('Everywhere; S', id % 50) AS source")
    got = sources.last_use(events.checkpoint()).filter("source_singular = 'Everywhere'")
    assert got.filter("days_since = 1 AND event_type_rank = 1").count() == 19_960 and got.filter("last_used IS NULL").count() == 40


def test_the_best_rules_go_into_the_tagging_job(spark, scratch):
    from sourcetags.job import TagJobOptions, read_rules, run_tag_job

    spark.createDataFrame([("country", 2, 9, 0.5)], "dim string, total_min int, total_max int, pct_min double").write.json(f"{scratch}/rules")
    # Invented events: two spellings of one source, cited together once.
    events = [(1, "Daily News; daily news", "A"), (2, "Daily News", "A"), (3, "DailyNews", "B")]
    spark.createDataFrame(events, "data_id long, source string, country string").write.parquet(f"{scratch}/in")
    assert read_rules(spark, f"{scratch}/rules")[0].total_max == 9
    opts = {"rules_path": f"{scratch}/rules", "output_format": "parquet"}
    plain = run_tag_job(spark, TagJobOptions(f"{scratch}/in", f"{scratch}/out", name="plain", **opts)).collect()
    merged = run_tag_job(spark, TagJobOptions(f"{scratch}/in", f"{scratch}/out", name="merged", merge_names=True, **opts)).collect()
    assert sorted(r.source_singular for r in plain) == ["Daily News", "DailyNews", "daily news"]
    assert [tuple(r) for r in merged] == [("Daily News", "A_majority", 2, 2 / 3)]


def test_merged_names_stay_when_merged_again(spark):
    events = spark.read.parquet(f"{tables('0.01')}/incidents.parquet").withColumn("source", F.when(F.col("data_id") % 3 == 0, F.upper("source")).otherwise(F.col("source")))
    names = {r.source_singular: r.name for r in sources.source_names(events).collect()}
    assert any(a != b for a, b in names.items())
    renamed = events.sparkSession.createDataFrame([("; ".join(names[p] for p in bruteforce.pieces(r.source)),) for r in events.filter("source IS NOT NULL").select("source").collect()], "source string")
    assert all(r.source_singular == r.name for r in sources.source_names(renamed).collect())


def test_backtest_keeps_tags_of_sources_that_went_silent(spark):
    # Invented events: A keeps to its country, B doesn't, C is never cited again.
    old, new = dt.date(2021, 5, 1), dt.date(2022, 1, 1)
    rows = [(s, "X", "t", old) for s in "ABC" for _ in range(5)] + [("A", "X", "t", new), ("B", "Y", "t", new), ("B", None, "t", new), ("B", "X", "t", new)]
    events = spark.createDataFrame(rows, "source string, country string, sub_event_type string, event_date date")
    got = {r.source_singular: tuple(r)[4:] for r in assess.backtest_tags(events, "2022-01-01").filter("dimension = 'country'").collect()}
    assert got == {"A": (1, 1, 1.0, True), "B": (3, 1, 1 / 3, False), "C": (0, 0, None, None)}
