"""Analyst lookups over ``incidents``: filters, searches, samples and examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sourcetags.operators import explore
from sourcetags.plans.sqlparts import sql_strip
from sourcetags.schema import EVENT_NAMES
from sourcetags.sources.tables import read_events, read_table

# The API filter set of the region report: Europe's code, first half of 2021,
# sources naming 'today', notes mentioning 'covid-19'.
FILTER_REGION_CODE = 12
FILTER_DATE_MIN = "2021-01-01"
FILTER_DATE_MAX = "2021-06-30"
FILTER_CONTAINS = {"source": "today", "notes": "covid-19"}


def filter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events matching the API filter set, all columns, repeats kept."""
    return explore.filter_events(
        read_events(spark, tables_dir),
        region_codes=read_table(spark, tables_dir, "region_codes"),
        region_code=FILTER_REGION_CODE,
        date_min=FILTER_DATE_MIN,
        date_max=FILTER_DATE_MAX,
        contains=FILTER_CONTAINS,
    )


FILTER_EVENTS_SQL = f"""
SELECT {", ".join(EVENT_NAMES)} FROM incidents
WHERE lower(region) IN (SELECT lower(region_name) FROM region_codes WHERE region_code = {FILTER_REGION_CODE})
  AND event_date BETWEEN DATE '{FILTER_DATE_MIN}' AND DATE '{FILTER_DATE_MAX}'
  AND contains(lower(source), 'today') AND contains(lower(notes), 'covid-19')"""

# Lockdown mentions in spring 2020 (dates exclusive).
SEARCH_PATTERN = "lock(ed)?down"
SEARCH_AFTER = "2020-03-01"
SEARCH_BEFORE = "2020-06-30"
SEARCH_COLUMNS = ("data_id", "event_date", "country", "location", "source", "notes")


def search_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose notes match a case-sensitive pattern strictly between two dates."""
    return explore.search_events(
        read_events(spark, tables_dir), "notes", SEARCH_PATTERN, after=SEARCH_AFTER, before=SEARCH_BEFORE
    ).select(*SEARCH_COLUMNS)


SEARCH_EVENTS_SQL = f"""
SELECT {", ".join(SEARCH_COLUMNS)} FROM incidents
WHERE regexp_matches(notes, '{SEARCH_PATTERN}') AND event_date > DATE '{SEARCH_AFTER}' AND event_date < DATE '{SEARCH_BEFORE}'"""

SAMPLE_COLUMNS = ("data_id", "event_date", "region", "country", "event_type", "sub_event_type", "source", "notes")
# An event's versions differ in source and notes before anything else.
SAMPLE_ORDER = ("data_id", "event_date", "source", "notes", "region", "country", "event_type", "sub_event_type")
SAMPLE_EXCLUDE = {"sub_event_type": "Peaceful protest", "country": "Calmora"}


def sample_excluding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five distinct events of neither the dominant type nor the dominant country."""
    return explore.sample_excluding(read_events(spark, tables_dir), SAMPLE_COLUMNS, SAMPLE_EXCLUDE, 5, SAMPLE_ORDER)


SAMPLE_EXCLUDING_SQL = f"""
WITH d AS (SELECT DISTINCT {", ".join(SAMPLE_COLUMNS)} FROM incidents
           WHERE sub_event_type <> 'Peaceful protest' AND country <> 'Calmora')
SELECT CAST(row_number() OVER (ORDER BY {", ".join(c + " NULLS FIRST" for c in SAMPLE_ORDER)}) AS INTEGER) AS row_no, *
FROM d ORDER BY row_no LIMIT 5"""

SOURCE_NAME_TEXT = "Today"


def search_source_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct individual source names containing 'Today'."""
    return explore.search_source_names(read_events(spark, tables_dir), SOURCE_NAME_TEXT)


SEARCH_SOURCE_NAMES_SQL = f"""
SELECT DISTINCT {sql_strip('piece')} AS source_singular
FROM (SELECT unnest(string_split(source, ';')) AS piece FROM incidents WHERE contains(source, '{SOURCE_NAME_TEXT}'))
WHERE contains({sql_strip('piece')}, '{SOURCE_NAME_TEXT}')"""

EXAMPLE_KEYWORDS = ("coronavirus", "COVID-19", "curfew", "tear gas")


def keyword_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first event mentioning each keyword, for reports."""
    return explore.keyword_examples(read_events(spark, tables_dir), EXAMPLE_KEYWORDS)


KEYWORD_EXAMPLES_SQL = "\nUNION ALL\n".join(
    f"""(SELECT '{k}' AS keyword, data_id, event_date, sub_event_type, notes FROM incidents
 WHERE contains(notes, '{k}') ORDER BY data_id, timestamp LIMIT 1)"""
    for k in EXAMPLE_KEYWORDS
)


def lookup_events(spark: SparkSession, tables_dir: str, ids: DataFrame) -> DataFrame:
    """Chosen columns of the events whose ids are listed in ``ids``."""
    return explore.lookup_events(
        read_events(spark, tables_dir),
        ids,
        ("data_id", "event_date", "country", "sub_event_type", "source", "notes", "timestamp"),
    )

# Keywords of the two API pulls.
PULL_KEYWORDS = ("coronavirus", "COVID-19")


def keyword_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events mentioning either pull keyword in their notes, one copy of each distinct row."""
    return explore.keyword_union(read_events(spark, tables_dir), PULL_KEYWORDS)


KEYWORD_UNION_SQL = f"""
SELECT DISTINCT {", ".join(EVENT_NAMES)} FROM incidents
WHERE contains(lower(notes), 'coronavirus') OR contains(lower(notes), 'covid-19')"""
