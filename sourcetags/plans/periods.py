"""Jobs on the timing of events: daily counts, date span and time-period tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcetags.operators import periods
from sourcetags.operators.expand import expand_sources
from sourcetags.operators.profile import profile_from_counts, value_counts_long
from sourcetags.operators.tagging import STRICT_RULES, tag_catalog
from sourcetags.plans.sqlparts import EXPANDED_CTE
from sourcetags.schema import SINGULAR_COL
from sourcetags.session import saved
from sourcetags.sources.tables import read_events

# K-means settings of the period tagger: four periods, the best of ten seeded starts, at most 100 rounds.
PERIODS = 4
STARTS = 10
ROUNDS = 100


def _expanded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expand_sources(read_events(spark, tables_dir))


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanded source rows per event date."""
    return periods.daily_counts(_expanded(spark, tables_dir))


DAILY_COUNTS_SQL = "WITH " + EXPANDED_CTE + """
SELECT event_date, count(*) AS count FROM expanded GROUP BY event_date"""


def date_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last event date, distinct dates and the quarter ends between."""
    return periods.date_span(_expanded(spark, tables_dir))


DATE_SPAN_SQL = "WITH " + EXPANDED_CTE + """,
s AS (SELECT min(event_date) AS first_date, max(event_date) AS last_date, count(DISTINCT event_date) AS n_dates FROM expanded)
SELECT first_date, last_date, n_dates,
       list_filter(list_transform(generate_series(date_trunc('quarter', first_date), date_trunc('quarter', last_date), INTERVAL 3 MONTH),
                                  lambda d: CAST(last_day(CAST(d AS DATE) + INTERVAL 2 MONTH) AS DATE)),
                   lambda d: d BETWEEN first_date AND last_date) AS quarter_ends
FROM s"""


def _model(daily: DataFrame) -> periods.PeriodModel:
    return periods.fit_periods(daily, PERIODS, STARTS, ROUNDS)


def _source_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved(periods.source_daily_counts(_expanded(spark, tables_dir)))


def _daily_from_source_days(source_days: DataFrame) -> DataFrame:
    return source_days.groupBy("event_date").agg(F.sum("count").alias("count"))


def daily_counts_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily expanded-row counts with the k-means time period of each date."""
    daily = saved(periods.daily_counts(_expanded(spark, tables_dir)))
    return periods.label_periods(daily, _model(daily)).select("event_date", "time_period", "count")


def tag_time_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source with the time periods it reports in."""
    source_days = _source_days(spark, tables_dir)
    return periods.source_periods(source_days, _model(_daily_from_source_days(source_days)))


def tag_catalog_strict_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict catalog joined with the periods each strict source reports in.

    Both come from one saved count of each source's rows by date and tagged columns.
    """
    dims = [r.dim for r in STRICT_RULES]
    seen = saved(_expanded(spark, tables_dir).groupBy(SINGULAR_COL, "event_date", *dims).count())
    source_days = seen.groupBy(SINGULAR_COL, "event_date").agg(F.sum("count").alias("count"))
    pairs = periods.source_periods(source_days, _model(_daily_from_source_days(source_days)))
    profile = profile_from_counts(value_counts_long(seen, dims, times="count"), dims[0])
    return tag_catalog(profile, STRICT_RULES, how="inner").join(pairs, SINGULAR_COL)
