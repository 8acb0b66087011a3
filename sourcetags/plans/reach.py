"""Jobs on the geographic reach of the sources of ``incidents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcetags.operators import reach
from sourcetags.operators.expand import expand_sources
from sourcetags.operators.profile import share_matrix
from sourcetags.plans.sqlparts import EXPANDED_CTE
from sourcetags.sources.tables import read_events


def _expanded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expand_sources(read_events(spark, tables_dir))


# Per source: distinct country and region values (NULL counting as one) and sorted lists.
_REACH_CTE = EXPANDED_CTE + """,
reach AS (
  SELECT source_singular,
         count(DISTINCT coalesce(country, chr(0) || 'null')) AS country_count,
         count(DISTINCT coalesce(region, chr(0) || 'null')) AS region_count,
         string_agg(DISTINCT country, ',' ORDER BY country) AS countries,
         string_agg(DISTINCT region, ',' ORDER BY region) AS regions
  FROM expanded GROUP BY source_singular
)"""


def source_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct countries per source."""
    return reach.reach_counts(_expanded(spark, tables_dir), ("country",))


SOURCE_COUNTRY_COUNTS_SQL = "WITH " + _REACH_CTE + """
SELECT source_singular, country_count FROM reach"""


def source_region_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct regions per multi-country source."""
    return reach.multi_country_reach(_expanded(spark, tables_dir)).select("source_singular", "region_count")


SOURCE_REGION_COUNTS_SQL = "WITH " + _REACH_CTE + """
SELECT source_singular, region_count FROM reach WHERE country_count > 1"""


def source_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country and region counts of every multi-country source."""
    return reach.multi_country_reach(_expanded(spark, tables_dir))


SOURCE_REACH_SQL = "WITH " + _REACH_CTE + """
SELECT source_singular, country_count, region_count FROM reach WHERE country_count > 1"""


def reach_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources, multi-country sources and those also spanning regions."""
    return reach.reach_summary(_expanded(spark, tables_dir))


REACH_SUMMARY_SQL = "WITH " + _REACH_CTE + """
SELECT count(*) AS sources, count(*) FILTER (WHERE country_count > 1) AS multi_country,
       count(*) FILTER (WHERE country_count > 1 AND region_count > 1) AS multi_region FROM reach"""


def source_country_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comma-joined countries of each multi-country source."""
    return (
        reach.value_lists(_expanded(spark, tables_dir))
        .where(F.col("country_count") > 1)
        .select("source_singular", "countries")
    )


SOURCE_COUNTRY_LISTS_SQL = "WITH " + _REACH_CTE + """
SELECT source_singular, coalesce(countries, '') AS countries FROM reach WHERE country_count > 1"""


def source_region_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comma-joined regions of each source spanning several countries and regions."""
    return (
        reach.value_lists(_expanded(spark, tables_dir))
        .where((F.col("country_count") > 1) & (F.col("region_count") > 1))
        .select("source_singular", "regions")
    )


SOURCE_REGION_LISTS_SQL = "WITH " + _REACH_CTE + """
SELECT source_singular, coalesce(regions, '') AS regions FROM reach WHERE country_count > 1 AND region_count > 1"""


# Text searched in the country lists of multi-country sources.
COVERING_TEXT = "aurel"


def sources_covering_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-country sources whose country list contains a text, ignoring case."""
    return (
        reach.value_lists(_expanded(spark, tables_dir))
        .where((F.col("country_count") > 1) & F.lower("countries").contains(COVERING_TEXT))
        .select("source_singular", "countries")
    )


SOURCES_COVERING_VALUE_SQL = "WITH " + _REACH_CTE + f"""
SELECT source_singular, countries FROM reach
WHERE country_count > 1 AND contains(lower(countries), '{COVERING_TEXT}')"""

# Countries a source must report on to be listed.
COVERING_COUNTRIES = ("Calmora", "Varneth")


def sources_covering_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources reporting on every listed country, with counts and shares."""
    m = share_matrix(_expanded(spark, tables_dir), "country", COVERING_COUNTRIES)
    cond = F.lit(True)
    for c in COVERING_COUNTRIES:
        cond = cond & (F.col(c) > 0)
    return m.where(cond).select(
        "source_singular", "total", *COVERING_COUNTRIES, *[f"{c}_pct" for c in COVERING_COUNTRIES]
    )


SOURCES_COVERING_ALL_SQL = "WITH " + EXPANDED_CTE + """,
m AS (SELECT source_singular, count(*) AS total,
             count(*) FILTER (WHERE country = 'Calmora') AS Calmora,
             count(*) FILTER (WHERE country = 'Varneth') AS Varneth
      FROM expanded GROUP BY source_singular)
SELECT source_singular, total, Calmora, Varneth, Calmora / total AS Calmora_pct, Varneth / total AS Varneth_pct
FROM m WHERE Calmora > 0 AND Varneth > 0"""


def country_region_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanded rows per country and region, ordered by region then count."""
    return reach.country_region_counts(_expanded(spark, tables_dir))


COUNTRY_REGION_COUNTS_SQL = "WITH " + EXPANDED_CTE + """
SELECT country, region, count(*) AS sc_cnt FROM expanded GROUP BY country, region ORDER BY region, sc_cnt, country"""


def country_region_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's share of its region's expanded rows."""
    return reach.country_region_share(_expanded(spark, tables_dir))


COUNTRY_REGION_SHARE_SQL = "WITH " + EXPANDED_CTE + """,
c AS (SELECT country, region, count(*) AS sc_cnt FROM expanded GROUP BY country, region)
SELECT country, region, sc_cnt, CAST(sum(sc_cnt) OVER (PARTITION BY region) AS BIGINT) AS rg_cnt,
       sc_cnt / sum(sc_cnt) OVER (PARTITION BY region) AS pr_region FROM c"""

# Countries with fewer expanded rows than this count as small in their region.
SMALL_COUNTRY_CUTOFF = 100


def small_country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, the share of its rows that come from small countries."""
    return reach.small_country_share(_expanded(spark, tables_dir), SMALL_COUNTRY_CUTOFF)


SMALL_COUNTRY_SHARE_SQL = "WITH " + EXPANDED_CTE + f""",
c AS (SELECT country, region, count(*) AS sc_cnt FROM expanded GROUP BY country, region),
s AS (SELECT *, sum(sc_cnt) OVER (PARTITION BY region) AS rg_cnt FROM c)
SELECT region, sum(sc_cnt) / max(rg_cnt) AS share FROM s WHERE sc_cnt < {SMALL_COUNTRY_CUTOFF}
GROUP BY region"""
