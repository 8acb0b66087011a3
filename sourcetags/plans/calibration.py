"""Jobs that help choose tag thresholds and check what the tags cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcetags.operators import calibration as cal
from sourcetags.operators.expand import expand_sources
from sourcetags.operators.profile import source_totals, value_profile
from sourcetags.operators.tagging import DEFAULT_RULES, majority_tags, tag_catalog
from sourcetags.plans.sqlparts import DEFAULT_RULES_SQL, EXPANDED_CTE, PROFILE_CTE, sql_label, sql_rule
from sourcetags.plans.tagging import TAG_SOURCES_SQL
from sourcetags.session import saved
from sourcetags.sources.tables import read_events, read_table


def _profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_profile(expand_sources(read_events(spark, tables_dir)))


def _saved_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile saved once, for reports that read it from two branches."""
    return saved(_profile(spark, tables_dir))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values still taggable over 101 share thresholds and 6 volume floors, both dimensions."""
    return cal.threshold_sweep(spark, _profile(spark, tables_dir))


THRESHOLD_SWEEP_SQL = "WITH " + PROFILE_CTE + """,
grid AS (SELECT d.dimension, CAST(f.floor AS INTEGER) AS floor, CAST(i.i AS INTEGER) AS i,
                CAST(i.i AS DOUBLE) * CAST(0.005 AS DOUBLE) + CAST(0.5 AS DOUBLE) AS pct_min
         FROM (VALUES ('country'), ('sub_event_type')) d(dimension),
              (VALUES (0), (2), (4), (6), (8), (10)) f(floor), range(0, 101) i(i))
SELECT g.dimension, g.floor, g.i, g.pct_min,
       (SELECT count(DISTINCT p.value) FROM profile p
        WHERE p.dimension = g.dimension AND p.value IS NOT NULL AND p.total > g.floor AND p.pct >= g.pct_min) AS values
FROM grid g"""


def share_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and standard deviation of each sub-event type's share over all sources."""
    return cal.share_stats(_saved_profile(spark, tables_dir), "sub_event_type")


SHARE_STATS_SQL = "WITH " + PROFILE_CTE + """,
n AS (SELECT count(DISTINCT source_singular) AS n FROM profile),
s AS (SELECT value AS sub_event_type, sum(pct) AS s, sum(pct * pct) AS ss
      FROM profile WHERE dimension = 'sub_event_type' AND value IS NOT NULL GROUP BY value)
SELECT sub_event_type, s / n AS mean,
       CASE WHEN n > 1 THEN sqrt(greatest(0, ss - s * s / n) / (n - 1)) END AS sd,
       s / n + CASE WHEN n > 1 THEN sqrt(greatest(0, ss - s * s / n) / (n - 1)) END AS sd_plus1
FROM s, n"""


def share_exceedance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources reaching each of nine share thresholds, per sub-event type."""
    return cal.share_exceedance(_profile(spark, tables_dir), "sub_event_type")


SHARE_EXCEEDANCE_SQL = "WITH " + PROFILE_CTE + """
SELECT value AS sub_event_type, """ + ", ".join(
    f"count(*) FILTER (WHERE pct >= CAST({f!r} AS DOUBLE)) AS {cal.threshold_name(f)}" for f in cal.EXCEEDANCE_THRESHOLDS
) + """
FROM profile WHERE dimension = 'sub_event_type' AND value IS NOT NULL GROUP BY value"""


def preset_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources and values tagged by each threshold preset, per dimension."""
    return cal.preset_tag_counts(spark, _profile(spark, tables_dir))


PRESET_TAG_COUNTS_SQL = "WITH " + PROFILE_CTE + """,
rules(preset, dimension, total_min, total_max, pct_min) AS (VALUES
  ('job', 'country', 3, 250, 0.9), ('job', 'sub_event_type', 5, 83, 0.7),
  ('strict', 'country', 10, 1000, 0.75), ('strict', 'sub_event_type', 10, 1000, 0.85),
  ('analysis', 'country', 10, 200, 0.99), ('analysis', 'sub_event_type', 10, 1000, 0.6))
SELECT r.preset, r.dimension, CAST(r.total_min AS INTEGER) AS total_min, CAST(r.total_max AS INTEGER) AS total_max,
       CAST(r.pct_min AS DOUBLE) AS pct_min,
       count(DISTINCT p.source_singular) AS tagged_sources, count(DISTINCT p.value) AS tagged_values
FROM rules r LEFT JOIN profile p
  ON p.dimension = r.dimension AND p.value IS NOT NULL AND p.total BETWEEN r.total_min AND r.total_max
     AND p.pct >= CAST(r.pct_min AS DOUBLE)
GROUP BY ALL"""


def _tags(profile: DataFrame) -> DataFrame:
    return majority_tags(profile, DEFAULT_RULES)


def tagged_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries and sub-event types that at least one source is tagged with."""
    p = _saved_profile(spark, tables_dir)
    return cal.tagged_values(p, _tags(p), tagged=True)


def untagged_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries and sub-event types present in the data that no source is tagged with."""
    p = _saved_profile(spark, tables_dir)
    return cal.tagged_values(p, _tags(p), tagged=False)


_VALUES_CTE = "WITH " + PROFILE_CTE + f""",
vals AS (SELECT DISTINCT dimension, value FROM profile WHERE value IS NOT NULL),
labels AS (SELECT DISTINCT dimension, {sql_label('value')} AS label FROM profile WHERE {DEFAULT_RULES_SQL})"""

TAGGED_VALUES_SQL = _VALUES_CTE + f"""
SELECT dimension, value FROM vals WHERE (dimension, {sql_label('value')}) IN (SELECT (dimension, label) FROM labels)"""

UNTAGGED_VALUES_SQL = _VALUES_CTE + f"""
SELECT dimension, value FROM vals WHERE (dimension, {sql_label('value')}) NOT IN (SELECT (dimension, label) FROM labels)"""


def coverage_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each map country as tagged, untagged or absent."""
    p = _saved_profile(spark, tables_dir)
    return cal.coverage_status(read_table(spark, tables_dir, "map_countries"), p, _tags(p))


COVERAGE_STATUS_SQL = "WITH " + PROFILE_CTE + f""",
present AS (SELECT DISTINCT value AS name FROM profile WHERE dimension = 'country' AND value IS NOT NULL),
tagged AS (SELECT DISTINCT value AS name FROM profile WHERE {sql_rule('country', 3, 250, 0.9)})
SELECT map_name,
       CASE WHEN coalesce(data_name, map_name) IN (SELECT name FROM tagged) THEN 'tagged'
            WHEN coalesce(data_name, map_name) IN (SELECT name FROM present) THEN 'untagged'
            ELSE 'absent' END AS status
FROM map_countries"""


def source_volume_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two 100-bin histograms of source totals, split at 100 uses."""
    return cal.source_volume_histogram(saved(source_totals(expand_sources(read_events(spark, tables_dir)))))


SOURCE_VOLUME_HISTOGRAM_SQL = "WITH " + EXPANDED_CTE + """,
t AS (SELECT source_singular, count(*) AS total FROM expanded GROUP BY 1),
b AS (SELECT *, CASE WHEN total < 100 THEN 'under_100' ELSE 'from_100' END AS band FROM t),
lh AS (SELECT band, min(total) AS lo, max(total) AS hi FROM b GROUP BY band)
SELECT band, CAST(CASE WHEN lo = hi THEN 1
                       ELSE least(100, floor(CAST(total - lo AS DOUBLE) / (CAST(hi - lo AS DOUBLE) / 100)) + 1) END AS INTEGER) AS bin,
       count(*) AS count
FROM b JOIN lh USING (band) GROUP BY ALL"""


def source_reach_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default-rule catalog with each source's volume, country count and region count.

    One profile over country, sub-event type and region feeds both: the reach counts
    are further aggregates of the catalog's own per-source grouping (a source's
    total is in every profile row; it has one row per country and per region), so
    the events are scanned once and nothing is joined.
    """
    expanded = expand_sources(read_events(spark, tables_dir))
    profile = value_profile(expanded, ("country", "sub_event_type", "region"))
    reach = {
        "total": F.max("total"),
        "country_count": F.count_if(F.col("dimension") == "country"),
        "region_count": F.count_if(F.col("dimension") == "region"),
    }
    return tag_catalog(profile, DEFAULT_RULES, extra=reach)


SOURCE_REACH_CATALOG_SQL = "WITH cat AS (" + TAG_SOURCES_SQL + "), " + EXPANDED_CTE.strip() + """,
r AS (SELECT source_singular, count(*) AS total,
             count(DISTINCT coalesce(country, chr(0) || 'null')) AS country_count,
             count(DISTINCT coalesce(region, chr(0) || 'null')) AS region_count
      FROM expanded GROUP BY 1)
SELECT cat.*, r.total, r.country_count, r.region_count FROM cat JOIN r USING (source_singular)"""
