"""Jobs that expand, count and audit the source lists of ``incidents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcetags.operators import audit, expand
from sourcetags.functions.columns import source_pieces
from sourcetags.operators.expand import expand_sources
from sourcetags.operators.profile import source_totals, top_k
from sourcetags.plans.sqlparts import EXPANDED_CTE, sql_strip
from sourcetags.schema import EVENT_NAMES, SINGULAR_COL
from sourcetags.session import saved
from sourcetags.sources.tables import read_events


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_events(spark, tables_dir)


def expand_sources_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event row once per distinct stripped source, all 31 columns kept."""
    return expand_sources(_events(spark, tables_dir))


EXPAND_SOURCES_SQL = "WITH " + EXPANDED_CTE + f"""
SELECT {", ".join(EVENT_NAMES)}, source_singular FROM expanded"""


def source_totals_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses of each individual source."""
    return source_totals(expand_sources(_events(spark, tables_dir)))


SOURCE_TOTALS_SQL = "WITH " + EXPANDED_CTE + """
SELECT source_singular, count(*) AS total FROM expanded GROUP BY source_singular"""


def expansion_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed source items against expanded rows."""
    return expand.expansion_check(_events(spark, tables_dir))


EXPANSION_CHECK_SQL = "WITH " + EXPANDED_CTE + """
SELECT (SELECT CAST(sum(len(string_split(source, ';'))) AS BIGINT) FROM incidents WHERE source IS NOT NULL) AS list_items,
       (SELECT count(*) FROM expanded) AS expanded_rows"""


def source_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per name, lists split on '; ' without stripping."""
    return expand.source_mentions(_events(spark, tables_dir))


SOURCE_MENTIONS_SQL = """
SELECT piece AS source, count(*) AS count
FROM (SELECT unnest(string_split(source, '; ')) AS piece FROM incidents WHERE source IS NOT NULL)
GROUP BY piece"""


def source_set_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per order-free combination of sources."""
    return expand.source_set_counts(_events(spark, tables_dir))


SOURCE_SET_COUNTS_SQL = """
SELECT array_to_string(list_sort(string_split(source, '; ')), '; ') AS source_cleaned, count(*) AS count
FROM incidents WHERE source IS NOT NULL GROUP BY 1"""


def sources_per_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many event ids have 1, 2, 3... expanded sources."""
    return expand.sources_per_event(_events(spark, tables_dir))


SOURCES_PER_EVENT_SQL = "WITH " + EXPANDED_CTE + """,
per_id AS (SELECT data_id, count(*) AS n FROM expanded GROUP BY data_id)
SELECT n AS sources, count(*) AS total_count FROM per_id GROUP BY n"""


def sources_per_event_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sources-per-event histogram with five or more merged into '5+'."""
    return expand.sources_per_event_capped(_events(spark, tables_dir))


SOURCES_PER_EVENT_CAPPED_SQL = "WITH " + EXPANDED_CTE + """,
per_id AS (SELECT data_id, count(*) AS n FROM expanded GROUP BY data_id)
SELECT CASE WHEN n <= 4 THEN CAST(n AS VARCHAR) ELSE '5+' END AS sources, count(*) AS total_count
FROM per_id GROUP BY 1"""


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domains of country, sub_event_type, actor1 and of the individual sources."""
    # Each row yields its three plain values and one pair per source piece, so one
    # scan and one distinct cover all four domains.
    plain = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in ("country", "sub_event_type", "actor1")]
    )
    pieces = F.transform(
        F.coalesce(source_pieces("source"), F.array().cast("array<string>")),
        lambda p: F.struct(F.lit(SINGULAR_COL).alias("dimension"), p.alias("value")),
    )
    return _events(spark, tables_dir).select(F.inline(F.concat(plain, pieces))).distinct()


DISTINCT_VALUES_SQL = "WITH " + EXPANDED_CTE + """
SELECT DISTINCT 'country' AS dimension, country AS value FROM incidents
UNION SELECT DISTINCT 'sub_event_type', sub_event_type FROM incidents
UNION SELECT DISTINCT 'actor1', actor1 FROM incidents
UNION SELECT DISTINCT 'source_singular', source_singular FROM expanded"""


def _source_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct source lists, saved once: the containment join reads them from
    several branches, and they are far fewer than the events."""
    events = _events(spark, tables_dir)
    return saved(events.where(F.col("source").isNotNull()).select("source").distinct())


def substring_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct source string paired with every known name it contains, ignoring case."""
    return audit.substring_join(_source_strings(spark, tables_dir), distinct_input=True)


SUBSTRING_JOIN_SQL = f"""
WITH s AS (SELECT DISTINCT source FROM incidents WHERE source IS NOT NULL),
n AS (SELECT DISTINCT {sql_strip('piece')} AS source_singular
      FROM (SELECT unnest(string_split(source, ';')) AS piece FROM s))
SELECT s.source, n.source_singular FROM s JOIN n
  ON n.source_singular <> '' AND contains(lower(s.source), lower(n.source_singular))"""


def match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Substring pairs that are and are not exact list members."""
    return audit.match_audit(audit.substring_join(_source_strings(spark, tables_dir), distinct_input=True))


MATCH_AUDIT_SQL = "WITH pairs AS (" + SUBSTRING_JOIN_SQL + f"""),
judged AS (SELECT list_contains(list_transform(string_split(source, ';'), lambda x: {sql_strip('x')}), source_singular) AS m
           FROM pairs)
SELECT count(*) FILTER (WHERE m) AS match_count, count(*) FILTER (WHERE NOT m) AS mismatch_count FROM judged"""


def duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated rows and revised events of the event table."""
    return audit.duplicate_audit(_events(spark, tables_dir))


DUPLICATE_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM incidents),
v AS (SELECT data_id, count(*) AS versions FROM d GROUP BY data_id)
SELECT (SELECT count(*) FROM incidents) AS rows, (SELECT count(*) FROM d) AS distinct_rows,
       (SELECT count(DISTINCT data_id) FROM incidents) AS distinct_ids,
       (SELECT count(*) FROM v WHERE versions > 1) AS revised_ids,
       (SELECT max(versions) FROM v) AS max_versions"""


def top_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most mentioned names, lists split on '; '."""
    return top_k(expand.source_mentions(_events(spark, tables_dir)), "source", 10)


TOP_SOURCES_SQL = "WITH c AS (" + SOURCE_MENTIONS_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY count DESC, source) AS INTEGER) AS rank, source, count
FROM c ORDER BY count DESC, source LIMIT 10"""


def top_source_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent source combinations."""
    return top_k(expand.source_set_counts(_events(spark, tables_dir)), "source_cleaned", 20)


TOP_SOURCE_SETS_SQL = "WITH c AS (" + SOURCE_SET_COUNTS_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY count DESC, source_cleaned) AS INTEGER) AS rank, source_cleaned, count
FROM c ORDER BY count DESC, source_cleaned LIMIT 20"""


def top_source_scales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent source scales."""
    events = _events(spark, tables_dir).where(F.col("source_scale").isNotNull())
    counts = events.groupBy("source_scale").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, "source_scale", 10)


TOP_SOURCE_SCALES_SQL = """
WITH c AS (SELECT source_scale, count(*) AS count FROM incidents WHERE source_scale IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, source_scale) AS INTEGER) AS rank, source_scale, count
FROM c ORDER BY count DESC, source_scale LIMIT 10"""
