"""Jobs that profile and tag the sources of the ``incidents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcetags.job import TagJobOptions, run_tag_job
from sourcetags.operators.expand import expand_sources
from sourcetags.operators.snapshot import latest_versions
from sourcetags.operators.explore import catalog_report as explore_report
from sourcetags.operators.profile import count_matrix, focus_drift, share_matrix, top_k, value_profile, wide_from_profile
from sourcetags.operators.tagging import (
    DEFAULT_RULES,
    STRICT_RULES,
    majority_tags,
    source_catalog,
    tag_catalog,
)
from sourcetags.functions.columns import clean_name
from sourcetags.plans.sqlparts import DEFAULT_RULES_SQL, EXPANDED_CTE, PROFILE_CTE, sql_label, sql_rule
from sourcetags.session import run_dir, saved
from sourcetags.sources.files import read_table_files, write_table
from sourcetags.sources.tables import read_events, table_path


def _profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_profile(expand_sources(read_events(spark, tables_dir)))


def source_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long profile of every source over country and sub-event type."""
    return _profile(spark, tables_dir)


SOURCE_SHARES_SQL = "WITH " + PROFILE_CTE + """
SELECT dimension, source_singular, value, cnt, total, pct FROM profile"""


def source_shares_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long profile computed separately for each event year, to see whether a source's focus drifts.

    ``total`` and ``pct`` are within the source's rows of that year.
    """
    return value_profile(expand_sources(read_events(spark, tables_dir)), by=("year",))


SOURCE_SHARES_BY_YEAR_SQL = "WITH " + EXPANDED_CTE + """,
stacked AS (
  SELECT year, source_singular, 'country' AS dimension, country AS value FROM expanded
  UNION ALL
  SELECT year, source_singular, 'sub_event_type', sub_event_type FROM expanded
),
counted AS (SELECT year, dimension, source_singular, value, count(*) AS cnt FROM stacked GROUP BY ALL)
SELECT year, dimension, source_singular, value, cnt,
       CAST(sum(cnt) OVER (PARTITION BY year, source_singular, dimension) AS BIGINT) AS total,
       CAST(cnt AS DOUBLE) / CAST(sum(cnt) OVER (PARTITION BY year, source_singular, dimension) AS DOUBLE) AS pct
FROM counted"""


def source_focus_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and dimension (country, sub-event type): its top value each year and whether it changed."""
    return focus_drift(source_shares_by_year(spark, tables_dir))


SOURCE_FOCUS_DRIFT_SQL = "WITH " + EXPANDED_CTE + """,
stacked AS (
  SELECT year, source_singular, 'country' AS dimension, country AS value FROM expanded
  UNION ALL
  SELECT year, source_singular, 'sub_event_type', sub_event_type FROM expanded
),
counted AS (SELECT year, dimension, source_singular, value, count(*) AS cnt
            FROM stacked WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year, dimension, source_singular ORDER BY cnt DESC, value) AS r
           FROM counted),
tops AS (SELECT year, dimension, source_singular, value AS top FROM ranked WHERE r = 1)
SELECT dimension, source_singular, count(*) AS years, count(DISTINCT top) AS distinct_tops,
       min(year) AS first_year, arg_min(top, year) AS first_top,
       max(year) AS last_year, arg_max(top, year) AS last_top,
       count(DISTINCT top) > 1 AS drifted
FROM tops GROUP BY dimension, source_singular"""


def majority_tags_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag earned under the job's default rules, with its counts."""
    return majority_tags(_profile(spark, tables_dir), DEFAULT_RULES)


MAJORITY_TAGS_SQL = "WITH " + PROFILE_CTE + f"""
SELECT dimension, source_singular, value, {sql_label('value')} || '_majority' AS label, cnt, total, pct
FROM profile WHERE {DEFAULT_RULES_SQL}"""


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default-rule catalog of ``incidents`` without saving it."""
    return source_catalog(read_events(spark, tables_dir), DEFAULT_RULES)


def tag_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the tagging job on ``incidents`` and return the catalog as saved (headered CSV)."""
    opts = TagJobOptions(
        input_path=table_path(tables_dir, "incidents"),
        output_dir=run_dir(spark, "tag_sources"),
        rules=DEFAULT_RULES,
        output_format="csv",
    )
    return run_tag_job(spark, opts)


def _catalog_sql(rules_sql: dict[str, str], join: str) -> str:
    c, t = rules_sql["country"], rules_sql["sub_event_type"]
    return "WITH " + PROFILE_CTE + f""",
srcs AS (SELECT DISTINCT source_singular FROM profile),
ctag AS (SELECT source_singular, {sql_label('value')} || '_majority' AS country, cnt AS country_total, pct AS country_pct
         FROM profile WHERE {c}),
ttag AS (SELECT source_singular, {sql_label('value')} || '_majority' AS sub_event_type, cnt AS sub_event_type_total,
                pct AS sub_event_type_pct FROM profile WHERE {t})
SELECT srcs.source_singular, country, country_total, country_pct, sub_event_type, sub_event_type_total, sub_event_type_pct
FROM srcs {join} JOIN ctag USING (source_singular) {join} JOIN ttag USING (source_singular)"""


TAG_SOURCES_SQL = _catalog_sql(
    {"country": sql_rule("country", 3, 250, 0.9), "sub_event_type": sql_rule("sub_event_type", 5, 83, 0.7)},
    "LEFT",
)


def tag_catalog_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources holding both a country and a sub-event tag under the strict rules."""
    return source_catalog(read_events(spark, tables_dir), STRICT_RULES, how="inner")


TAG_CATALOG_STRICT_SQL = _catalog_sql(
    {"country": sql_rule("country", 10, 1000, 0.75), "sub_event_type": sql_rule("sub_event_type", 10, 1000, 0.85)},
    "",
)


def tag_coverage_counts(catalog_df: DataFrame) -> DataFrame:
    """Sources by which tags they hold: both, none, country only, type only, any type, any country."""
    per_source = catalog_df.groupBy("source_singular").agg(
        F.max(F.col("country").isNotNull()).alias("c"),
        F.max(F.col("sub_event_type").isNotNull()).alias("t"),
    )
    return per_source.agg(
        F.count_if(F.col("c") & F.col("t")).alias("both_tags"),
        F.count_if(~F.col("c") & ~F.col("t")).alias("no_tags"),
        F.count_if(F.col("c") & ~F.col("t")).alias("country_only"),
        F.count_if(~F.col("c") & F.col("t")).alias("event_type_only"),
        F.count_if(F.col("t")).alias("any_event_type"),
        F.count_if(F.col("c")).alias("any_country"),
    )


def tag_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sources got both tags, neither, or one of them, under the default rules."""
    return tag_coverage_counts(catalog(spark, tables_dir))


TAG_COVERAGE_SQL = "WITH cat AS (" + TAG_SOURCES_SQL.replace("WITH ", "WITH ", 1) + """),
per AS (SELECT source_singular, bool_or(country IS NOT NULL) AS c, bool_or(sub_event_type IS NOT NULL) AS t
        FROM cat GROUP BY source_singular)
SELECT count(*) FILTER (WHERE c AND t) AS both_tags, count(*) FILTER (WHERE NOT c AND NOT t) AS no_tags,
       count(*) FILTER (WHERE c AND NOT t) AS country_only, count(*) FILTER (WHERE NOT c AND t) AS event_type_only,
       count(*) FILTER (WHERE t) AS any_event_type, count(*) FILTER (WHERE c) AS any_country
FROM per"""


# Values of sub_event_type shown in the count matrix, in column order.
COUNT_MATRIX_VALUES = ("Peaceful protest", "Protest with intervention", "Mob violence", "Attack")


def count_matrix_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, expanded rows of four chosen sub-event types, zero-filled."""
    return count_matrix(expand_sources(read_events(spark, tables_dir)), "sub_event_type", COUNT_MATRIX_VALUES)


# Countries shown in the sliced share matrix, in column order.
SHARE_MATRIX_VALUES = ("Calmora", "Varneth", "Isles of Merrow, N.")


def share_matrix_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, counts and shares of three chosen countries with its total."""
    return share_matrix(expand_sources(read_events(spark, tables_dir)), "country", SHARE_MATRIX_VALUES)


def country_profile_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the job's full wide profiles (country and sub-event type) as headered CSV.

    Each has one count and one share column per distinct value and one row per
    source. Returns the country profile as written.
    """
    base = run_dir(spark, "wide_profiles")
    # One scan of the events: both wide tables and their value domains read the saved profile.
    profile = saved(_profile(spark, tables_dir))
    out = {}
    for dim in ("country", "sub_event_type"):
        wide = wide_from_profile(profile, dim)
        path = write_table(wide, f"{base}/{dim}", "csv")
        out[dim] = read_table_files(spark, path, wide.schema, "csv")
    return out["country"]


def catalog_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report rows of the ten most used sources: URL, name and both tags."""
    # The saved profile feeds both the catalog and the source volumes (its ``total``),
    # so the events are scanned once.
    profile = saved(_profile(spark, tables_dir))
    totals = profile.where(F.col("dimension") == "country").select("source_singular", "total").distinct()
    top = top_k(totals, "source_singular", 10, count_col="total").select("source_singular")
    return explore_report(tag_catalog(profile, DEFAULT_RULES), top)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanded rows per country and per sub-event type, most frequent first."""
    expanded = expand_sources(read_events(spark, tables_dir))
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in ("country", "sub_event_type")]
    )
    return (
        expanded.select(F.inline(pairs))
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("dimension", F.desc("count"), F.asc("value"))
    )


VALUE_COUNTS_SQL = "WITH " + PROFILE_CTE + """
SELECT dimension, value, CAST(sum(cnt) AS BIGINT) AS count FROM counted GROUP BY dimension, value"""


COUNT_MATRIX_SQL = "WITH " + EXPANDED_CTE + """
SELECT source_singular, """ + ", ".join(
    f"count(*) FILTER (WHERE sub_event_type = '{v}') AS {clean_name(v)}" for v in COUNT_MATRIX_VALUES
) + """
FROM expanded GROUP BY source_singular"""

SHARE_MATRIX_SQL = "WITH " + EXPANDED_CTE + """,
m AS (SELECT source_singular, """ + ", ".join(
    f"count(*) FILTER (WHERE country = '{v}') AS {clean_name(v)}" for v in SHARE_MATRIX_VALUES
) + """, count(*) AS total FROM expanded GROUP BY source_singular)
SELECT source_singular, """ + ", ".join(clean_name(v) for v in SHARE_MATRIX_VALUES) + ", total, " + ", ".join(
    f"CAST({clean_name(v)} AS DOUBLE) / total AS {clean_name(v)}_pct" for v in SHARE_MATRIX_VALUES
) + " FROM m"


def tag_sources_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default-rule catalog of the current events only: the latest version of each data_id.

    Exact repeats and superseded revisions of an event would otherwise count once per
    copy in every source's profile; here each event counts once, as it now stands.
    """
    # Only the columns the catalog reads cross the shuffle by data_id, not whole rows.
    needed = ["data_id", "timestamp", "source", *dict.fromkeys(r.dim for r in DEFAULT_RULES)]
    current = latest_versions(read_events(spark, tables_dir).select(*needed))
    return source_catalog(current, DEFAULT_RULES)


TAG_SOURCES_CURRENT_SQL = TAG_SOURCES_SQL.replace(
    "SELECT row_number() OVER () AS rid, * FROM incidents WHERE source IS NOT NULL",
    "SELECT row_number() OVER () AS rid, * FROM (SELECT * FROM incidents "
    "QUALIFY row_number() OVER (PARTITION BY data_id ORDER BY timestamp DESC) = 1) WHERE source IS NOT NULL",
)
