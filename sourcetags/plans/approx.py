"""Approximate statistics of the sources of ``incidents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sourcetags.operators import approx
from sourcetags.operators.expand import expand_sources
from sourcetags.plans.sqlparts import EXPANDED_CTE
from sourcetags.sources.tables import read_events


def _expanded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expand_sources(read_events(spark, tables_dir))


def approx_sources_per_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sources per country and per sub-event type."""
    return approx.approx_sources_per_value(_expanded(spark, tables_dir))


def approx_source_total_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of source use counts."""
    return approx.approx_total_percentiles(_expanded(spark, tables_dir))


def approx_top_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used sources with their counts."""
    return approx.approx_top_sources(_expanded(spark, tables_dir))


# The counts are exact (see approx.approx_top_sources), so the exact top ten, ties by
# name, is what the job returns.
APPROX_TOP_SOURCES_SQL = "WITH " + EXPANDED_CTE + """,
c AS (SELECT source_singular, count(*) AS count FROM expanded GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, source_singular) AS INTEGER) AS rank, source_singular, count
FROM c ORDER BY count DESC, source_singular LIMIT 10"""
