"""Streaming jobs run over the folder of tables until every row present has been read.

Each run gets its own output and checkpoint folders under the shared folder; the
result returned is the job's output table once the stream has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sourcetags.operators.snapshot import read_snapshot
from sourcetags.plans.periods import PERIODS, ROUNDS, STARTS
from sourcetags.schema import CATALOG_SCHEMA, EVENT_NAMES, EVENT_SCHEMA
from sourcetags.session import run_dir
from sourcetags.sources.tables import table_path
from sourcetags.streaming import jobs
from sourcetags.streaming.epochs import read_latest


def _table_files(tables_dir: str, name: str) -> str:
    """A pattern that matches the table, whether it is one file or a folder of part files.

    A stream lists what a pattern matches, while a plain path must be a folder."""
    return table_path(tables_dir, name)[:-1] + "[t]"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.file_stream(spark, _table_files(tables_dir, "incidents"), EVENT_SCHEMA)


def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanded rows per event date, counted by a checkpointed stream."""
    base = run_dir(spark, "stream_daily_counts")
    jobs.start_daily_counts(_events(spark, tables_dir), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return read_latest(spark, f"{base}/out", "event_date date, count bigint")


def stream_tag_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source catalog kept current by a checkpointed stream."""
    base = run_dir(spark, "stream_tag_catalog")
    jobs.start_tag_catalog(_events(spark, tables_dir), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CATALOG_SCHEMA.fields)
    return read_latest(spark, f"{base}/out", schema)


def stream_source_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source with the time periods it reports in, kept current by a checkpointed stream.

    Uses the same period settings as the batch job (four periods, ten starts, 100 rounds).
    """
    base = run_dir(spark, "stream_source_periods")
    jobs.start_source_periods(
        _events(spark, tables_dir), f"{base}/out", f"{base}/checkpoint", PERIODS, STARTS, ROUNDS
    ).awaitTermination()
    return read_latest(spark, f"{base}/out", "source_singular string, time_period int")


def stream_event_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current event snapshot maintained by streaming upserts."""
    base = run_dir(spark, "stream_event_snapshot")
    jobs.start_event_snapshot(_events(spark, tables_dir), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return read_snapshot(spark, f"{base}/out", EVENT_SCHEMA).select(*EVENT_NAMES)


def stream_api_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records ingested from a stream of API pages, deduplicated across the whole stream."""
    base = run_dir(spark, "stream_api_ingest")
    schema = spark.read.parquet(table_path(tables_dir, "api_responses")).schema
    pages = jobs.file_stream(spark, _table_files(tables_dir, "api_responses"), schema)
    for q in jobs.start_api_ingest(pages, f"{base}/events", f"{base}/quarantine", f"{base}/checkpoint"):
        q.awaitTermination()
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{base}/events").select(*EVENT_NAMES)
