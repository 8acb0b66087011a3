"""Streaming jobs over event rows and API pages.

Each job checkpoints its progress (and its state, where it keeps any) in a folder
the caller names, so a stopped job resumes where it left off. Rows are never
dropped for lateness: a late row is counted under its own event date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sourcetags.operators.expand import expand_sources
from sourcetags.operators.periods import daily_counts, fit_periods, source_daily_counts, source_periods
from sourcetags.operators.profile import profile_from_counts, value_counts_long
from sourcetags.operators.snapshot import write_batch
from sourcetags.operators.tagging import DEFAULT_RULES, TagRule, tag_catalog
from sourcetags.schema import EVENT_SCHEMA, SINGULAR_COL
from sourcetags.session import saved
from sourcetags.sources import api
from sourcetags.streaming.epochs import epoch_writer


def file_stream(
    spark: SparkSession, folder: str, schema, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_daily_counts(events: DataFrame, out_table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Expanded rows per event date, kept in streaming state; every batch writes the full table.

    No watermark: a late row updates its own date, however late. The state holds one
    count per date, so it is bounded by the calendar.
    """
    counts = daily_counts(expand_sources(events))
    writer = counts.writeStream.outputMode("complete").foreachBatch(epoch_writer(out_table, lambda b, _: b))
    return _start(writer, checkpoint, available_now)


def start_tag_catalog(
    events: DataFrame,
    out_table: str,
    checkpoint: str,
    rules: Sequence[TagRule] = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """The source catalog, recomputed after every batch from per-(source, value) counts in state.

    The stream keeps only the counts per source, dimension and value; each batch
    turns the full counts into shares and tags and writes the whole catalog.
    """
    dims = list(dict.fromkeys(r.dim for r in rules))
    counts = value_counts_long(expand_sources(events), dims)

    def catalog(batch: DataFrame, _epoch: int) -> DataFrame:
        return tag_catalog(profile_from_counts(batch, dims[0]), rules)

    writer = counts.writeStream.outputMode("complete").foreachBatch(epoch_writer(out_table, catalog))
    return _start(writer, checkpoint, available_now)


def start_source_periods(
    events: DataFrame,
    out_table: str,
    checkpoint: str,
    k: int = 4,
    n_init: int = 10,
    max_iter: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Time periods refitted after every batch, with the periods each source reports in.

    The stream keeps expanded-row counts per source and event date in state (bounded
    by sources x calendar days, far smaller than the events). Each batch saves the
    full counts once to the shared checkpoint folder, fits the k-means periods on
    their daily totals, and writes ``source_singular, time_period`` for every source.
    """
    counts = source_daily_counts(expand_sources(events))

    def periods_of(batch: DataFrame, _epoch: int) -> DataFrame:
        full = saved(batch)
        daily = full.groupBy("event_date").agg(F.sum("count").alias("count"))
        if daily.isEmpty():
            return full.select(SINGULAR_COL, F.lit(None).cast("int").alias("time_period")).limit(0)
        return source_periods(full, fit_periods(daily, k, n_init, max_iter))

    writer = counts.writeStream.outputMode("complete").foreachBatch(epoch_writer(out_table, periods_of))
    return _start(writer, checkpoint, available_now)


def start_event_snapshot(events: DataFrame, out_table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert each batch of event versions into the snapshot table, keyed by data_id.

    Batch ``n`` is epoch ``n`` of the table, so a replayed batch writes the same rows again. An
    older version arriving late never replaces a newer one. Read the table with
    :func:`~sourcetags.operators.snapshot.read_snapshot`.
    """
    writer = events.writeStream.outputMode("append").foreachBatch(
        lambda batch, epoch: write_batch(batch, out_table, epoch, mode="overwrite")
    )
    return _start(writer, checkpoint, available_now)


def start_api_ingest(
    pages: DataFrame, events_dir: str, quarantine_dir: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Validate and deduplicate API records across the whole stream; append them to an event table.

    Two queries share the page stream: one appends valid, typed records after a
    streaming de-duplication over all 31 fields (its state, a digest per record, spans
    every batch and restart), the other appends rejected pages and records with their reason. Both
    use the file sink, whose commit log makes the appends exactly-once.
    """
    parsed = api.parse_pages(pages)
    records = api.dedup_by_digest(api.typed_records(parsed))
    rec_q = _start(
        records.writeStream.outputMode("append").format("parquet").option("path", events_dir),
        f"{checkpoint}/records",
        available_now,
    )
    bad_q = _start(
        api.quarantine(parsed).writeStream.outputMode("append").format("parquet").option("path", quarantine_dir),
        f"{checkpoint}/quarantine",
        available_now,
    )
    return rec_q, bad_q
