"""The tagging job: read an event table, tag every source, save the catalog.

    from sourcetags.job import TagJobOptions, run_tag_job
    run_tag_job(spark, TagJobOptions(input_path="events.parquet", output_dir="out/"))

Options are typed; thresholds are :class:`~sourcetags.operators.tagging.TagRule`
values. The job raises on a missing input path and on an unknown output format
before any work starts.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from sourcetags.operators.explore import keyword_union
from sourcetags.operators.profile import value_profile
from sourcetags.operators.sources import merge_names, source_names
from sourcetags.operators.tagging import DEFAULT_RULES, TagRule, source_catalog, tag_catalog
from sourcetags.schema import EVENT_COLUMNS
from sourcetags.session import apply_recommended_conf, run_dir, saved, stored_bytes
from sourcetags.sources.api import ingest_pages, read_page_files
from sourcetags.sources.files import check_format, read_csv_events, read_table_files, write_table
from sourcetags.sources.tables import conform


@dataclass(frozen=True)
class TagJobOptions:
    """What to read, how to tag and where to save.

    ``input_format`` is ``parquet``, ``csv`` or ``api`` (saved response pages of the event API);
    with ``keywords``, only events whose notes mention one of them (ignoring case) are tagged; ``pages_path``
    names a Parquet table of fetched API pages, whose records are tagged together with the events,
    each distinct one once; ``merge_names`` counts all spellings of a source under its most used one;
    ``rules_path`` names JSON rules to use instead of ``rules`` (see :func:`read_rules`);
    ``date_min``/``date_max`` are inclusive
    ISO or ``YYYYMMDD`` dates, each optional; ``name`` defaults to
    ``tagged_data_<dd-mm-YYYY_HH_MM_SS>``; ``output_format`` is ``csv``, ``json`` or ``parquet``.
    """

    input_path: str
    output_dir: str
    input_format: str = "parquet"
    date_min: str | None = None
    date_max: str | None = None
    rules: Sequence[TagRule] = field(default=DEFAULT_RULES)
    name: str | None = None
    output_format: str = "csv"
    keywords: Sequence[str] = ()
    pages_path: str | None = None
    merge_names: bool = False
    rules_path: str | None = None


@dataclass(frozen=True)
class TagJobResult:
    """The saved catalog, and what became of the API pages: ``pages``, ``skipped_pages``, ``records`` and
    ``rejected_records``, empty without any. Rejected ones are listed in ``quarantine_path``."""

    catalog: DataFrame
    page_counts: dict[str, int] = field(default_factory=dict)
    quarantine_path: str | None = None


def default_name(now: _dt.datetime | None = None) -> str:
    """``tagged_data_<dd-mm-YYYY_HH_MM_SS>`` for the current time."""
    now = now or _dt.datetime.now()
    return "tagged_data_" + now.strftime("%d-%m-%Y_%H_%M_%S")


def _iso(d: str) -> str:
    d = d.strip()
    if len(d) == 8 and d.isdigit():
        return f"{d[:4]}-{d[4:6]}-{d[6:]}"
    _dt.date.fromisoformat(d)
    return d


def filter_date_range(events: DataFrame, date_min: str | None, date_max: str | None, col: str = "event_date") -> DataFrame:
    """Keep events with ``date_min <= event_date <= date_max``; either bound may be absent."""
    out = events
    if date_min:
        out = out.where(F.col(col) >= F.lit(_iso(date_min)).cast("date"))
    if date_max:
        out = out.where(F.col(col) <= F.lit(_iso(date_max)).cast("date"))
    return out


def read_job_input(spark: SparkSession, path: str, input_format: str = "parquet", report_dir: str | None = None) -> DataFrame:
    """The event table at ``path`` with the declared event types; raises when the path is missing.

    For API pages, the rejected ones and their counts are written to ``report_dir``, by default
    a new folder under the shared one.
    """
    try:
        if input_format == "parquet":
            df = conform(spark.read.parquet(path), EVENT_COLUMNS)
        elif input_format == "csv":
            df = read_csv_events(spark, path, EVENT_COLUMNS)
        elif input_format == "api":
            df = ingest_pages(read_page_files(spark, path), report_dir or run_dir(spark, "api_pages"))
        else:
            raise ValueError(f"unknown input format {input_format!r}; use 'parquet', 'csv' or 'api'")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(path) from exc
        raise
    return df


def tag_events(events: DataFrame, opts: TagJobOptions) -> DataFrame:
    """The catalog of an already loaded event table under the job's date bounds and rules."""
    if opts.keywords:
        events = keyword_union(events, opts.keywords)
    events = filter_date_range(events, opts.date_min, opts.date_max)
    if not opts.merge_names:
        return source_catalog(events, opts.rules)
    merged = merge_names(events, saved(source_names(events)))
    return tag_catalog(value_profile(merged, list(dict.fromkeys(r.dim for r in opts.rules))), opts.rules)


def read_rules(spark: SparkSession, path: str) -> tuple[TagRule, ...]:
    """Tag rules from JSON lines with ``dim``, ``total_min``, ``total_max`` and ``pct_min``, in order of ``dim``."""
    rows = spark.read.schema("dim string, total_min int, total_max int, pct_min double").json(path)
    return tuple(TagRule(**r.asDict()) for r in rows.orderBy("dim", "total_min").collect())


def tag_sources(spark: SparkSession, opts: TagJobOptions) -> TagJobResult:
    """Run the job: read the events and any API pages, tag every source and save the catalog.

    The result holds the catalog as read back from the written files. Rejected pages and records
    are written beside it.
    """
    check_format(opts.output_format)
    if opts.rules_path:
        opts = replace(opts, rules=read_rules(spark, opts.rules_path))
    out_path = f"{opts.output_dir.rstrip('/')}/{opts.name or default_name()}"
    report = f"{out_path}-pages"
    events = read_job_input(spark, opts.input_path, opts.input_format, report)
    if opts.pages_path:
        if opts.input_format == "api":
            raise ValueError("pages_path goes with an event table; input_format 'api' already reads pages")
        records = ingest_pages(spark.read.parquet(opts.pages_path), report)
        events = events.unionByName(records)
        if not opts.keywords:  # the choice by keyword keeps one copy of each row itself
            events = events.dropDuplicates()
    write_table(tag_events(events, opts), out_path, opts.output_format)
    catalog = read_table_files(spark, out_path, catalog_schema(opts.rules), opts.output_format)
    if not opts.pages_path and opts.input_format != "api":
        return TagJobResult(catalog)
    return TagJobResult(catalog, spark.read.json(f"{report}/counts").first().asDict(), f"{report}/quarantine")


def run_tag_job(spark: SparkSession, opts: TagJobOptions) -> DataFrame:
    """The catalog that :func:`tag_sources` saves."""
    return tag_sources(spark, opts).catalog


def catalog_schema(rules: Sequence[TagRule]) -> T.StructType:
    """Column types of a catalog tagged under ``rules``."""
    fields = [T.StructField("source_singular", T.StringType())]
    for rule in rules:
        fields += [
            T.StructField(rule.dim, T.StringType()),
            T.StructField(f"{rule.dim}_total", T.LongType()),
            T.StructField(f"{rule.dim}_pct", T.DoubleType()),
        ]
    return T.StructType(fields)


def _parse_args(argv: Sequence[str] | None = None) -> TagJobOptions:
    import argparse

    p = argparse.ArgumentParser(prog="sourcetags.job", description="Tag every news source of an event table.")
    p.add_argument("--rules", default=None, help="JSON file with the tag rules, as rule tuning writes it")
    p.add_argument("--input", required=True, help="event table path (Parquet folder or CSV files)")
    p.add_argument("--input-format", default="parquet", choices=["parquet", "csv", "api"])
    p.add_argument("--pages", default=None, help="Parquet table of fetched API pages to tag together with the events")
    p.add_argument("--keywords", nargs="*", default=(), help="tag only events whose notes mention one of these")
    p.add_argument("--output", required=True, help="folder to write the catalog under")
    p.add_argument("--name", default=None, help="output name (default tagged_data_<dd-mm-YYYY_HH_MM_SS>)")
    p.add_argument("--format", default="csv", help="csv, json or parquet")
    p.add_argument("--date-min", default=None, help="first event date kept, YYYY-MM-DD or YYYYMMDD")
    p.add_argument("--date-max", default=None, help="last event date kept, YYYY-MM-DD or YYYYMMDD")
    p.add_argument("--country-rule", nargs=3, type=float, metavar=("MIN", "MAX", "SHARE"), default=(3, 250, 0.9))
    p.add_argument("--type-rule", nargs=3, type=float, metavar=("MIN", "MAX", "SHARE"), default=(5, 83, 0.7))
    p.add_argument("--merge-names", action="store_true", help="count all spellings of a source together")
    a = p.parse_args(argv)
    rules = (
        TagRule("country", int(a.country_rule[0]), int(a.country_rule[1]), float(a.country_rule[2])),
        TagRule("sub_event_type", int(a.type_rule[0]), int(a.type_rule[1]), float(a.type_rule[2])),
    )
    return TagJobOptions(
        input_path=a.input,
        output_dir=a.output,
        input_format=a.input_format,
        date_min=a.date_min,
        date_max=a.date_max,
        rules=rules,
        name=a.name,
        output_format=check_format(a.format),
        keywords=tuple(a.keywords),
        pages_path=a.pages,
        merge_names=a.merge_names,
        rules_path=a.rules,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Command-line entry point: parse typed options, run the job, print where it wrote."""
    opts = _parse_args(argv)
    # Fix the default name now, so the message names the folder actually written.
    opts = replace(opts, name=opts.name or default_name())
    spark = SparkSession.builder.appName("sourcetags-job").getOrCreate()
    apply_recommended_conf(spark, stored_bytes(spark, opts.input_path))
    out = tag_sources(spark, opts)
    print(f"wrote {out.catalog.count()} catalog rows to {opts.output_dir.rstrip('/')}/{opts.name}")
    if out.page_counts:
        print("API pages: " + ", ".join(f"{n} {name.replace('_', ' ')}" for name, n in out.page_counts.items()))


if __name__ == "__main__":
    main()
