"""Tag the sources and write every calibration report from one profile.

The events are scanned and expanded once. The long profile (one row per source,
column and value: far smaller than the events) is written to the output folder,
which cuts the lineage: each report then reads that table, so a lost executor or
a later report never re-reads the raw events.

    from sourcetags.report_job import run_report_job
    paths = run_report_job(events_df, "reports/")  # {"profile": ..., "catalog": ..., ...}
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcetags.operators import calibration as cal
from sourcetags.operators.expand import expand_sources
from sourcetags.operators.profile import value_profile
from sourcetags.operators.tagging import DEFAULT_RULES, TagRule, majority_tags, tag_catalog
from sourcetags.plans.tagging import tag_coverage_counts
from sourcetags.sources.files import write_table


def _reports(rules: Sequence[TagRule]) -> dict[str, Callable[[DataFrame], DataFrame]]:
    return {
        "catalog": lambda p: tag_catalog(p, rules),
        "majority_tags": lambda p: majority_tags(p, rules),
        "tag_coverage": lambda p: tag_coverage_counts(tag_catalog(p, rules)),
        "threshold_sweep": lambda p: cal.threshold_sweep(p.sparkSession, p),
        "share_stats": lambda p: cal.share_stats(p, "sub_event_type"),
        "share_exceedance": lambda p: cal.share_exceedance(p, "sub_event_type"),
        "preset_tag_counts": lambda p: cal.preset_tag_counts(p.sparkSession, p),
        "tagged_values": lambda p: cal.tagged_values(p, majority_tags(p, rules), tagged=True),
        "untagged_values": lambda p: cal.tagged_values(p, majority_tags(p, rules), tagged=False),
    }


REPORTS = tuple(_reports(DEFAULT_RULES))


def write_profile(events: DataFrame, path: str, dims: Sequence[str] = ("country", "sub_event_type")) -> str:
    """Expand and profile the events once and write the long profile, one folder per dimension."""
    profile = value_profile(expand_sources(events), dims)
    profile.write.mode("errorifexists").partitionBy("dimension").parquet(path)
    return path


def run_report_job(
    events: DataFrame,
    output_dir: str,
    rules: Sequence[TagRule] = DEFAULT_RULES,
    reports: Sequence[str] = REPORTS,
    fmt: str = "csv",
) -> dict[str, str]:
    """Write the profile, then each chosen report under ``output_dir``; returns report -> path."""
    spark = events.sparkSession
    out = output_dir.rstrip("/")
    dims = list(dict.fromkeys(["country", "sub_event_type", *[r.dim for r in rules]]))
    write_profile(events, f"{out}/profile", dims)
    profile = spark.read.parquet(f"{out}/profile").select(
        "dimension", "source_singular", "value", "cnt", "total", "pct"
    ).withColumn("dimension", F.col("dimension").cast("string"))
    makers = _reports(rules)
    paths = {"profile": f"{out}/profile"}
    for name in reports:
        paths[name] = write_table(makers[name](profile), f"{out}/{name}", fmt)
    return paths


def _parse_args(argv: Sequence[str] | None = None):
    import argparse

    p = argparse.ArgumentParser(prog="sourcetags.report_job", description="Write the catalog and calibration reports.")
    p.add_argument("--input", required=True, help="event table path (Parquet folder or CSV files)")
    p.add_argument("--input-format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--output", required=True, help="new folder for the profile and the reports")
    p.add_argument("--format", default="csv", choices=["csv", "json", "parquet"])
    p.add_argument("--reports", default=",".join(REPORTS), help="comma-separated subset of: " + ", ".join(REPORTS))
    a = p.parse_args(argv)
    reports = [r for r in a.reports.split(",") if r]
    unknown = sorted(set(reports) - set(REPORTS))
    if unknown:
        p.error(f"unknown reports: {', '.join(unknown)}")
    return a, reports


def main(argv: Sequence[str] | None = None) -> None:
    """Command-line entry point: read the events, write the profile and the chosen reports."""
    from pyspark.sql import SparkSession

    from sourcetags.job import read_job_input
    from sourcetags.session import apply_recommended_conf, stored_bytes

    a, reports = _parse_args(argv)
    spark = SparkSession.builder.appName("sourcetags-reports").getOrCreate()
    apply_recommended_conf(spark, stored_bytes(spark, a.input))
    paths = run_report_job(read_job_input(spark, a.input, a.input_format), a.output, reports=reports, fmt=a.format)
    for name, path in paths.items():
        print(f"{name}: {path}")


if __name__ == "__main__":
    main()
