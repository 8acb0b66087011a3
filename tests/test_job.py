import os

import pytest

from sourcetags import job
from sourcetags.job import TagJobOptions, run_tag_job
from sourcetags.operators.tagging import TagRule
from sourcetags.plans.tagging import TAG_SOURCES_SQL
from tests.conftest import tables
from tests.oracle import assert_matches


def test_missing_input_raises(spark, scratch):
    with pytest.raises(FileNotFoundError):
        job.run_tag_job(spark, job.TagJobOptions(input_path=os.path.join(scratch, "nothing"), output_dir=scratch))


def test_unknown_format_raises_before_work(spark, scratch):
    with pytest.raises(ValueError):
        job.run_tag_job(spark, job.TagJobOptions(input_path="x", output_dir=scratch, output_format="xlsx"))


def test_default_name():
    import datetime as dt

    assert job.default_name(dt.datetime(2021, 3, 4, 5, 6, 7)) == "tagged_data_04-03-2021_05_06_07"


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_formats_round_trip(spark, scratch, fmt):
    d = tables("0.01")
    opts = job.TagJobOptions(input_path=f"{d}/incidents.parquet", output_dir=scratch, name="cat", output_format=fmt)
    assert_matches(job.run_tag_job(spark, opts), TAG_SOURCES_SQL, d)
    assert os.path.isdir(os.path.join(scratch, "cat"))


def test_csv_input_and_date_bounds(spark, scratch):
    d = tables("0.001")
    events = job.read_job_input(spark, f"{d}/incidents.parquet")
    events.write.option("header", True).option("escape", '"').csv(os.path.join(scratch, "events_csv"))
    opts = job.TagJobOptions(
        input_path=os.path.join(scratch, "events_csv"), output_dir=scratch, input_format="csv",
        date_min="20200301", date_max="2021-12-31", name="c2",
    )
    got = job.run_tag_job(spark, opts)
    sql = TAG_SOURCES_SQL.replace(
        "FROM incidents WHERE source IS NOT NULL",
        "FROM incidents WHERE source IS NOT NULL AND event_date BETWEEN DATE '2020-03-01' AND DATE '2021-12-31'",
    )
    assert_matches(got, sql, d)


def test_cli_options_are_typed():
    opts = job._parse_args(["--input", "i", "--output", "o", "--country-rule", "10", "200", "0.99"])
    assert opts.rules[0] == TagRule("country", 10, 200, 0.99)
    assert opts.output_format == "csv"
    with pytest.raises(ValueError):
        job._parse_args(["--input", "i", "--output", "o", "--format", "xml"])


def test_report_job_matches_single_jobs(spark, scratch):
    from sourcetags.plans import calibration, tagging
    from sourcetags.report_job import run_report_job

    d = tables("0.01")
    events = job.read_job_input(spark, f"{d}/incidents.parquet")
    paths = run_report_job(events, os.path.join(scratch, "reports"), fmt="parquet")

    def read(name):
        return spark.read.parquet(paths[name])

    assert_matches(read("catalog"), TAG_SOURCES_SQL, d)
    assert_matches(read("majority_tags"), tagging.MAJORITY_TAGS_SQL, d)
    assert_matches(read("threshold_sweep"), calibration.THRESHOLD_SWEEP_SQL, d)
    assert_matches(read("share_stats"), calibration.SHARE_STATS_SQL, d)
    assert_matches(read("preset_tag_counts"), calibration.PRESET_TAG_COUNTS_SQL, d)
    assert_matches(read("untagged_values"), calibration.UNTAGGED_VALUES_SQL, d)


def test_partitions_follow_the_shuffled_bytes():
    from sourcetags.session import scale_conf

    assert scale_conf(10 * 1024**2)["spark.sql.shuffle.partitions"] == "200"
    conf = scale_conf(100 * 1024**4)
    scans = 100 * 1024**4 / int(conf["spark.sql.files.maxPartitionBytes"])
    assert 200 < int(conf["spark.sql.shuffle.partitions"]) < 50_000 and scans <= 100_000
    assert scale_conf(100 * 1024**4, 1024**3)["spark.sql.shuffle.partitions"] == "200"


def test_job_keywords_choose_events(spark, scratch):
    # Invented events: source A is only cited without the keyword.
    events = spark.createDataFrame([(1, "A", "wages"), (2, "B", "a CURFEW"), (3, "C", "curfews end")], "data_id long, source string, notes string")
    events.write.parquet(f"{scratch}/in")
    got = run_tag_job(spark, TagJobOptions(f"{scratch}/in", f"{scratch}/out", keywords=["curfew"]))
    assert sorted(r.source_singular for r in got.collect()) == ["B", "C"]


def test_report_job_cli_writes_chosen_reports(spark, scratch):
    from sourcetags import report_job

    out = os.path.join(scratch, "reports")
    report_job.main(["--input", f"{tables('0.001')}/incidents.parquet", "--output", out, "--reports", "catalog,share_stats"])
    assert sorted(os.listdir(out)) == ["catalog", "profile", "share_stats"]
    assert spark.read.option("header", True).csv(f"{out}/catalog").count() > 0
    with pytest.raises(SystemExit):
        report_job._parse_args(["--input", "i", "--output", "o", "--reports", "catalog,nope"])


def test_recommended_conf_applies_input_size(spark):
    from sourcetags.session import apply_recommended_conf, scale_conf

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        apply_recommended_conf(spark, input_bytes=1024**4)
        want = scale_conf(1024**4)
        assert all(spark.conf.get(k) == v for k, v in want.items())
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
