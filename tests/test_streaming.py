import os

import pytest
from pyspark.sql import functions as F
from sourcetags.plans import periods, streams
from sourcetags.schema import EVENT_SCHEMA
from sourcetags.streaming import jobs
from sourcetags.streaming.epochs import read_latest
from tests.conftest import tables


def _write_parts(spark, src, folder, n, first, count):
    """Split a table into n deterministic parts and write parts [first, first+count) as files."""
    df = spark.read.parquet(src).withColumn("_part", F.abs(F.xxhash64("data_id", "timestamp", "source", "notes")) % n)
    for i in range(first, first + count):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_stream_source_periods_equal_batch_after_restart(spark, scratch):
    d = tables("0.01")
    inbox = os.path.join(scratch, "in")
    out = os.path.join(scratch, "out")
    ck = os.path.join(scratch, "ck")
    _write_parts(spark, f"{d}/incidents.parquet", inbox, 3, 0, 1)

    def run():
        s = jobs.file_stream(spark, inbox + "/*", EVENT_SCHEMA, max_files_per_trigger=1)
        jobs.start_source_periods(s, out, ck, periods.PERIODS, periods.STARTS, periods.ROUNDS).awaitTermination()

    run()
    _write_parts(spark, f"{d}/incidents.parquet", inbox, 3, 1, 2)
    run()
    got = read_latest(spark, out, "source_singular string, time_period int")
    want = periods.tag_time_period(spark, d)
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() > 0


@pytest.mark.parametrize("job", [streams.stream_daily_counts, streams.stream_tag_catalog, streams.stream_event_snapshot, streams.stream_api_ingest])
def test_a_table_in_part_files_gives_the_same_rows(spark, scratch, job):
    d = tables("0.001")
    for name in ("incidents", "api_responses"):
        spark.read.parquet(f"{d}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    got, want = (sorted(job(spark, folder).collect(), key=str) for folder in (scratch, d))
    assert got == want and got
