"""Tests for the steps that jobs save."""

import time

from sourcetags.session import SHUFFLE_CLEANUP, saved


def shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}


def test_a_saved_step_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    kept = saved(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count())
    # Spark removes the files in the background.
    waited = time.monotonic() + 20
    while shuffle_files(spark) - before and time.monotonic() < waited:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert sorted(r["count"] for r in kept.collect()) == [142, *[143] * 6]
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
