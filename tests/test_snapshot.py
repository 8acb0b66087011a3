import random


def test_readers_take_the_newest_finished_epoch(spark, scratch):
    import os

    from sourcetags.streaming.epochs import epoch_writer, read_latest

    epoch_writer(f"{scratch}/t", lambda batch, _: batch)(spark.range(3), 4)
    epoch_writer(f"{scratch}/t", lambda batch, _: batch)(spark.range(9), 5)
    os.rename(f"{scratch}/t/epoch=5/_SUCCESS", f"{scratch}/marker")  # as before the last step of a write
    assert read_latest(spark, f"{scratch}/t").count() == 3
