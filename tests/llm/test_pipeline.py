"""The whole pipeline on the smallest tables: every stage keeps the columns and takes effect."""

import os
import zlib

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from sourcetags.llm.tokens import byte_bpe
from tests.llm.rows import frame, odd_texts, words


def test_stages_follow_each_other(spark, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(f"{scratch}/{number}")
        last, docs = docs, spark.read.parquet(f"{scratch}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > counts[0] / 2
    assert docs.filter("piece = 0").count() == last.count()
    assert not last.filter(F.col("text").rlike(r"[a-z0-9]@mail[0-9]\.example")).count()


def test_packed_sequences_hold_the_tokens_of_every_text(spark):
    docs = frame(spark, [r for r in odd_texts() if r[0] not in (None, 5)] + [(100 + i, words(i, 20 + i)) for i in range(20)])
    encode, parts = byte_bpe(spark), {}
    for r in corpus_pipeline.pack_sequences(spark, docs, "").collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length and r.offset + r.length <= 1024 and r.ids_crc32 == zlib.crc32(r.ids)
        parts.setdefault(r.doc_id, []).append((r.start, ids.tolist()))
    got = {i: [n for _, ids in sorted(own) for n in ids] for i, own in parts.items()}
    assert got == {r.doc_id: [*encode(r.text).tolist(), 2] for r in docs.collect()}
